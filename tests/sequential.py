"""Row-by-row reference implementations used only by the tests.

Each function applies requests one at a time in order, the way a client
would against a database, so the set-based Spark operators can be compared
with a plainly sequential reading of the same rules.
"""

from __future__ import annotations

import re

import pyarrow.parquet as pq

INT_RE = re.compile(r"^[+-]?[0-9]+$")
EDGE_WS = re.compile(r"^[ \t\r\n]+|[ \t\r\n]+$")


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def pad(code):
    if code is None:
        return None
    return code.ljust(4) if len(code) < 4 else code[:4]


def parse_int(text):
    if text is None or not INT_RE.match(text):
        return None
    v = int(text)
    return v if -(2**63) <= v < 2**63 else None


def fields_of(line):
    if "#" not in line:
        return None
    return EDGE_WS.sub("", line[line.index("#") + 1 :]).split("#")


def issue_one_by_one(tickets, events, spectators, requests, base):
    pairs = {(t["ecode"], t["sno"]) for t in tickets if t["ecode"] is not None and t["sno"] is not None}
    codes = {e["ecode"] for e in events}
    snos = {s["sno"] for s in spectators}
    out = {}
    nxt = base
    for r in sorted(requests, key=lambda r: r["seq"]):
        ecode, sno = r["ecode"], r["sno"]
        if ecode is not None and len(ecode.rstrip(" ")) > 4:
            out[r["seq"]] = ("rejected", "value_too_long", None)
            continue
        ecode = pad(ecode)
        if ecode is not None and sno is not None and (ecode, sno) in pairs:
            out[r["seq"]] = ("rejected", "ticket_composite_spec_event", None)
        elif ecode is not None and ecode not in codes:
            out[r["seq"]] = ("rejected", "ticket_fk_ecode", None)
        elif sno is not None and sno not in snos:
            out[r["seq"]] = ("rejected", "ticket_fk_sno", None)
        else:
            nxt += 1
            out[r["seq"]] = ("applied", None, nxt)
            if ecode is not None and sno is not None:
                pairs.add((ecode, sno))
    return out


def delete_spectators_one_by_one(spectators, tickets, cancels, lines, guard):
    alive = {s["sno"] for s in spectators}
    cancelled = {c["tno"] for c in cancels}
    held = {}
    for t in tickets:
        if t["sno"] is not None:
            held.setdefault(t["sno"], []).append(t["tno"])
    out = {}
    for row in sorted(lines, key=lambda r: r["seq"]):
        line = row["line"]
        if not line.startswith("C") or "#" not in line:
            continue
        sno = parse_int(fields_of(line)[0])
        if sno is None:
            out[row["seq"]] = (None, "rejected", "invalid_input", 0)
        elif sno not in alive:
            out[row["seq"]] = (sno, "noop", None, 0)
        else:
            mine = held.get(sno, [])
            blocked = bool(mine) if guard == "any" else any(t not in cancelled for t in mine)
            if blocked:
                out[row["seq"]] = (sno, "refused", None, 0)
            else:
                alive.discard(sno)
                out[row["seq"]] = (sno, "applied", None, len(mine))
                held.pop(sno, None)
    return out


def delete_events_one_by_one(events, tickets, cancels, lines, match):
    alive = {e["ecode"] for e in events}
    cancel_codes = {c["ecode"] for c in cancels}
    cancelled = {c["tno"] for c in cancels}
    by_event = {}
    for t in tickets:
        if t["ecode"] is not None:
            by_event.setdefault(t["ecode"], []).append(t)
    out, audit = {}, []
    for row in sorted(lines, key=lambda r: r["seq"]):
        line = row["line"]
        if not line.startswith("D") or "#" not in line:
            continue
        code = fields_of(line)[0]
        if code not in alive:
            out[row["seq"]] = (code, "noop", 0, 0)
            continue
        mine = by_event.pop(code, [])
        if match == "ecode":
            logged = [] if code in cancel_codes else [(t["tno"], code, 1) for t in mine]
        else:
            logged = [(t["tno"], code, t["sno"]) for t in mine if t["sno"] is not None and t["tno"] not in cancelled]
        audit += logged
        for tno, c, s in logged:
            cancel_codes.add(c)
            cancelled.add(tno)
        alive.discard(code)
        out[row["seq"]] = (code, "applied", len(logged), len(mine))
    return out, audit


def _ymd(text):
    import datetime as dt

    m = re.match(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", text or "")
    if not m:
        return None
    try:
        return dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


def _hms(text):
    m = re.match(r"^([0-9]{1,2}):([0-5][0-9])(:([0-5][0-9]))?$", text or "")
    if not m or int(m[1]) >= 24:
        return None
    return f"{int(m[1]):02d}:{m[2]}:{m[4] or '00'}"


def insert_spectators_one_by_one(spectators, lines):
    taken = {s["sno"] for s in spectators}
    out = {}
    for row in sorted(lines, key=lambda r: r["seq"]):
        line = row["line"]
        if not line.startswith("A") or "#" not in line:
            continue
        f = fields_of(line)
        sno = parse_int(f[0]) if f else None
        if len(f) < 3:
            out[row["seq"]] = (sno, "rejected", "malformed")
        elif sno is None:
            out[row["seq"]] = (None, "rejected", "invalid_input")
        elif len(f[1].rstrip(" ")) > 20 or len(f[2].rstrip(" ")) > 20:
            out[row["seq"]] = (sno, "rejected", "value_too_long")
        elif sno in taken:
            out[row["seq"]] = (sno, "rejected", "spectator_pkey")
        else:
            taken.add(sno)
            out[row["seq"]] = (sno, "applied", None)
    return out


def insert_events_one_by_one(events, lines):
    taken = {e["ecode"] for e in events}
    out = {}
    for row in sorted(lines, key=lambda r: r["seq"]):
        line = row["line"]
        if not line.startswith("B") or "#" not in line:
            continue
        f = fields_of(line)
        code = f[0]
        if len(f) < 6:
            out[row["seq"]] = (code, "rejected", "malformed")
            continue
        day = _ymd(f[3])
        if len(code) != 4 or day is None or (day.year, day.month) != (2024, 7):
            out[row["seq"]] = (code, "skipped", None)
            continue
        t, cap = _hms(f[4]), parse_int(f[5])
        if len(f[1].rstrip(" ")) > 20 or len(f[2].rstrip(" ")) > 20:
            reason = "value_too_long"
        elif t is None or cap is None:
            reason = "invalid_input"
        elif not -32768 <= cap <= 32767:
            reason = "out_of_range"
        elif not 1 <= cap <= 1000:
            reason = "check_emax"
        elif t < "09:00:00":
            reason = "check_etime"
        elif code in taken:
            reason = "pk_event_ecode"
        else:
            reason = None
            taken.add(code)
        out[row["seq"]] = (code, "applied" if reason is None else "rejected", reason)
    return out


def delete_events_if_cancelled_one_by_one(events, tickets, spectators, cancels, lines):
    alive = {e["ecode"] for e in events}
    snos = {s["sno"] for s in spectators}
    cancelled_holders = {c["sno"] for c in cancels}
    by_event = {}
    for t in tickets:
        if t["ecode"] is not None:
            by_event.setdefault(t["ecode"], []).append(t)
    out = {}
    for row in sorted(lines, key=lambda r: r["seq"]):
        line = row["line"]
        if not line.startswith("D") or "#" not in line:
            continue
        code = fields_of(line)[0]
        if code not in alive:
            out[row["seq"]] = (code, "noop", 0)
        elif any(t["sno"] in snos and t["sno"] not in cancelled_holders for t in by_event.get(code, [])):
            out[row["seq"]] = (code, "refused", 0)
        else:
            alive.discard(code)
            out[row["seq"]] = (code, "applied", len(by_event.pop(code, [])))
    return out


def restore_one_by_one(tickets, events, spectators, cancels):
    live = {t["tno"] for t in tickets}
    pairs = {(t["ecode"], t["sno"]) for t in tickets if t["ecode"] is not None and t["sno"] is not None}
    codes = {e["ecode"] for e in events}
    snos = {s["sno"] for s in spectators}
    first = {}
    for c in cancels:
        if c["tno"] in live:
            continue
        k = (c["tno"], c["ecode"], c["sno"])
        first[k] = min(first.get(k, c["cdate"]), c["cdate"])
    out = {}
    for k in sorted(first, key=lambda k: (first[k], *k)):
        tno, ecode, sno = k
        if tno in live:
            out[k] = ("rejected", "ticket_pkey")
        elif (ecode, sno) in pairs:
            out[k] = ("rejected", "ticket_composite_spec_event")
        elif ecode not in codes:
            out[k] = ("rejected", "ticket_fk_ecode")
        elif sno not in snos:
            out[k] = ("rejected", "ticket_fk_sno")
        else:
            out[k] = ("applied", None)
            live.add(tno)
            pairs.add((ecode, sno))
    return out


def update_one_by_one(events, tickets, updates, only_if_changed):
    import datetime as dt

    value_cols = ["edesc", "elocation", "edate", "etime", "emax"]
    logged_cols = ["elocation", "edate", "etime"]
    rows = {e["ecode"]: dict(e) for e in events}
    tix = {}
    for t in tickets:
        if t["ecode"] is not None:
            tix.setdefault(t["ecode"], []).append(t)
    out, audit = {}, []
    for u in sorted(updates, key=lambda u: u["seq"]):
        code, sc = u["ecode"], u["set_columns"]
        if code not in rows:
            out[u["seq"]] = ("noop", None, 0)
            continue
        cur = rows[code]
        new = dict(cur)
        for c in value_cols:
            if c in sc:
                new[c] = u[c]
        new_code = pad(u["new_ecode"]) if "ecode" in sc else code
        change = "ecode" in sc and new_code != code

        def long_text(v, n):
            return v is not None and len(v.rstrip(" ")) > n

        if ("edesc" in sc and long_text(u["edesc"], 20)) or ("elocation" in sc and long_text(u["elocation"], 20)) or (
            "ecode" in sc and long_text(u["new_ecode"], 4)
        ):
            reason = "value_too_long"
        elif "ecode" in sc and u["new_ecode"] is None:
            reason = "not_null"
        elif new["edate"] is not None and not (dt.date(2024, 7, 1) <= new["edate"] < dt.date(2024, 8, 1)):
            reason = "check_edate"
        elif new["emax"] is not None and not 1 <= new["emax"] <= 1000:
            reason = "check_emax"
        elif new["etime"] is not None and new["etime"] < "09:00:00":
            reason = "check_etime"
        elif change and new_code in rows:
            reason = "pk_event_ecode"
        elif change and tix.get(code):
            reason = "ticket_fk_ecode"
        else:
            if only_if_changed:
                logs = any(c in sc and new[c] != cur[c] for c in logged_cols)
            else:
                logs = any(c in sc for c in logged_cols)
            if logs and any(t["sno"] is None for t in tix.get(code, [])):
                reason = "cancel_not_null"
            else:
                reason = None
        if reason is not None:
            out[u["seq"]] = ("rejected", reason, 0)
            continue
        mine = tix.get(code, []) if logs else []
        audit += [(t["tno"], code, t["sno"]) for t in mine]
        new["ecode"] = new_code
        del rows[code]
        rows[new_code] = new
        if change and code in tix:
            tix[new_code] = tix.pop(code)
        out[u["seq"]] = ("applied", None, len(mine))
    return out, audit, rows


def split_csv_line(line):
    import csv

    fields = next(csv.reader([line], skipinitialspace=True))
    return [f.strip(" ") or None for f in fields]


def ingest_event_lines_one_by_one(events, lines):
    taken = {e["ecode"] for e in events}
    seen = {}
    for row in lines:
        seen.setdefault((row["src_file"], row["line_no"]), row["line"])
    out = {}
    for key in sorted(seen):
        line = seen[key]
        if line.strip(" ") == "":
            out[key] = (None, "skipped", None)
            continue
        f = split_csv_line(line)
        if len(f) != 6:
            out[key] = (None, "rejected", "malformed")
            continue
        code, desc, loc, day, tm, cap = f
        long_code = code is not None and len(code) > 4
        stored_code = code if long_code else pad(code)
        d, t, c = _ymd(day), _hms(tm), parse_int(cap)
        if long_code or (desc and len(desc) > 20) or (loc and len(loc) > 20):
            reason = "value_too_long"
        elif (day is not None and d is None) or (tm is not None and t is None) or (cap is not None and c is None):
            reason = "invalid_input"
        elif c is not None and not -32768 <= c <= 32767:
            reason = "out_of_range"
        elif code is None:
            reason = "not_null"
        elif d is not None and (d.year, d.month) != (2024, 7):
            reason = "check_edate"
        elif c is not None and not 1 <= c <= 1000:
            reason = "check_emax"
        elif t is not None and t < "09:00:00":
            reason = "check_etime"
        elif stored_code in taken:
            reason = "pk_event_ecode"
        else:
            reason = None
            taken.add(stored_code)
        out[key] = (stored_code, "applied" if reason is None else "rejected", reason)
    return out


def apply_log_one_by_one(events, spectators, tickets, cancels, lines, as_of, history=None):
    """The whole command log applied line by line; returns (tables, outcomes, reports).

    A list given as `history` gets (tno, ecode, sno, issued_seq, removed_seq, removed_op, born_cancelled) for every ticket.
    """
    import datetime as dt

    arity = {"A": 3, "B": 6, "C": 1, "D": 1, "E": 2, "F": 0, "G": 0, "H": 1, "I": 1, "J": 1, "K": 1, "L": 0, "X": 0}
    ev = {e["ecode"]: dict(e) for e in events}
    sp = {s["sno"]: dict(s) for s in spectators}
    tk = {t["tno"]: dict(t) for t in tickets}
    cn = [dict(c) for c in cancels]
    outcomes, reports = {}, {k: [] for k in "FGHIJK"}

    def per_event():
        counts = {}
        for t in tk.values():
            if t["ecode"] in ev:
                counts[t["ecode"]] = counts.get(t["ecode"], 0) + 1
        return counts

    born = dict.fromkeys(tk, (None, None))

    def note(gone, seq=None, op=None):
        if history is not None:
            history.extend((t["tno"], t["ecode"], t["sno"], born[t["tno"]][0], seq, op, born[t["tno"]][1]) for t in gone)

    for row in sorted(lines, key=lambda r: r["seq"]):
        seq, line = row["seq"], row["line"]
        op = line[0] if line else None
        f = fields_of(line) or []
        if not EDGE_WS.sub("", line) or op not in arity:
            outcomes[seq] = (op, "skipped", None)
            continue
        if arity[op] > 0 and ("#" not in line or len(f) < arity[op]):
            outcomes[seq] = (op, "rejected", "malformed")
            continue
        status, reason = "applied", None
        if op == "A":
            sno = parse_int(f[0])
            if sno is None:
                status, reason = "rejected", "invalid_input"
            elif len(f[1].rstrip(" ")) > 20 or len(f[2].rstrip(" ")) > 20:
                status, reason = "rejected", "value_too_long"
            elif sno in sp:
                status, reason = "rejected", "spectator_pkey"
            else:
                sp[sno] = {"sno": sno, "sname": f[1][:20], "semail": f[2][:20]}
        elif op == "B":
            code, day, tm, cap = f[0], _ymd(f[3]), _hms(f[4]), parse_int(f[5])
            if len(code) != 4 or day is None or (day.year, day.month) != (2024, 7):
                status = "skipped"
            elif len(f[1].rstrip(" ")) > 20 or len(f[2].rstrip(" ")) > 20:
                status, reason = "rejected", "value_too_long"
            elif tm is None or cap is None:
                status, reason = "rejected", "invalid_input"
            elif not -32768 <= cap <= 32767:
                status, reason = "rejected", "out_of_range"
            elif not 1 <= cap <= 1000:
                status, reason = "rejected", "check_emax"
            elif tm < "09:00:00":
                status, reason = "rejected", "check_etime"
            elif code in ev:
                status, reason = "rejected", "pk_event_ecode"
            else:
                ev[code] = {"ecode": code, "edesc": f[1][:20], "elocation": f[2][:20], "edate": day, "etime": tm, "emax": cap}
        elif op == "C":
            sno = parse_int(f[0])
            cancelled = {c["tno"] for c in cn}
            if sno is None:
                status, reason = "rejected", "invalid_input"
            elif sno not in sp:
                status = "noop"
            elif any(t["sno"] == sno and t["tno"] not in cancelled for t in tk.values()):
                status = "refused"
            else:
                del sp[sno]
                note([t for t in tk.values() if t["sno"] == sno], seq, "C")
                tk = {k: t for k, t in tk.items() if t["sno"] != sno}
        elif op == "D":
            code = f[0]
            if code not in ev:
                status = "noop"
            else:
                mine = [t for t in tk.values() if t["ecode"] == code]
                if not any(c["ecode"] == code for c in cn):
                    cn += [{"tno": t["tno"], "ecode": code, "sno": 1, "cdate": as_of, "cuser": "admin"} for t in mine]
                del ev[code]
                note(mine, seq, "D")
                tk = {k: t for k, t in tk.items() if t["ecode"] != code}
        elif op == "E":
            sno = parse_int(f[1])
            code = f[0]
            if sno is None:
                status, reason = "rejected", "invalid_input"
            elif len(code.rstrip(" ")) > 4:
                status, reason = "rejected", "value_too_long"
            else:
                code = pad(code)
                if any(t["ecode"] == code and t["sno"] == sno for t in tk.values()):
                    status, reason = "rejected", "ticket_composite_spec_event"
                elif code not in ev:
                    status, reason = "rejected", "ticket_fk_ecode"
                elif sno not in sp:
                    status, reason = "rejected", "ticket_fk_sno"
                else:
                    tno = max(tk, default=0) + 1
                    tk[tno] = {"tno": tno, "ecode": code, "sno": sno}
                    born[tno] = (seq, any(c["tno"] == tno for c in cn))
        elif op == "F":
            groups = {}
            for t in tk.values():
                if t["ecode"] in ev and t["sno"] in sp:
                    e = ev[t["ecode"]]
                    k = (e["elocation"], e["edate"])
                    groups[k] = groups.get(k, 0) + (1 if e["elocation"] is not None else 0)
            reports["F"] += [(seq, loc, day, n) for (loc, day), n in groups.items()]
        elif op in ("G", "H"):
            for code, n in per_event().items():
                if op == "G" or code == f[0]:
                    reports[op].append((seq, code, ev[code]["edesc"], n))
        elif op == "I":
            sno = parse_int(f[0])
            if sno is None:
                status, reason = "rejected", "invalid_input"
            else:
                for t in tk.values():
                    if t["sno"] == sno and sno in sp and t["ecode"] in ev:
                        e = ev[t["ecode"]]
                        reports["I"].append((seq, sp[sno]["sname"], e["ecode"], e["edate"], e["elocation"], e["etime"], e["edesc"], sno))
        elif op == "J":
            tno = parse_int(f[0])
            if tno is None:
                status, reason = "rejected", "invalid_input"
            elif tno in tk and tk[tno]["ecode"] in ev and tk[tno]["sno"] in sp:
                t = tk[tno]
                hits = [c for c in cn if c["tno"] == tno]
                name = sp[t["sno"]]["sname"]
                reports["J"] += [(seq, tno, name, t["ecode"], tno, "CANCELLED") for _ in hits] or [(seq, tno, name, t["ecode"], None, "VALID")]
        elif op == "K":
            reports["K"] += [(seq, c["tno"], c["ecode"], c["sno"], c["cdate"], c["cuser"]) for c in cn if c["ecode"] == f[0]]
        elif op == "L":
            note(tk.values(), seq, "L")
            ev, sp, tk, cn = {}, {}, {}, []
        elif op == "X":
            status = "noop"
        outcomes[seq] = (op, status, reason)
    note(tk.values())
    return (ev, sp, tk, cn), outcomes, reports
