"""Text files, feeds applied one after another, and what they change."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest

from boxoffice.operators import reports
from boxoffice.plans import changes
from boxoffice.schema import read_table, read_tables
from tests.conftest import data_root
from tests.sequential import (
    _hms,
    _ymd,
    ingest_event_lines_one_by_one,
    issue_one_by_one,
    load,
    parse_int,
    split_csv_line,
    update_one_by_one,
)

FOLDERS = ["sf0.001", "odd"]
MOVED = ["elocation", "edate", "etime"]


def _events_after_uploads(d):
    events, lines = load(d, "event_catalog"), load(d, "event_csv_lines")
    text = {(r["src_file"], r["line_no"]): r["line"] for r in lines}
    for key, (code, status, _) in ingest_event_lines_one_by_one(events, lines).items():
        if status == "applied":
            _, desc, venue, day, time, most = split_csv_line(text[key])
            events.append({"ecode": code, "edesc": desc, "elocation": venue, "edate": _ymd(day), "etime": _hms(time), "emax": parse_int(most)})
    return events


@pytest.mark.parametrize("folder", [*FOLDERS, "sf0.01"])
def test_notices_name_every_holder_of_a_moved_event(spark, folder):
    d = os.path.join(data_root(), folder)
    events, tickets = load(d, "event_catalog"), load(d, "ticket_book")
    _, _, after = update_one_by_one(events, tickets, load(d, "event_updates"), False)
    people, old = {s["sno"]: s for s in load(d, "spectator_roll")}, {e["ecode"]: e for e in events}
    expected = Counter()
    for t in tickets:
        if t["ecode"] in old and t["sno"] in people:
            a, b, who = old[t["ecode"]], after[t["ecode"]], people[t["sno"]]
            if any(a[c] != b[c] for c in MOVED):
                expected[(t["tno"], t["ecode"], t["sno"], who["sname"], who["semail"], *[e[c] for c in MOVED for e in (a, b)])] += 1
    assert expected or folder == "odd"  # where no sold event moves
    assert Counter(tuple(r) for r in changes.event_change_notices(spark, d).collect()) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_all_feeds_equal_one_by_one_application(spark, folder):
    d = os.path.join(data_root(), folder)
    tickets = load(d, "ticket_book")
    _, audit, events = update_one_by_one(_events_after_uploads(d), tickets, load(d, "event_updates"), False)
    requests = load(d, "ticket_requests")
    issued = issue_one_by_one(tickets, events.values(), load(d, "spectator_roll"), requests, max(t["tno"] for t in tickets))
    codes = {r["seq"]: r["ecode"] and r["ecode"].rstrip(" ").ljust(4) for r in requests}
    book = [(t["tno"], t["ecode"]) for t in tickets] + [(tno, codes[seq]) for seq, (status, _, tno) in issued.items() if status == "applied"]
    cancelled = {c["tno"] for c in load(d, "cancel_log")} | {tno for tno, _, _ in audit}
    sold = defaultdict(lambda: [0, 0])
    for tno, code in book:
        sold[code][0] += 1
        sold[code][1] += tno in cancelled
    expected = sorted((e["ecode"], e["elocation"], e["edate"], e["etime"], e["emax"], *sold[e["ecode"]]) for e in events.values())
    result = changes.apply_all_feeds(spark, d)
    assert result.columns == ["ecode", "elocation", "edate", "etime", "emax", "issued", "cancelled"]
    assert sorted(map(tuple, result.collect()), key=lambda r: r[0]) == sorted(expected, key=lambda r: r[0])
    written = next(f for f in result.inputFiles() if "ticket_book" in f).rsplit("/ticket_book", 1)[0]
    assert Counter((r.tno, r.ecode) for r in read_table(spark, written, "ticket").collect()) == Counter(book)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_attendance_equals_a_recount(spark, folder):
    d = os.path.join(data_root(), folder)
    found = changes.refresh_attendance_counts(spark, d).collect()
    final, _ = changes._apply_feeds(spark, d)
    for column, tables in (("tickets_before", read_tables(spark, d)), ("tickets_after", final)):
        recount = {(r.elocation, r.edate): r.tickets_issued for r in reports.attendance_by_location_date(tables).collect()}
        assert {(r.elocation, r.edate): r[column] for r in found if r[column] is not None} == recount
