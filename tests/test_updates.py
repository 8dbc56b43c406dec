"""Set-based event updates equal the requests applied one by one in seq order."""

import os
from collections import Counter

import pytest

from boxoffice.plans import changes
from boxoffice.schema import read_table
from tests.conftest import data_root
from tests.sequential import load, update_one_by_one

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("only_if_changed", [False, True])
def test_update_events(spark, folder, only_if_changed):
    d = os.path.join(data_root(), folder)
    expected, audit, rows = update_one_by_one(
        load(d, "event_catalog"), load(d, "ticket_book"), load(d, "event_updates"), only_if_changed
    )
    job = changes.update_events_only_if_changed if only_if_changed else changes.update_events_with_audit
    result = job(spark, d)
    got = {r["seq"]: (r["status"], r["reason"], r["n_logged"]) for r in result.collect()}
    assert got == expected
    out_dir = result.inputFiles()[0].rsplit("/outcomes.parquet", 1)[0]
    event = {r["ecode"]: r.asDict() for r in read_table(spark, out_dir, "event").collect()}
    assert event == {k: {**v, "emax": v["emax"]} for k, v in rows.items()}
    after = Counter((r["tno"], r["ecode"], r["sno"]) for r in read_table(spark, out_dir, "cancel").collect())
    before = Counter((c["tno"], c["ecode"], c["sno"]) for c in load(d, "cancel_log"))
    assert after - before == Counter(audit)


def _write_tables(tmp_path, tables):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from boxoffice.schema import FEEDS, STORED

    for name, rows in tables.items():
        stem, schema = STORED[name] if name in STORED else (name, FEEDS[name])
        arrow_schema = pa.schema(
            [pa.field(f.name, {"string": pa.string(), "date": pa.date32(), "smallint": pa.int16(), "bigint": pa.int64(),
                               "int": pa.int32(), "timestamp_ntz": pa.timestamp("us"), "array<string>": pa.list_(pa.string())}[f.dataType.simpleString()])
             for f in schema.fields]
        )
        pq.write_table(pa.Table.from_pylist(rows, schema=arrow_schema), str(tmp_path / f"{stem}.parquet"))


@pytest.mark.parametrize("only_if_changed", [False, True])
def test_update_rounds_renames_and_blocked_rows(spark, tmp_path, only_if_changed):
    import datetime as dt

    # Made-up events: A100 sells tickets (one without a holder), B200 was stored
    # with an August date, C300 and E500 have no tickets.
    july, aug = dt.date(2024, 7, 5), dt.date(2024, 8, 2)
    def ev(code, day):
        return {"ecode": code, "edesc": "d", "elocation": "v", "edate": day, "etime": "10:00:00", "emax": 10}

    events = [ev("A100", july), ev("B200", aug), ev("C300", july), ev("E500", july), ev("F600", july)]
    tickets = [{"tno": 1, "ecode": "A100", "sno": 1}, {"tno": 2, "ecode": "A100", "sno": None}, {"tno": 3, "ecode": "F600", "sno": 2}]

    def up(seq, code, cols, **vals):
        row = {"seq": seq, "ecode": code, "set_columns": cols, "new_ecode": None, "edesc": None, "elocation": None,
               "edate": None, "etime": None, "emax": None, "requested_at": dt.datetime(2024, 6, 1)}
        row.update(vals)
        return row

    updates = [
        up(1, "B200", ["edesc"], edesc="x"),
        up(2, "C300", ["ecode", "elocation"], new_ecode="D400", elocation="w"),
        up(3, "C300", ["edesc"], edesc="gone"),
        up(4, "D400", ["ecode"], new_ecode="E500"),
        up(5, "E500", ["ecode"], new_ecode="C300"),
        up(6, "D400", ["ecode"], new_ecode="E5"),
        up(7, "B200", ["edate", "edesc"], edate=july, edesc="fixed"),
        up(8, "B200", ["emax"], emax=5000),
        up(9, "B200", ["emax"], emax=7),
        up(10, "A100", ["elocation"], elocation="v"),
        up(11, "A100", ["ecode"], new_ecode="Q999"),
        up(12, "F600", ["etime"], etime="10:00:00"),
        up(13, "F600", ["etime", "elocation"], etime="08:00:00", elocation="u"),
        up(14, "F600", ["elocation"], elocation="u"),
        up(15, "E5  ", ["edesc"], edesc="renamed twice"),
        up(16, "C300", ["elocation"], elocation="back"),
        up(17, "A100", ["edesc"], edesc="y" * 21),
    ]
    _write_tables(tmp_path, {"event": events, "ticket": tickets, "spectator": [], "cancel": [], "event_updates": updates})
    expected, audit, rows = update_one_by_one(events, tickets, updates, only_if_changed)
    job = changes.update_events_only_if_changed if only_if_changed else changes.update_events_with_audit
    result = job(spark, str(tmp_path))
    got = {r["seq"]: (r["status"], r["reason"], r["n_logged"]) for r in result.collect()}
    assert got == expected
    out_dir = result.inputFiles()[0].rsplit("/outcomes.parquet", 1)[0]
    event = {r["ecode"]: r.asDict() for r in read_table(spark, out_dir, "event").collect()}
    assert event == rows


def test_many_independent_renames(spark):
    import datetime as dt

    from boxoffice.operators import updates
    from boxoffice.schema import CANCEL, EVENT, FEEDS, SPECTATOR, TICKET, Tables

    # Made up: 1,200 events renamed once each, every tenth to the code that the event before it has just left.
    def old(i):
        return f"A{i:03X}"

    at = dt.datetime(2024, 6, 1)
    events = [{"ecode": old(i), "edesc": "d", "elocation": "v", "edate": dt.date(2024, 7, 5), "etime": "10:00:00", "emax": 10} for i in range(1200)]
    blank = {"edesc": None, "elocation": None, "edate": None, "etime": None, "emax": None, "requested_at": at}
    requests = [
        {"seq": i, "ecode": old(i), "set_columns": ["ecode"], "new_ecode": old(i - 1) if i % 10 == 9 else f"B{i:03X}", **blank} for i in range(1200)
    ]
    expected, _, rows = update_one_by_one(events, [], requests, False)

    def frame(rows, schema):
        return spark.createDataFrame([tuple(r[c] for c in schema.fieldNames()) for r in rows], schema)

    t = Tables(frame(events, EVENT), frame([], SPECTATOR), frame([], TICKET), frame([], CANCEL))
    new, outcomes = updates.update_events(t, frame(requests, FEEDS["event_updates"]))
    assert {r["seq"]: (r["status"], r["reason"], r["n_logged"]) for r in outcomes.collect()} == expected
    assert {r["ecode"] for r in new.event.collect()} == set(rows)
