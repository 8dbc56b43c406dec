"""Feed parsing, uploads, audit ingest, reset, snapshot, sample data and the SQL surface."""

import os
from collections import Counter

import pytest

from boxoffice.plans import sql as sql_jobs
from boxoffice.plans import tables
from boxoffice.schema import STORED, read_tables
from boxoffice.sources import commands
from tests.conftest import data_root
from tests.oracle import assert_same
from tests.sequential import ingest_event_lines_one_by_one, load, split_csv_line

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "name, sql",
    [
        ("parse_command_lines", commands.PARSE_COMMAND_LINES_SQL),
        ("command_log_profile", commands.COMMAND_LOG_PROFILE_SQL),
        ("screen_event_commands", commands.SCREEN_EVENT_COMMANDS_SQL),
    ],
)
def test_command_parsing_matches_sql(spark, folder, name, sql):
    d = os.path.join(data_root(), folder)
    assert_same(getattr(tables, name)(spark, d), sql, d)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name, sql", [("register_ticketing_views", sql_jobs.REGISTER_TICKETING_VIEWS_SQL), ("sql_ticketing_functions", sql_jobs.SQL_TICKETING_FUNCTIONS_SQL)])
def test_sql_surface_matches_sql(spark, folder, name, sql):
    d = os.path.join(data_root(), folder)
    assert_same(getattr(sql_jobs, name)(spark, d), sql, d)


@pytest.mark.parametrize("folder", FOLDERS)
def test_coerce_event_csv_fields(spark, folder):
    from tests.sequential import _hms, _ymd, parse_int

    d = os.path.join(data_root(), folder)
    expected = {}
    for row in load(d, "event_csv_lines"):
        if row["line"].strip(" ") == "":
            continue
        f = split_csv_line(row["line"])
        if len(f) != 6:
            continue
        day, tm, cap = _ymd(f[3]), _hms(f[4]), parse_int(f[5])
        cap = cap if cap is not None and -32768 <= cap <= 32767 else None
        error = next((n for n, raw, v in [("edate", f[3], day), ("etime", f[4], tm), ("emax", f[5], cap)] if raw is not None and v is None), None)
        expected[(row["src_file"], row["line_no"])] = (f[0], f[1], f[2], day, tm, cap, error)
    got = {
        (r["src_file"], r["line_no"]): (r["ecode"], r["edesc"], r["elocation"], r["edate"], r["etime"], r["emax"], r["error"])
        for r in tables.coerce_event_csv_fields(spark, d).collect()
    }
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_event_csv(spark, folder):
    d = os.path.join(data_root(), folder)
    expected = ingest_event_lines_one_by_one(load(d, "event_catalog"), load(d, "event_csv_lines"))
    got = {(r["src_file"], r["line_no"]): (r["ecode"], r["status"], r["reason"]) for r in tables.ingest_event_csv(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_cancel_log_keeps_bag(spark, folder):
    d = os.path.join(data_root(), folder)
    rows = load(d, "cancel_log")
    ok = [r for r in rows if all(r[c] is not None for c in r) and len(r["ecode"].rstrip(" ")) <= 4 and len(r["cuser"]) <= 128]
    got = tables.ingest_cancel_log(spark, d)
    expected = Counter((r["tno"], r["ecode"].rstrip(" ").ljust(4), r["sno"], r["cdate"], r["cuser"]) for r in ok)
    assert Counter(map(tuple, got.collect())) == expected
    assert got.columns == ["tno", "ecode", "sno", "cdate", "cuser"]


def test_clean_and_snapshot(spark):
    d = os.path.join(data_root(), "sf0.001")
    assert {r["table_name"]: r["row_count"] for r in tables.clean_tables(spark, d).collect()} == dict.fromkeys(
        ["event", "spectator", "ticket", "cancel"], 0
    )
    counts = {r["table_name"]: r["row_count"] for r in tables.snapshot_ticketing_tables(spark, d).collect()}
    t = read_tables(spark, d)
    assert counts == {name: df.count() for name, df in t.items()}


@pytest.mark.parametrize("job, kept", [(tables.clean_tables, False), (tables.snapshot_ticketing_tables, True)])
def test_written_tables_keep_rows_and_types(spark, job, kept):
    d = os.path.join(data_root(), "odd")
    written = job(spark, d).inputFiles()[0].rsplit("/", 2)[0]
    for name, (stem, schema) in STORED.items():
        copy = spark.read.parquet(f"{written}/{stem}.parquet")
        assert copy.dtypes == [(f.name, f.dataType.simpleString()) for f in schema]
        expected = Counter(tuple(r.values()) for r in load(d, stem)) if kept else Counter()
        assert Counter(map(tuple, copy.collect())) == expected, name


def test_generate_sample_data_closed_forms(spark, tmp_path):
    from boxoffice.operators import generate
    from boxoffice.schema import empty_tables

    generated = generate.sample_data(spark, 100, 100)
    rows = generate.generated_tickets(generated)
    assert rows.count() == 10000
    assert rows.where("cancelled").count() == 1001
    assert generated.cancel.count() == 1001
    assert sorted(r["ecode"] for r in generated.event.collect())[:2] == ["E001", "E002"]
    combined = generate.add_sample_data(empty_tables(spark), generated)
    assert combined.ticket.count() == 10000
    with pytest.raises(generate.KeyConflictError):
        generate.add_sample_data(combined, generated)


def test_large_sample_data_has_unique_keys(spark):
    from boxoffice.operators import generate

    made = generate.sample_data(spark, 5000, 2000)
    codes = [r.ecode for r in made.event.collect()]
    people = made.spectator.collect()
    assert len(set(codes)) == 5000 and {len(c) for c in codes} == {4}
    assert len({r.semail for r in people}) == 2000 and max(len(v) for r in people for v in (r.sname, r.semail)) <= 20
    assert codes[:999] == [f"E{i:03}" for i in range(1, 1000)]
    assert made.ticket.join(made.event, "ecode", "left_semi").count() == 5000 * 2000
