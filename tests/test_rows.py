"""Typing text rows into table columns, with explicit formats and column-named errors."""

import datetime as dt

from boxoffice.sources.rows import load_rows


def test_event_rows(spark):
    # Made-up rows covering padding, trailing-space excess and each conversion failure.
    good, bad = load_rows(
        spark,
        "event",
        [
            ("AB", "desc", "venue", "2024-7-5", "9:00", "10"),
            ("ABCD  ", "x" * 20 + "   ", None, None, None, None),
            ("ABCDE", "d", "v", "2024-07-01", "10:00", "1"),
            ("A100", "d", "v", "07/05/2024", "10:00", "1"),
            ("A101", "d", "v", "2024-07-01", "25:00", "1"),
            ("A102", "d", "v", "2024-07-01", "10:00", "40000"),
        ],
    )
    assert sorted(tuple(r) for r in good.collect()) == [
        ("AB  ", "desc", "venue", dt.date(2024, 7, 5), "09:00:00", 10),
        ("ABCD", "x" * 20, None, None, None, None),
    ]
    assert sorted(((r["ecode"], r["error"]) for r in bad.collect()), key=lambda x: (x[0] or "", x[1])) == [
        (None, "ecode"), ("A100", "edate"), ("A101", "etime"), ("A102", "emax")
    ]


def test_month_first_dates_and_cancel_rows(spark):
    # Month-first dates, as in a hand-written seed file.
    good, _ = load_rows(spark, "event", [("A100", "d", "v", "07/01/2024", "14:00", 10)], date_format="MM/dd/yyyy")
    assert good.first()["edate"] == dt.date(2024, 7, 1)
    good, bad = load_rows(spark, "cancel", [(12, "A108", 2, "2023-12-01 00:00", "admin"), ("x", "A108", 2, "2023-12-01 00:00", "admin")])
    assert good.first()["cdate"] == dt.datetime(2023, 12, 1)
    assert bad.first()["error"] == "tno"
