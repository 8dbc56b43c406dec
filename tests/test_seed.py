"""Hand-traced cases on a small hand-written seed: ten events, ten spectators, 18 tickets, 7 cancellations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boxoffice.operators import deletes, issue, reports, updates
from boxoffice.schema import CANCEL, EVENT, EVENT_UPDATES, SPECTATOR, TICKET, Tables

CODES = ["A100", "A101", "A103", "A104", "A105", "A106", "A107", "A108", "A109", "A110"]
AS_OF = dt.datetime(2023, 12, 1)


@pytest.fixture(scope="module")
def seed(spark):
    day, start = dt.date(2024, 7, 1), "14:00:00"
    events = [(c, f"event {i + 1}", f"location{i // 2 + 1}", day, start, 10) for i, c in enumerate(CODES)]
    spectators = [(n, f"sname{n}", f"semail{n}@mail.com") for n in range(1, 11)]
    tickets = [(1, "A100", 1)] + [(1 + k, "A101", k) for k in range(1, 8)] + [(9, "A103", 1), (10, "A103", 2)]
    tickets += [(10 + k, "A108", k) for k in range(1, 9)]
    cancels = [(t, e, s, AS_OF, "admin") for t, e, s in tickets if t >= 12]
    return Tables(
        event=spark.createDataFrame(events, EVENT),
        spectator=spark.createDataFrame(spectators, SPECTATOR),
        ticket=spark.createDataFrame(tickets, TICKET),
        cancel=spark.createDataFrame(cancels, CANCEL),
    )


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_attendance_and_tickets_per_event(seed):
    day = dt.date(2024, 7, 1)
    assert _rows(reports.attendance_by_location_date(seed), "elocation", "edate", "tickets_issued") == [
        ("location1", day, 8), ("location2", day, 2), ("location4", day, 8)
    ]
    assert _rows(reports.tickets_per_event(seed), "ecode", "count") == [("A100", 1), ("A101", 7), ("A103", 2), ("A108", 8)]


def test_holder_tests(seed):
    has = {r["sno"]: r["has_tickets"] for r in reports.spectator_has_tickets(seed).collect()}
    assert sorted(s for s, v in has.items() if v) == list(range(1, 9))
    valid = sorted(r["sno"] for r in reports.spectator_has_valid_tickets(seed).collect() if r["has_valid"])
    assert valid == list(range(1, 8))


def test_uncancelled_and_all_cancelled(seed):
    by_sno = {r["ecode"]: r["n_uncancelled"] for r in reports.uncancelled_per_event(seed, "sno").collect()}
    assert {k: v for k, v in by_sno.items() if v} == {"A100": 1, "A101": 1, "A103": 1, "A108": 1}
    by_tno = {r["ecode"]: r["n_uncancelled"] for r in reports.uncancelled_per_event(seed, "tno").collect()}
    assert {k: v for k, v in by_tno.items() if v} == {"A100": 1, "A101": 7, "A103": 2, "A108": 1}
    unsold = sorted(r["ecode"] for r in reports.all_tickets_cancelled(seed).collect() if r["all_cancelled"])
    assert unsold == ["A104", "A105", "A106", "A107", "A109", "A110"]


def test_status_valid_and_next_number(seed):
    status = reports.ticket_status(seed)
    assert status.count() == 18
    assert status.where(F.col("case") == "VALID").count() == 11
    assert reports.cancelled_live_tickets(seed).count() == 7
    assert sorted(r["tno"] for r in reports.valid_tickets(seed).collect()) == list(range(1, 11))
    assert sorted(r["tno"] for r in reports.valid_tickets_by_tno(seed).collect()) == list(range(1, 12))
    assert reports.next_ticket_number(seed).first()["tno"] == 19


def _req(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_event_deletions(spark, seed):
    new, out = deletes.delete_events(seed, _req(spark, [(1, "A101")], "seq long, ecode string"), as_of=AS_OF)
    assert new.cancel.count() == 14 and new.ticket.count() == 11
    assert {r["sno"] for r in new.cancel.where("ecode = 'A101'").collect()} == {1}
    new, out = deletes.delete_events(seed, _req(spark, [(1, "A108")], "seq long, ecode string"), as_of=AS_OF)
    assert new.cancel.count() == 7 and new.ticket.count() == 10
    new, _ = deletes.delete_events(seed, _req(spark, [(1, "A100")], "seq long, ecode string"), as_of=AS_OF)
    assert all(r["all_cancelled"] for r in reports.all_tickets_cancelled(new).collect())
    _, out = deletes.delete_events_if_cancelled(seed, _req(spark, [(1, "A100"), (2, "A104")], "seq long, ecode string"))
    assert _rows(out, "seq", "status") == [(1, "refused"), (2, "applied")]


def test_spectator_deletions(spark, seed):
    reqs = _req(spark, [(1, 1), (2, 9), (3, 99)], "seq long, sno long")
    _, out = deletes.delete_spectators(seed, reqs)
    assert _rows(out, "seq", "status") == [(1, "refused"), (2, "applied"), (3, "noop")]
    new, out = deletes.delete_spectators(seed, _req(spark, [(1, 8)], "seq long, sno long"))
    assert out.first()["status"] == "applied"
    assert 18 not in {r["tno"] for r in new.ticket.collect()} and new.cancel.count() == 7
    _, out = deletes.delete_spectators(seed, _req(spark, [(1, 8)], "seq long, sno long"), guard="any")
    assert out.first()["status"] == "refused"
    # A new ticket after spectator 8 is deleted reuses number 18, which the audit log already holds.
    _, issued = issue.issue_tickets(new, _req(spark, [(1, "A100", 9)], "seq long, ecode string, sno long"))
    assert issued.first()["tno"] == 18


def test_issue_cases(spark, seed):
    reqs = _req(spark, [(1, "A104", 1), (2, "ZZZZ", 1), (3, "A104", 1), (4, "A104", 2), (5, "A108", 8)], "seq long, ecode string, sno long")
    _, out = issue.issue_tickets(seed, reqs)
    assert _rows(out, "seq", "status", "reason", "tno") == [
        (1, "applied", None, 19),
        (2, "rejected", "ticket_fk_ecode", None),
        (3, "rejected", "ticket_composite_spec_event", None),
        (4, "applied", None, 20),
        (5, "rejected", "ticket_composite_spec_event", None),
    ]
    new, out = issue.issue_tickets(seed, _req(spark, [(1, "A100", None), (2, "A100", None)], "seq long, ecode string, sno long"))
    assert [r["status"] for r in out.collect()] == ["applied", "applied"]
    counts = {r["ecode"]: r["count"] for r in reports.tickets_per_event(Tables(seed.event, seed.spectator, new, seed.cancel)).collect()}
    assert counts["A100"] == 3


def _update(spark, cols, **vals):
    row = {"seq": 1, "ecode": "A108", "set_columns": cols, "new_ecode": None, "edesc": None, "elocation": None,
           "edate": None, "etime": None, "emax": None, "requested_at": dt.datetime(2024, 6, 1)}
    row.update(vals)
    return spark.createDataFrame([row], EVENT_UPDATES)


def test_reassignment_trigger(spark, seed):
    new, out = updates.update_events(seed, _update(spark, ["elocation"], elocation="location4"), as_of=AS_OF)
    assert out.first()["n_logged"] == 8 and new.cancel.count() == 15
    assert reports.ticket_status(new).count() == 25
    new, out = updates.update_events(seed, _update(spark, ["edesc"], edesc="renamed"), as_of=AS_OF)
    assert new.cancel.count() == 7
    new, out = updates.update_events(seed, _update(spark, ["elocation"], elocation="location4"), only_if_changed=True)
    assert new.cancel.count() == 7 and out.first()["status"] == "applied"
