"""Set-based inserts, guarded event deletion and ticket restore equal their one-by-one application."""

import os

import pytest

from boxoffice.plans import changes
from tests.conftest import data_root
from tests.sequential import (
    delete_events_if_cancelled_one_by_one,
    insert_events_one_by_one,
    insert_spectators_one_by_one,
    load,
    restore_one_by_one,
)

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_insert_spectators(spark, folder):
    d = os.path.join(data_root(), folder)
    expected = insert_spectators_one_by_one(load(d, "spectator_roll"), load(d, "command_lines"))
    got = {r["seq"]: (r["sno"], r["status"], r["reason"]) for r in changes.insert_spectators_from_commands(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_insert_events(spark, folder):
    d = os.path.join(data_root(), folder)
    expected = insert_events_one_by_one(load(d, "event_catalog"), load(d, "command_lines"))
    got = {r["seq"]: (r["ecode"], r["status"], r["reason"]) for r in changes.insert_events_from_commands(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_delete_events_if_cancelled(spark, folder):
    d = os.path.join(data_root(), folder)
    expected = delete_events_if_cancelled_one_by_one(
        load(d, "event_catalog"), load(d, "ticket_book"), load(d, "spectator_roll"), load(d, "cancel_log"), load(d, "command_lines")
    )
    got = {r["seq"]: (r["ecode"], r["status"], r["n_tickets_deleted"]) for r in changes.delete_events_if_cancelled(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_restore_audited_tickets(spark, folder):
    d = os.path.join(data_root(), folder)
    expected = restore_one_by_one(load(d, "ticket_book"), load(d, "event_catalog"), load(d, "spectator_roll"), load(d, "cancel_log"))
    got = {(r["tno"], r["ecode"], r["sno"]): (r["status"], r["reason"]) for r in changes.restore_audited_tickets(spark, d).collect()}
    assert got == expected


def test_insert_tickets_one_by_one(spark):
    from boxoffice.operators.inserts import insert_tickets
    from boxoffice.schema import CANCEL, EVENT, SPECTATOR, TICKET, Tables

    # Made-up tables and requests: number and pair conflicts, NULL references, a long code.
    t = Tables(
        spark.createDataFrame([("A100", "d", "v", None, None, None), ("A101", "d", "v", None, None, None)], EVENT),
        spark.createDataFrame([(1, "a", "a"), (2, "b", "b")], SPECTATOR),
        spark.createDataFrame([(1, "A100", 1)], TICKET),
        spark.createDataFrame([], CANCEL),
    )
    reqs = [(1, 5, "A100", 2), (2, 5, "A101", 2), (3, 6, "A100", 2), (4, 7, "A101", None), (5, 8, "A101", None),
            (6, 1, "A101", 1), (7, None, "A101", 1), (8, 9, "A100X", 1), (9, 10, "ZZZZ", 1), (10, 11, "A101", 99),
            (11, 12, "A100", 1), (12, 13, "A10", 1)]
    df = spark.createDataFrame(reqs, "seq long, tno long, ecode string, sno long").selectExpr("tno", "ecode", "sno", "struct(seq) AS ord")
    _, out = insert_tickets(t, df)
    got = {r["ord"]["seq"]: (r["status"], r["reason"]) for r in out.collect()}
    assert got == {
        1: ("applied", None), 2: ("rejected", "ticket_pkey"), 3: ("rejected", "ticket_composite_spec_event"),
        4: ("applied", None), 5: ("applied", None), 6: ("rejected", "ticket_pkey"), 7: ("rejected", "not_null"),
        8: ("rejected", "value_too_long"), 9: ("rejected", "ticket_fk_ecode"), 10: ("rejected", "ticket_fk_sno"),
        11: ("rejected", "ticket_composite_spec_event"), 12: ("rejected", "ticket_fk_ecode"),
    }
