"""Set-based deletions equal the command lines applied one by one."""

import os
from collections import Counter
from datetime import datetime

import pytest

from boxoffice.plans import changes
from boxoffice.schema import read_table
from tests.conftest import data_root
from tests.sequential import delete_events_one_by_one, delete_spectators_one_by_one, load

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("guard", ["valid", "any"])
def test_delete_spectators(spark, folder, guard):
    d = os.path.join(data_root(), folder)
    expected = delete_spectators_one_by_one(
        load(d, "spectator_roll"), load(d, "ticket_book"), load(d, "cancel_log"), load(d, "command_lines"), guard
    )
    if guard == "valid":
        got = {r["seq"]: (r["sno"], r["status"], r["reason"], r["n_tickets_deleted"]) for r in changes.delete_spectators_guarded(spark, d).collect()}
    else:
        expected = {k: v[:3] for k, v in expected.items()}
        got = {r["seq"]: (r["sno"], r["status"], r["reason"]) for r in changes.delete_spectators_any_ticket(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("match", ["ecode", "tno"])
def test_delete_events_with_audit(spark, folder, match):
    d = os.path.join(data_root(), folder)
    expected, audit = delete_events_one_by_one(
        load(d, "event_catalog"), load(d, "ticket_book"), load(d, "cancel_log"), load(d, "command_lines"), match
    )
    job = changes.delete_events_with_audit if match == "ecode" else changes.delete_events_audit_holders
    result = job(spark, d)
    got = {r["seq"]: (r["ecode"], r["status"], r["n_logged"], r["n_tickets_deleted"]) for r in result.collect()}
    assert got == expected
    out_dir = result.inputFiles()[0].rsplit("/outcomes.parquet", 1)[0]
    cancel = read_table(spark, out_dir, "cancel")
    n_before = len(load(d, "cancel_log"))
    assert cancel.count() == n_before + len(audit)
    after = Counter((r["tno"], r["ecode"], r["sno"], r["cdate"], r["cuser"]) for r in cancel.collect())
    before = Counter((c["tno"], c["ecode"], c["sno"], c["cdate"], c["cuser"]) for c in load(d, "cancel_log"))
    appended = sorted((tno, e, s, when, who) for (tno, e, s, when, who), n in (after - before).items() for _ in range(n))
    assert appended == sorted((tno, e, s, datetime(2024, 6, 15), "admin") for tno, e, s in audit)
