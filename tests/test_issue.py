"""Batch ticket issuing equals issuing the requests one by one in seq order."""

import os

import pytest

from boxoffice.plans import changes
from tests.conftest import data_root
from tests.sequential import fields_of, issue_one_by_one, load, parse_int


def _outcomes(df):
    return {r["seq"]: (r["status"], r["reason"], r["tno"]) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("reuse", [True, False])
def test_issue_ticket_batch_matches_one_by_one(spark, folder, reuse):
    d = os.path.join(data_root(), folder)
    tickets, events, spectators = load(d, "ticket_book"), load(d, "event_catalog"), load(d, "spectator_roll")
    numbers = [t["tno"] for t in tickets] + ([] if reuse else [c["tno"] for c in load(d, "cancel_log")])
    expected = issue_one_by_one(tickets, events, spectators, load(d, "ticket_requests"), max(numbers, default=0))
    job = changes.issue_ticket_batch if reuse else changes.issue_ticket_batch_no_reuse
    assert _outcomes(job(spark, d)) == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_issue_tickets_from_commands(spark, folder):
    d = os.path.join(data_root(), folder)
    tickets, events, spectators = load(d, "ticket_book"), load(d, "event_catalog"), load(d, "spectator_roll")
    expected, requests = {}, []
    for row in load(d, "command_lines"):
        line = row["line"]
        if not line.startswith("E") or "#" not in line:
            continue
        f = fields_of(line)
        if len(f) < 2:
            expected[row["seq"]] = ("rejected", "malformed", None)
        elif parse_int(f[1]) is None:
            expected[row["seq"]] = ("rejected", "invalid_input", None)
        else:
            requests.append({"seq": row["seq"], "ecode": f[0], "sno": parse_int(f[1])})
    base = max((t["tno"] for t in tickets), default=0)
    expected.update(issue_one_by_one(tickets, events, spectators, requests, base))
    assert _outcomes(changes.issue_tickets_from_commands(spark, d)) == expected
