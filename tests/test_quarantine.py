"""Rows that break a rule leave the tables, and nothing else does."""

import datetime as dt
import os

import pytest

from boxoffice.operators.quarantine import ENFORCE_TABLE_RULES_SQL, enforce_table_rules, list_moved
from boxoffice.plans import tables
from boxoffice.schema import STORED, Tables
from tests.conftest import data_root
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_against_sql(spark, folder):
    d = os.path.join(data_root(), folder)
    assert_same(tables.enforce_table_rules(spark, d), ENFORCE_TABLE_RULES_SQL, d)


def test_every_rule(spark):
    day, now = dt.date(2024, 7, 1), dt.datetime(2024, 6, 1)
    rows = {
        # Made up to break one rule each.
        "event": [
            ("A", "d" * 20 + "  ", None, None, None, None),
            ("B", "d" * 21, "v", dt.date(2024, 8, 1), "10:00:00", 1),
            ("C", "d", "v", dt.date(2024, 8, 1), "08:00:00", 0),
            ("D", "d", "v", day, "08:00:00", 0),
            ("E", "d", "v", day, "08:59:59", 1),
        ],
        "spectator": [(1, "Ann", None), (2, "Bob", "b" * 21), (3, "Cid", "c")],
        "ticket": [(1, "B", 2), (2, "A", 2), (3, "A", 1), (4, "A", 1), (5, None, 1), (6, None, 1), (7, "A", 9), (8, "a", 1), (9, "A", 3), (0, "A", 3)],
        "cancel": [(1, "A", 1, now, "u" * 129), (1, "ABCDE", 1, now, "u"), (77, "ZZ", 1, now, "u"), (77, "ZZ", 1, now, "u")],
    }
    kept, moved = enforce_table_rules(Tables(**{name: spark.createDataFrame(rows[name], STORED[name][1]) for name in STORED}))
    found = {(r.table_name, r.key_value): r.reason for r in list_moved(moved).where("table_name != 'cancel'").collect()}
    assert found == {
        ("event", "B"): "value_too_long",
        ("event", "C"): "check_edate",
        ("event", "D"): "check_emax",
        ("event", "E"): "check_etime",
        ("spectator", "2"): "value_too_long",
        ("ticket", "1"): "ticket_fk_ecode",
        ("ticket", "2"): "ticket_fk_sno",
        ("ticket", "4"): "ticket_composite_spec_event",
        ("ticket", "7"): "ticket_fk_sno",
        ("ticket", "8"): "ticket_fk_ecode",
        ("ticket", "9"): "ticket_composite_spec_event",
    }
    assert moved["cancel"].count() == 2 and kept.cancel.count() == 2
    assert list_moved(enforce_table_rules(kept)[1]).count() == 0
