"""Repaired conversations equal those of a plain search over all edits, also where one spans many partitions."""

import random
from collections import defaultdict

import pytest

from boxoffice.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string"
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}
FULL = {"u": "user", "a": "assistant"}


def plain_repair(rows):
    """Least cost, then least audit, with the turns that they leave: best way to each last turn, row by row."""
    best, seen = {"": (0, "", [])}, set()

    def offer(ways, last, way):
        if last not in ways or way[:2] < ways[last][:2]:
            ways[last] = way

    def insert():
        for _ in range(3):
            for last, (cost, audit, turns) in list(best.items()):
                offer(best, DUE[last], (cost + 3, audit + "I", [*turns, (FULL[DUE[last]], "")]))

    for role, text in rows:
        insert()
        bare = text.rstrip(" \t\n\r\f\v")
        lost, cut = not bare or (role, text) in seen, bare[-1:] not in (".", "!", "?")
        seen.add((role, text))
        ways = {}
        for last, (cost, audit, turns) in best.items():
            offer(ways, last, (cost + 4, audit + "D", turns))
            if not lost:
                cost += 3 * cut
                if role[:1] == DUE[last] or role[:1] == "s" and not last:
                    offer(ways, role[:1], (cost, audit + "K", [*turns, (role, text)]))
                offer(ways, DUE[last], (cost + 3, audit + "R", [*turns, (FULL[DUE[last]], text)]))
        best = ways
    insert()
    return min((best[last] for last in ("", "a") if last in best), key=lambda way: way[:2])


def check(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA)
    plan = turn_repair.plan_repairs(turns).cache()
    audits, repaired, conversations = defaultdict(str), defaultdict(list), defaultdict(list)
    for row in plan.orderBy("place").collect():
        audits[row.conv_id] += row.edits
    for row in turn_repair.repaired_turns(turns, plan).orderBy("place", "step").collect():
        repaired[row.conv_id].append((row.role, row.text))
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1], r[2] or "", r[3] or "")):
        conversations[conv].append((role or "", text or ""))
    assert set(audits) == set(conversations)
    for conv, said in conversations.items():
        _, audit, left = plain_repair(said)
        assert (audits[conv], repaired[conv]) == (audit, left), conv
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for said in conversations.values() for a, b in zip(said, said[1:]))
    assert sum(r.illegal for r in plan.collect()) == illegal


@pytest.mark.parametrize("seed", range(2))
def test_made_up_conversations(spark, seed):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "cut off", "", " \t", "Why? ", "é."]
    rows = []
    for conv in range(150):
        for turn in range(rng.randrange(1, 12)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None])
            rows.append((conv or None, rng.choice([turn, turn, turn, None]), role, rng.choice([*texts, f"{turn}.", f"{turn} of {conv}", None])))
    check(spark, rows + rows[:40])


def test_conversation_across_partitions(spark):
    """Long stretches of one role, and alternating ones, beside short conversations."""
    rng = random.Random(5)
    rows = [(1, 0, "user", "Hello."), (1, 1, "assistant", "Hello!"), (3, 0, "system", "Be brief.")]
    turn = 0
    while turn < 4000:
        length, roles = rng.choice([1, 2, 3, 700]), rng.choice([["user"], ["assistant"], ["user", "assistant"], ["system"]])
        for i in range(length):
            rows.append((2, turn, roles[i % len(roles)], f"{turn}{rng.choice(['.', '', '?'])}"))
            turn += 1
    check(spark, rows)


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    plan = turn_repair.plan_repairs(turns)
    assert plan.count() == turn_repair.repaired_turns(turns, plan).count() == 0
