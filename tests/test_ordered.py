"""The skew-safe previous-row helper and gapless numbering equal their plain sequential definitions."""

import random

from boxoffice.operators.numbering import number_in_order
from boxoffice.operators.ordered import previous_in_key


def test_previous_in_key_with_a_hot_key(spark):
    rng = random.Random(7)
    # Made-up rows: key "hot" holds about two thirds of them, with gaps in seq.
    rows = [("hot" if rng.random() < 0.66 else f"k{rng.randrange(20)}", s * 3, rng.choice([None, "x", "y"])) for s in range(3000)]
    df = spark.createDataFrame(rows, "key string, seq long, v string")
    got = {r["seq"]: r["prev_v"] for r in previous_in_key(df, ["key"], "seq", ["v"], partitions=7).collect()}
    expected, last = {}, {}
    for key, seq, v in sorted(rows, key=lambda r: r[1]):
        expected[seq] = last.get(key)
        last[key] = v
    assert got == expected


def test_number_in_order_is_gapless(spark):
    rng = random.Random(3)
    seqs = rng.sample(range(10**9), 5000)
    df = spark.createDataFrame([(s,) for s in seqs], "seq long")
    got = {r["seq"]: r["k"] for r in number_in_order(df, "seq", partitions=9).collect()}
    assert got == {s: i + 1 for i, s in enumerate(sorted(seqs))}
