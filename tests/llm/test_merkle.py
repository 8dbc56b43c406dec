"""Roots and proofs equal those of plain trees, and show which rows changed."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from boxoffice.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """Root and, for each leaf, its siblings from the bottom up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            if place ^ 1 < len(nodes):
                proofs[i].append(nodes[place ^ 1])
            at[i] = place // 2
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def check(spark, rows):
    data = spark.createDataFrame(rows, "id long, kind string, text string").withColumns({"tree": F.lit("mine"), "place": F.lit(1), "hash": F.lit(2)})
    leaf = merkle.leaf_hash(F.col("id"), F.col("kind"), F.col("text"))
    told = merkle.manifest(data.withColumn("leaf", leaf), "kind", "id", "leaf")
    told = told.withColumn("names", merkle.siblings(F.col("proof"))).withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof")))
    groups = defaultdict(list)
    for row in told.withColumn("other", merkle.fold(F.sha2("leaf", 256), F.col("proof"))).collect():
        assert row.tree == "mine" and row.folded == row.root != row.other
        groups[row.kind].append(row)
    assert sum(map(len, groups.values())) == len(rows)
    kinds = sorted(groups, key=lambda k: (k is not None, (k or "").encode()))
    for kind in kinds:
        groups[kind].sort(key=lambda r: (r.id is not None, r.id, r.leaf))
    trees = [plain_tree([r.leaf for r in groups[kind]]) for kind in kinds]
    root, above = plain_tree([subroot for subroot, _ in trees])
    for kind, (subroot, below), rest in zip(kinds, trees, above, strict=True):
        assert {(r.subroot, r.root) for r in groups[kind]} == {(subroot, root)}
        # Repeated rows may swap their proofs.
        assert sorted(r.names for r in groups[kind]) == sorted([*p, *rest] for p in below)


def test_groups_of_many_sizes(spark):
    rows = [(i, f"k{size}", f"text {i}") for size in (1, 2, 3, 5, 8, 33) for i in range(size)]
    check(spark, rows + [(1, None, "x"), (1, None, "x"), (None, None, None), (None, "é", ""), (7, "", "y")])


@pytest.mark.parametrize("n", [1024, 1025, 5000])
def test_trees_beyond_one_block(spark, n):
    check(spark, [(i, "a", str(i)) for i in range(n)] + [(1, "b", "z")])


def test_one_row_and_none(spark):
    check(spark, [(1, "a", "only")])
    none = spark.createDataFrame([], "id long, kind string, leaf string")
    assert merkle.manifest(none, "kind", "id", "leaf").count() == 0
