"""A manifest that proves which rows a dataset holds: Merkle trees with a proof for every row.

Every row is a leaf.  The leaves of each group form a binary tree, and the groups'
roots, in order, form one more tree on top.  A node alone at the end of its level
is hashed alone.  Levels are hashed in blocks of `BLOCK` neighbours, so a tree of
a billion leaves takes three shuffles.

Proofs come from pointer jumping.  Each node first holds the one step to its
parent: its sibling and the side that this stands on.  Then each node takes over
the steps of the ancestor that its own steps lead to, which doubles the distance,
until all leaves reach the root.  After each join only those nodes stay that
later ones ask for, so the number of rows falls as the proofs grow.

Groups may be null and come in their order, null first.  Rows of a group come by
`order`, null first, then by leaf; repeated rows are leaves of their own, and equal
in all but their proofs.  An empty table gives an empty manifest.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.common import small
from boxoffice.operators.numbering import number_in_order
from boxoffice.session import cut_lineage

BLOCK_LEVELS = 10
BLOCK = 1 << BLOCK_LEVELS
#: A step of a proof: where the sibling stands, then its hash.
ALONE, LEFT, RIGHT = b"\0", b"\1", b"\2"
STEP = 33
#: Ancestors handed to every executor, some hundred bytes each; more are joined by a shuffle.
BROADCAST_ANCESTORS = 100_000


def spelled(*values: Column) -> Column:
    """Values as one string from which they can be told apart: byte length, colon and value, or a dash for a null."""
    texts = [v.cast("string") for v in values]
    return F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def leaf_hash(*values: Column) -> Column:
    return F.sha2(spelled(*values), 256)


def _parent(children: list[bytes]) -> bytes:
    return hashlib.sha256("".join(c.hex() for c in children).encode()).digest()


def _hash_block(leaves: pa.Array, block: pa.Array, size: pa.Array) -> pa.Array:
    """The step from every node of a block to its parent, as far up as the block is a tree of its own, and what it comes to there."""
    out = []
    for row, number, leaf_count in zip(leaves.to_pylist(), block.to_pylist(), size.to_pylist(), strict=True):
        steps, height = [], min((leaf_count - 1).bit_length(), BLOCK_LEVELS)
        for level in range(height):
            for i in range(len(row)):
                other = i ^ 1
                side = ALONE + bytes(STEP - 1) if other == len(row) else (RIGHT if other > i else LEFT) + row[other]
                steps.append({"level": level, "place": (number * BLOCK >> level) + i, "step": side})
            row = [_parent(row[i : i + 2]) for i in range(0, len(row), 2)]
        out.append({"steps": steps, "height": height, "hash": row[0]})
    step = pa.struct([("level", pa.int32()), ("place", pa.int64()), ("step", pa.binary())])
    return pa.array(out, pa.struct([("steps", pa.list_(step)), ("height", pa.int32()), ("hash", pa.binary())]))


def _build(leaves: DataFrame, largest: int) -> tuple[DataFrame, DataFrame]:
    """Steps (tree, level, place, step) of all nodes below the roots, and roots (tree, level, hash).

    `leaves` has tree, place (from 0), size (of the tree) and hash; `largest` is the largest size.
    """
    hash_block = F.arrow_udf(_hash_block, "steps array<struct<level: int, place: bigint, step: binary>>, height int, hash binary")
    steps, roots, level = [], [], 0
    while True:
        row = F.sort_array(F.collect_list(F.struct("place", "hash")))["hash"]
        blocks = leaves.groupBy("tree", "size", F.shiftright("place", BLOCK_LEVELS).alias("block")).agg(row.alias("row"))
        hashed = cut_lineage(blocks.select("tree", "size", "block", hash_block("row", "block", "size").alias("top")))
        inner = hashed.select("tree", F.inline("top.steps"))
        steps.append(inner.select("tree", (F.col("level") + level).alias("level"), "place", "step"))
        roots.append(hashed.where(F.col("size") <= BLOCK).select("tree", (F.col("top.height") + level).alias("level"), "top.hash"))
        if largest <= BLOCK:
            break
        size = F.ceil(F.col("size") / BLOCK).cast("long").alias("size")
        leaves = hashed.where(F.col("size") > BLOCK).select("tree", F.col("block").alias("place"), size, "top.hash")
        largest, level = -(-largest // BLOCK), level + BLOCK_LEVELS
    for more_steps, more_roots in zip(steps[1:], roots[1:], strict=True):
        steps[0], roots[0] = steps[0].unionByName(more_steps), roots[0].unionByName(more_roots)
    return steps[0], roots[0]


def _prove(steps: DataFrame, roots: DataFrame, largest: int) -> DataFrame:
    """`proof` for every leaf (tree, place): the steps up to its root, and then those that `roots` (tree, level, proof) hold."""
    top = roots.select("tree", "level", F.lit(0).cast("long").alias("place"), "proof", F.lit(None).cast("int").alias("up"), F.lit(True).alias("is_root"))
    below = steps.select("tree", "level", "place", F.col("step").alias("proof"), (F.col("level") + 1).cast("int").alias("up"), F.lit(False).alias("is_root"))
    nodes, reach = top.unionByName(below), 1
    height = max(largest - 1, 0).bit_length()
    while reach < height + 1:
        asked = F.col("level") % (2 * reach)
        ancestors = cut_lineage(nodes.where(F.col("is_root") | (asked == reach)).select(
            "tree", F.col("level").alias("up"), F.col("place").alias("up_place"), F.col("proof").alias("rest"), F.col("up").alias("next_up")
        ))
        asking = nodes.where(F.col("is_root") | (asked == 0)).withColumn("up_place", F.expr("shiftright(place, up - level)"))
        joined = asking.join(small(ancestors, BROADCAST_ANCESTORS), ["tree", "up", "up_place"], "left")
        proof = F.concat("proof", F.coalesce("rest", F.lit(b"")))
        nodes = cut_lineage(joined.select("tree", "level", "place", proof.alias("proof"), F.col("next_up").alias("up"), "is_root"))
        reach *= 2
    return nodes.where("level = 0").select("tree", "place", "proof")


def manifest(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """`rows` with `subroot`, `root` (lowercase hex) and `proof` (steps for `fold`).  `leaf` names the column of leaf hashes.

    Only the columns given are carried along, so leave long texts out.
    """
    key = F.struct(F.col(group), F.col(order), F.col(leaf))
    numbered = cut_lineage(number_in_order(rows.select(F.struct("*").alias("row"), key.alias("key")), "key"))
    member = F.col(f"key.{group}").alias("member")
    trees = cut_lineage(numbered.groupBy(member).agg(F.min("k").alias("tree"), F.count("*").alias("size")))
    largest, n_trees = trees.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*")).first()
    placed = numbered.join(small(trees), F.col(f"key.{group}").eqNullSafe(F.col("member")))
    placed = cut_lineage(placed.select("row", "tree", (F.col("k") - F.col("tree")).alias("place"), "size", F.unhex(f"key.{leaf}").alias("hash")))

    steps, subroots = _build(placed.drop("row"), largest)
    subroots = cut_lineage(subroots)
    ranked = number_in_order(subroots.select(F.col("tree").alias("group_tree"), "level", "hash"), "group_tree")
    ranked = cut_lineage(ranked.withColumn("place", F.col("k") - 1))
    top_leaves = ranked.select(F.lit(0).cast("long").alias("tree"), "place", F.lit(n_trees).cast("long").alias("size"), "hash")
    top_steps, top_root = _build(top_leaves, n_trees)
    top_root = cut_lineage(top_root)
    top_proofs = _prove(top_steps, top_root.select("tree", "level", F.lit(b"").alias("proof")), n_trees)
    group_roots = ranked.join(top_proofs.drop("tree"), "place").select(F.col("group_tree").alias("tree"), "level", "proof", "hash")
    group_roots = cut_lineage(group_roots)

    proofs = _prove(steps, group_roots.drop("hash"), largest)
    told = placed.select("row", "tree", "place").join(proofs, ["tree", "place"])
    told = told.join(small(group_roots.select("tree", F.lower(F.hex("hash")).alias("subroot"))), "tree")
    root = top_root.first()
    return told.select("row.*", "subroot", F.lit(root and root["hash"].hex()).alias("root"), "proof")


def _steps(proof: Column) -> Column:
    count = (F.length(proof) / STEP).cast("int")
    places = F.slice(F.sequence(F.lit(0), count), F.lit(1), count)
    return F.transform(places, lambda i: F.substring(proof, i * STEP + 1, F.lit(STEP)))


def _side(step: Column) -> Column:
    return F.substring(step, F.lit(1), F.lit(1))


def _sibling(step: Column) -> Column:
    return F.lower(F.hex(F.substring(step, F.lit(2), F.lit(STEP - 1))))


def siblings(proof: Column) -> Column:
    """The hashes that a proof names, from the leaf's sibling up."""
    return F.transform(F.filter(_steps(proof), lambda s: _side(s) != F.lit(ALONE)), _sibling)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that `leaf` and a proof lead to; the manifest's own root, unless the row has changed."""

    def parent(node: Column, step: Column) -> Column:
        left = F.when(_side(step) == F.lit(LEFT), _sibling(step)).otherwise("")
        right = F.when(_side(step) == F.lit(RIGHT), _sibling(step)).otherwise("")
        return F.sha2(F.concat(left, node, right), 256)

    return F.aggregate(_steps(proof), leaf, parent)
