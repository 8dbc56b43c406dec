"""Near-duplicate embeddings: a neighbour graph refined by NN-descent, cut at a cosine.

1. Equal vectors are one node.  Nodes start out with their best neighbours among
   those on the same side of several random hyperplanes.
2. Vectors at or above the threshold are linked, and linked nodes form groups.
   Each comparison hands on ties, as few as connect all that it found linked.
3. A list that is full of links may leave some out, so it is lengthened: its links
   pass to the node's group, and the best neighbours outside the group move up.
4. Refinement: the neighbours of a node, taken both ways, are likely neighbours of
   each other, so they are compared.  Steps 2 to 4 repeat until no list holds a link
   to another group.
5. An audit compares a sample of nodes with all vectors.  Nodes are rated apart by
   how many links they have, so that a large group can't hide what small ones lack.
   While the groups miss more than `1 - LEAST_RECALL` of the links of any such
   class, further hyperplanes follow.
6. Links are counted within the groups, exactly.  In a large group, vectors within half
   the threshold's angle of its centre all link and are only counted; the others are
   compared with the whole group, in blocks.

Only vectors with equal labels and lengths are compared.  Those without a label,
null or zero vectors, and vectors with null or non-finite components link with
nothing.  Null ids count as copies without being a group's smallest id.  An empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.llm.common import small
from boxoffice.llm.simhash import merge
from boxoffice.operators.components import connected_components
from boxoffice.session import cut_lineage

LEAST_COSINE = 0.98
NEIGHBOURS = 5
HYPERPLANE_SETS = 8
CODE_BITS = 30
BUCKET_ROWS = 64
RUN_ROWS = 4 * BUCKET_ROWS
BLOCK_ROWS = 2000
TASK_ROWS = 20_000
AUDIT_ROWS = 1000
#: Samples drawn one after the other while none of their vectors has a link.
AUDITS = 4
#: Vectors this close (in radians) to half the threshold's angle are compared, so that rounding decides nothing.
ANGLE_ROUNDING = 1e-6
LEAST_RECALL = 0.99
#: Links this close to the threshold may round to either side of it; the audit doesn't ask for them.
ROUNDING = 1e-9
PAIRS = "a long, b long, cosine double, tie boolean"


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def best_pairs(rows: pd.DataFrame, unit: np.ndarray, keep: int, least: float) -> tuple[np.ndarray, ...]:
    """Pairs (id, id, cosine, tie) of a few rows from different groups, all compared.

    Each row gets its `keep` nearest others, as far as one of both gains: `worst` is
    what a row has.  Ties connect all rows that links of at least `least` connect.
    """
    ids, group, worst = (rows[k].to_numpy() for k in ("id", "component", "worst"))
    cosine = np.where(group[:, None] != group, unit @ unit.T, -2)
    n = min(keep, len(ids) - 1)
    near = np.argpartition(-cosine, n - 1, axis=1)[:, :n]
    i, j = np.repeat(np.arange(len(ids)), n), near.ravel()
    gains = cosine[i, j] > np.minimum(worst[i], worst[j])
    i, j = i[gains], j[gains]
    tie = np.zeros(len(i), bool)
    linked = cosine >= least
    if linked.any():
        root = np.arange(len(ids))
        merge(root, *np.nonzero(linked))
        tied = np.flatnonzero(root != np.arange(len(ids)))
        i, j, tie = np.append(i, tied), np.append(j, root[tied]), np.append(tie, np.ones(len(tied), bool))
    return ids[i], ids[j], cosine[i, j], tie


def runs(keys: np.ndarray, longest: int) -> Iterator[slice]:
    """Stretches of equal neighbouring keys, at most `longest` new rows each; a further stretch of a key starts with the last row of the one before."""
    ends = [*(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    start = 0
    for end in ends:
        for at in range(start, end, longest):
            yield slice(max(at - 1, start), min(at + longest, end))
        start = end


def compare_buckets(least: float):
    """A function on rows (`id`, `component`, `vector`, `worst`, `place`) that compares those of each `bucket`."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, same in rows.groupby(rows["vector"].map(len)):
            same = same.sort_values(["bucket", "place", "id"])
            unit = unit_rows(same["vector"])
            for run in runs(same["bucket"].to_numpy(), RUN_ROWS):
                if run.stop - run.start > 1:
                    found.append(best_pairs(same.iloc[run], unit[run], NEIGHBOURS, least))
        parts = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [[], [], [], []]
        return pd.DataFrame(dict(zip(["a", "b", "cosine", "tie"], parts, strict=True)))

    return compare


def with_group(rows: DataFrame, groups: DataFrame | None, key: str = "id", name: str = "component") -> DataFrame:
    """`rows` with the group of the node `key`, which is the node itself where `groups` doesn't hold it."""
    if groups is None:
        return rows.withColumn(name, F.col(key))
    known = groups.select(F.col("node").alias(key), F.col("component").alias(name))
    return rows.join(known, key, "left").withColumn(name, F.coalesce(name, key))


def tasks(nodes: DataFrame, rows_each: int) -> int:
    return max(1, nodes.count() * rows_each // TASK_ROWS)


def hyperplane_pairs(nodes: DataFrame, groups: DataFrame | None, round_no: int, least: float) -> DataFrame:
    """Pairs of near nodes among those that share a bucket of some hyperplane set."""

    @F.pandas_udf("array<struct<code: long, place: double>>")
    def codes(vectors: pd.Series) -> pd.Series:
        out = np.empty(len(vectors), object)
        for length, rows in vectors.groupby(vectors.map(len)).groups.items():
            at = vectors.index.get_indexer(rows)
            planes = np.random.default_rng([round_no, length]).standard_normal((length, HYPERPLANE_SETS, CODE_BITS + 1))
            side = np.einsum("nd,dsb->nsb", unit_rows(vectors.iloc[at]), planes)
            code = (side[:, :, 1:] > 0) @ (1 << np.arange(CODE_BITS)[::-1])
            for i, c, p in zip(at, code.tolist(), side[:, :, 0].tolist(), strict=True):
                out[i] = [{"code": x, "place": y} for x, y in zip(c, p, strict=True)]
        return pd.Series(out)

    sizes = cut_lineage(nodes.groupBy("label").agg(F.count(F.lit(1)).alias("rows")))
    bits = F.least(F.lit(CODE_BITS), F.greatest(F.lit(0), F.ceil(F.log2(F.col("rows") / BUCKET_ROWS)))).cast("int")
    placed = (
        with_group(nodes, groups)
        .join(small(sizes), "label")
        .select("id", "component", "label", "vector", bits.alias("bits"), F.posexplode(codes("vector")).alias("planes", "x"))
        .withColumn("bucket", F.expr(f"xxhash64(label, planes, x.code div shiftleft(1L, {CODE_BITS} - bits))"))
        .select("id", "component", "vector", "bucket", "x.place", F.lit(-2.0).alias("worst"))
    )
    task = F.pmod("bucket", F.lit(tasks(nodes, HYPERPLANE_SETS)))
    return placed.groupBy(task.alias("task")).applyInPandas(compare_buckets(least), PAIRS)


def best_neighbours(pairs: DataFrame, groups: DataFrame | None) -> DataFrame:
    """The best pairs (`a`, `b`, `cosine`, `inside`) of every node `a`: some `inside` its group, and as many outside."""
    both = pairs.select("a", "b", "cosine").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine"))
    both = both.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    both = with_group(with_group(both, groups, "a", "of_a"), groups, "b", "of_b").withColumn("inside", F.col("of_a") == F.col("of_b"))
    rank = F.row_number().over(Window.partitionBy("a", "inside").orderBy(F.desc("cosine"), "b"))
    return both.withColumn("rank", rank).where(F.col("rank") <= NEIGHBOURS).select("a", "b", "cosine", "inside")


def refine(nodes: DataFrame, groups: DataFrame | None, lists: DataFrame, least: float) -> DataFrame:
    """Pairs of near nodes among the neighbours of every node."""
    outside = F.when(~F.col("inside"), F.col("cosine"))
    worst = F.when(F.count(outside) == NEIGHBOURS, F.min(outside)).otherwise(-2.0).alias("worst")
    known = with_group(nodes.join(lists.groupBy(F.col("a").alias("id")).agg(worst), "id"), groups)
    around = lists.select(F.col("a").alias("centre"), F.col("b").alias("id")).unionByName(
        lists.select(F.col("b").alias("centre"), F.col("a").alias("id"))
    )
    around = around.distinct()
    # A node that very many name as a neighbour is several centres.
    busy = cut_lineage(around.groupBy("centre").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > RUN_ROWS))
    part = F.pmod(F.xxhash64("id"), F.ceil(F.coalesce("n", F.lit(1)) / RUN_ROWS))
    met = around.join(small(busy), "centre", "left").select("id", F.xxhash64("centre", part).alias("bucket"), F.lit(0.0).alias("place"))
    task = F.pmod("bucket", F.lit(tasks(nodes, 2 * NEIGHBOURS)))
    rows = met.join(known, "id").select("id", "component", "vector", "bucket", "place", "worst")
    return rows.groupBy(task.alias("task")).applyInPandas(compare_buckets(least), PAIRS)


def link_groups(nodes: DataFrame, least: float, groups: DataFrame | None, lists: DataFrame | None, round_no: int) -> tuple[DataFrame | None, DataFrame]:
    """Groups and lists after further hyperplanes, refined until no list holds a link to another group."""
    found, refined = hyperplane_pairs(nodes, groups, round_no, least), False
    while True:
        found = cut_lineage(found)
        ties = found.where("tie").select("a", "b")
        linked = not ties.isEmpty()
        if linked:
            known = [] if groups is None else [groups.select(F.col("node").alias("a"), F.col("component").alias("b"))]
            groups = small(connected_components(reduce(DataFrame.unionByName, known, ties)))
        near = found.where("not tie").select("a", "b", "cosine")
        lists = cut_lineage(best_neighbours(near if lists is None else near.unionByName(lists.drop("inside")), groups))
        if refined and not linked:
            return groups, lists
        found, refined = refine(nodes, groups, lists, least), True


def split_cores(members: DataFrame, least: float, block_rows: int) -> DataFrame:
    """Members of groups of two or more, with `core`: whether they lie so near the centre of a large group that all such link."""
    sizes = cut_lineage(members.groupBy("component").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    grouped = members.join(small(sizes), "component")
    numbers = F.transform("vector", lambda x: x.cast("double"))

    def dot(a: str, b: str) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    large = grouped.where(F.col("n") > block_rows).select("component", numbers.alias("x")).withColumn("norm", F.sqrt(dot("x", "x")))
    means = large.select("component", "norm", F.posexplode("x").alias("at", "x")).groupBy("component", "at").agg(F.avg(F.col("x") / F.col("norm")).alias("x"))
    centres = means.groupBy("component").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "x"))), lambda p: p.x).alias("centre"))
    placed = grouped.join(small(cut_lineage(centres)), "component", "left").withColumn("x", numbers)
    cosine = dot("x", "centre") / F.sqrt(dot("x", "x") * dot("centre", "centre"))
    core = F.coalesce(cosine >= float(np.cos(np.arccos(least) / 2 - ANGLE_ROUNDING)), F.lit(False))
    return placed.select("id", "component", "vector", "copies", core.alias("core"))


def comparisons(split: DataFrame, totals: DataFrame, block_rows: int) -> DataFrame:
    """The members once for each pair of blocks (`low`, `high`) in which they are compared; pairs of core blocks are left out."""
    others = F.ceil(F.col("others") / block_rows)
    cores = F.ceil(F.col("cores") / block_rows)
    block = F.when(F.col("core"), others + F.pmod(F.xxhash64("id"), cores)).otherwise(F.pmod(F.xxhash64("id"), others))
    last = F.when(F.col("core"), others).otherwise(others + cores) - 1
    met = F.explode(F.when(last >= 0, F.sequence(F.lit(0).cast("long"), last)))
    alone = F.col("others") + F.col("cores") > block_rows
    return (
        split.join(totals, "component")
        .select("id", "component", "vector", "copies", alone.alias("alone"), block.alias("block"), met.alias("met"))
        .withColumn("low", F.least("block", "met"))
        .withColumn("high", F.greatest("block", "met"))
        .withColumn("task", F.when(F.col("alone"), F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(64))))
    )


def count_links(members: DataFrame, least: float, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """`id` and `links`: how many vectors of its group each node links with, its copies aside."""
    split = cut_lineage(split_cores(members, least, block_rows))
    totals = split.groupBy("component").agg(
        F.count_if(~F.col("core")).alias("others"),
        F.count_if("core").alias("cores"),
        F.coalesce(F.sum(F.when(F.col("core"), F.col("copies"))), F.lit(0)).alias("core_copies"),
    )
    totals = small(cut_lineage(totals))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, links = [], []
        for _, group in rows.groupby("component"):
            unit, copies, side = unit_rows(group["vector"]), group["copies"].to_numpy(), group["block"].to_numpy()
            linked = unit @ unit.T >= least
            if (group["low"] != group["high"]).any():
                linked &= side[:, None] != side
            else:
                np.fill_diagonal(linked, False)
            ids.append(group["id"].to_numpy())
            links.append(linked @ copies)
        return pd.DataFrame({"id": np.concatenate(ids), "links": np.concatenate(links)})

    cells = comparisons(split, totals, block_rows)
    compared = cells.groupBy("task", "low", "high").applyInPandas(compare, "id long, links long")
    counted = split.where("core").join(totals, "component").select("id", (F.col("core_copies") - F.col("copies")).alias("links"))
    return compared.unionByName(counted).groupBy("id").agg(F.sum("links").alias("links"))


def recall(members: DataFrame, least: float, sample_no: int = 0) -> float | None:
    """The share of its links that a sampled node has within its group, where it is lowest.

    A sample of nodes is compared with all.  The share is averaged over the nodes of
    one class: those with 1 link, 2 to 3, 4 to 7, and so on.  None if no node of the sample has a link.
    """
    sample = members.orderBy(F.xxhash64("id", F.lit(sample_no))).limit(AUDIT_ROWS).select("id", "label", "vector", "component").toPandas()

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        there, found = np.zeros(len(sample), np.int64), np.zeros(len(sample), np.int64)
        for rows in frames:
            keys = [rows["label"], rows["vector"].map(len)]
            for (label, length), group in rows.groupby(keys):
                at = np.flatnonzero((sample["label"] == label) & (sample["vector"].map(len) == length))
                if len(at):
                    asked = sample.iloc[at]
                    linked = unit_rows(asked["vector"]) @ unit_rows(group["vector"]).T >= least + ROUNDING
                    linked &= asked["id"].to_numpy()[:, None] != group["id"].to_numpy()
                    there[at] += linked.sum(axis=1)
                    found[at] += (linked & (asked["component"].to_numpy()[:, None] == group["component"].to_numpy())).sum(axis=1)
        some = there > 0
        yield pd.DataFrame({"id": sample["id"][some], "there": there[some], "found": found[some]})

    counts = members.select("id", "label", "vector", "component").mapInPandas(compare, "id long, there long, found long")
    each = counts.groupBy("id").agg(F.sum("there").alias("there"), F.sum("found").alias("found"))
    classes = each.groupBy(F.floor(F.log2("there")).alias("class")).agg(F.avg(F.col("found") / F.col("there")).alias("share"))
    return classes.agg(F.min("share")).first()[0]


def near_duplicate_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """`vec_id`, `n_links`, `component_id` and `kept` for every row of `vectors` (`vec_id`, `embedding`, `label`)."""
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & sound & F.exists(numbers, lambda x: x != 0)
    rows = vectors.select("vec_id", "label", F.when(usable, F.col("embedding")).alias("vector"))
    nodes = rows.where("vector is not null").groupBy("label", "vector")
    nodes = nodes.agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")).where("id is not null")
    nodes = cut_lineage(nodes)
    groups, lists, round_no = None, None, 0
    while True:
        groups, lists = link_groups(nodes, least, groups, lists, round_no)
        members = cut_lineage(with_group(nodes, groups))
        shares = (recall(members, least, sample_no) for sample_no in range(AUDITS))
        if next((share for share in shares if share is not None), 1.0) >= LEAST_RECALL:
            break
        round_no += 1
    links = cut_lineage(members.drop("vector").join(count_links(members, least), "id", "left"))
    known = members.select("label", "vector", "id").join(links.drop("label"), "id").drop("id")
    linked = known.where("links > 0 or copies > 1")
    joined = rows.join(linked, ["label", "vector"], "left")
    component = F.coalesce("component", "vec_id")
    return joined.select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
