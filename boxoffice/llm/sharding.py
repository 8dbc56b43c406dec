"""Sharding along a Hilbert curve, so that each file covers a small range of several metadata columns at once.

Every dimension is cut into `2^bits` levels of about equal row counts.  A row's
levels are a cell of a grid, and the Hilbert curve visits all cells so that
neighbours on the curve are neighbours in the grid.  Rows sorted by curve index
and cut into runs of equal length give shards whose minimum and maximum in each
dimension lie close together, which lets readers skip files on any of them.

Positions are exact without a global sort: rows are counted by cell and by a
slice of the row key within it, the running sum of those counts gives each slice
its start, and only a slice is sorted in one task.

Nulls: a null in a dimension counts as its lowest level, and null ids sort
first.  Equal rows take neighbouring slots.  An empty table gives no rows.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.llm.common import small
from boxoffice.session import cut_lineage

BITS = 4
SLICE_ROWS = 500_000


def hilbert_index(levels: np.ndarray, bits: int) -> np.ndarray:
    """Index along the curve of each row of `levels` (rows by dimensions, values below `2^bits`)."""
    x = levels.astype(np.int64).T.copy()
    dims = len(x)
    # From the coarsest bit down, undo the turns and mirrorings that the curve makes inside each sub-cube.
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        low = bit - 1
        for d in range(dims):
            mirrored = (x[d] & bit) != 0
            swapped = np.where(mirrored, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(mirrored, low, swapped)
            x[d] ^= swapped
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    flip = np.zeros_like(x[0])
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        flip ^= np.where((x[-1] & bit) != 0, bit - 1, 0)
    x ^= flip
    index = np.zeros_like(flip)
    for b in range(bits - 1, -1, -1):
        for d in range(dims):
            index = (index << 1) | ((x[d] >> b) & 1)
    return index


def text_position(df: DataFrame, column: str) -> Column:
    """A number that rises with the column's text, from the six bytes after what all its values start with."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    shared = len(os.path.commonprefix([(low or "").encode(), (high or "").encode()]))
    part = F.hex(F.substring(F.encode(F.col(column), "UTF-8"), shared + 1, 6))
    return F.conv(F.rpad(part, 12, "0"), 16, 10).cast("long")


def curve_index(df: DataFrame, dimensions: list[Column], bits: int = BITS) -> Column:
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    bounds = df.agg(*[F.percentile_approx(d, steps, 10_000).alias(f"d{i}") for i, d in enumerate(dimensions)]).first()
    levels = []
    for dimension, cuts in zip(dimensions, bounds, strict=True):
        level = F.lit(0)
        for cut in sorted(set(cuts or [])):
            level = level + F.coalesce(dimension >= cut, F.lit(False)).cast("int")
        levels.append(level)

    @F.pandas_udf("long")
    def index(*parts: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.column_stack(parts), bits))

    return index(*levels)


def assign_shards(df: DataFrame, dimensions: list[Column], key: str, shards: int, bits: int = BITS) -> DataFrame:
    """Adds `shard` (0 to `shards` - 1, row counts at most one apart) and `slot` (gapless from 0 in each shard)."""
    rows = cut_lineage(df.withColumn("_curve", curve_index(df, dimensions, bits)))
    largest = rows.groupBy("_curve").count().agg(F.max("count"), F.sum("count")).first()
    slices, total = -(-(largest[0] or 0) // SLICE_ROWS), largest[1] or 0
    rows = rows.withColumn("_slice", F.pmod(F.xxhash64(key), F.lit(max(1, slices))))
    counts = rows.groupBy("_curve", "_slice").agg(F.count(F.lit(1)).alias("_rows"))
    starts = cut_lineage(
        counts.withColumn("_start", F.sum("_rows").over(Window.orderBy("_curve", "_slice")) - F.col("_rows"))
    ).drop("_rows")
    order = [key, *[c for c, kind in rows.dtypes if c not in (key, "_curve", "_slice") and "map" not in kind]]
    local = F.row_number().over(Window.partitionBy("_curve", "_slice").orderBy(*order)) - 1
    at = F.col("_at")
    return (
        rows.withColumn("_local", local)
        .join(small(starts), ["_curve", "_slice"])
        .withColumn("_at", F.col("_start") + F.col("_local"))
        .withColumn("shard", F.floor(at * shards / total).cast("int"))
        .withColumn("slot", (at - F.ceil(F.col("shard") * F.lit(total) / shards)).cast("long"))
        .drop("_curve", "_slice", "_start", "_local", "_at")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder per shard, its rows in slot order."""
    in_order = sharded.repartition("shard").sortWithinPartitions("shard", "slot")
    in_order.write.partitionBy("shard").parquet(path)
