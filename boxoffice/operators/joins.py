"""Join helpers for keys that may hold a large share of all rows.

One event (or one ticket number in the audit log) can hold a large fraction of
all rows.  A plain shuffle join sends every row of that key to a single task.
`spread_join` counts the large side's rows of each key first.  A key with more rows than one task
should take is spread over several salt values, as many as its rows need, and only
its rows of the small side are copied.  The salt is a hash of the row, not of its position,
so a recomputed task deals its rows out alike.  AQE's skew-join split covers the same case at
run time; the explicit salt also protects plans where AQE cannot split (for example
a left join whose small side repeats a busy key).

`join_in_parts` is for keys that are all rare, in tables of any size.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.session import cut_lineage

ROWS_PER_TASK = 1_000_000
ROWS_TO_REPEAT = 2_000  # the same for joins that return each row of a busy key very many times
ROWS_TO_BROADCAST = 500_000
_SALT = "__salt"
_SALTS = "__salts"


def busy_keys(big: DataFrame, on: list[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Keys of `big` with more than `rows_per_task` rows, and the number of tasks (`__salts`) that each needs.

    There are at most as many as `big` would fill tasks, which makes them few enough to broadcast.
    """
    counted = big.groupBy(*on).agg(F.ceil(F.count(F.lit(1)) / rows_per_task).cast("int").alias(_SALTS))
    return F.broadcast(counted.where(F.col(_SALTS) > 1))


def salted(df: DataFrame, busy: DataFrame, on: list[str], salt: Column) -> DataFrame:
    """`df` with a salt, which `salt` gives for rows of busy keys; it is 0 for all others."""
    return df.join(busy, on, "left").withColumn(_SALTS, F.coalesce(_SALTS, F.lit(1))).withColumn(_SALT, salt).drop(_SALTS)


def copied(small: DataFrame, busy: DataFrame, on: list[str]) -> DataFrame:
    """`small` once for each salt of its key, so once for keys that aren't busy."""
    return salted(small, busy, on, F.explode(F.sequence(F.lit(0), F.col(_SALTS) - 1)))


def spread_join(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner", rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Equi-join `big` with `small` on `on`, spreading each busy key of `big` over as many tasks as its rows need.

    `how` is `inner` or `left` (rows of `big` are kept).  The small side should be the one with few rows per key.
    """
    if how not in ("inner", "left"):
        raise ValueError("spread_join supports inner and left joins")
    busy = busy_keys(big, on, rows_per_task)
    dealt = salted(big, busy, on, F.pmod(F.xxhash64(*big.columns), F.col(_SALTS)).cast("int"))
    return dealt.join(copied(small, busy, on), on=[*on, _SALT], how=how).drop(_SALT)


def join_in_parts(big: DataFrame, small: DataFrame, on: list[str], how: str, rows: int) -> DataFrame:
    """Equi-join for keys with few rows each, where no task takes many more than `ROWS_PER_TASK` of `big`'s at most `rows` rows.

    Spark merges the partitions of a shuffle until there are hardly more than cores, so
    what a task sorts would grow with the table.  Partitions of a given number stay apart.
    `how` is `left`, `left_semi` or `left_anti`.
    """
    spark = big.sparkSession
    parts = ceil(rows / ROWS_PER_TASK)
    if parts <= spark.sparkContext.defaultParallelism:
        return big.join(small, on, how)
    # With fewer than the session's usual number, Spark would shuffle both sides again.
    parts = max(parts, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = big.repartition(parts, *on)
    if how == "left":
        return dealt.join(small.repartition(parts, *on), on, how)
    # Spark moves semi and anti joins ahead of a repartition, but not these.
    known = small.select(*on).distinct().withColumn("__known", F.lit(True)).repartition(parts, *on)
    joined = dealt.join(known, on, "inner" if how == "left_semi" else "left")
    return (joined if how == "left_semi" else joined.where("__known is null")).select(*big.columns)


def looked_up(rows: DataFrame) -> DataFrame:
    """`rows` materialised for a join with a much larger table, which then stays where it is unless they are many."""
    rows = cut_lineage(rows)
    return F.broadcast(rows) if rows.count() <= ROWS_TO_BROADCAST else rows
