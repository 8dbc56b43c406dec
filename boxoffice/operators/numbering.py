"""Gapless numbering of rows in a global order, without a single-partition window.

A global `row_number()` moves every row into one task, and
`monotonically_increasing_id()` leaves gaps.  Instead the rows are range
partitioned on the order column, each partition numbers its own rows, and a
running sum over the per-partition counts (one row per partition, a table
whose size is set by the partition count, not by the data) gives each
partition its offset.  The range-partitioned rows are checkpointed first, so
the counts and the local numbers come from the same materialised partitions
even if an executor is lost and a stage recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.session import cut_lineage

_PID = "__pid"
_LOCAL = "__local"


def number_in_order(df: DataFrame, order_col: str, out_col: str = "k", partitions: int | None = None) -> DataFrame:
    """Adds `out_col` = 1, 2, ... following ascending `order_col` (which must be unique)."""
    return running_total(df, order_col, F.lit(1), out_col, partitions)


def running_total(df: DataFrame, order_col: str, value: Column, out_col: str, partitions: int | None = None) -> DataFrame:
    """Adds `out_col`, the sum of `value` over all rows up to this one by ascending `order_col` (which must be unique)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, order_col).withColumn(_PID, F.spark_partition_id()))
    upto = Window.partitionBy(_PID).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn(_LOCAL, F.sum(value).over(upto))
    totals = ranged.groupBy(_PID).agg(F.sum(value).alias("n"))
    offsets = totals.select(_PID, (F.sum("n").over(Window.orderBy(_PID)) - F.col("n")).alias("offset"))
    return (
        local.join(F.broadcast(offsets), _PID)
        .withColumn(out_col, (F.col("offset") + F.col(_LOCAL)).cast("long"))
        .drop(_PID, _LOCAL, "offset")
    )
