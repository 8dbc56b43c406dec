"""The previous row of the same key, without sending a whole key to one task.

`Window.partitionBy(key).orderBy(seq)` puts every row of a key into one task,
so a key holding a large share of the rows becomes one long task.  Here the
rows are range partitioned on (key, order): a busy key spans several
partitions.  Within a partition a window gives each row its predecessor, and
the first row of a key in a partition takes the last row of that key in the
previous partition.  Range partitions hold contiguous key ranges, so that is
the only place the predecessor can be.  The boundary table has at most one row
per (partition, key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.session import cut_lineage

_PID = "__pid"
_RN = "__rn"


def previous_in_key(df: DataFrame, keys: list[str], order: str, cols: list[str], partitions: int | None = None) -> DataFrame:
    """Adds `prev_<c>` for each c in `cols`: the value in the row of the same key just before it in `order`.

    NULL for the first row of a key.  `order` must be unique within a key.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, *keys, order).withColumn(_PID, F.spark_partition_id()))
    w = Window.partitionBy(_PID, *keys).orderBy(order)
    local = ranged.select(
        "*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols], F.row_number().over(w).alias(_RN)
    )
    lasts = ranged.groupBy(_PID, *keys).agg(F.max_by(F.struct(*cols), F.col(order)).alias("__last")).select(
        (F.col(_PID) + 1).alias(_PID), *keys, "__last"
    )
    joined = local.join(lasts, [_PID, *keys], "left")
    out = joined.select(
        *[c for c in local.columns if not c.startswith("prev_") and c not in (_PID, _RN)],
        *[
            F.when(F.col(_RN) == 1, F.col(f"__last.{c}")).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}")
            for c in cols
        ],
    )
    return out
