"""Where jobs write their results and checkpoints.

Jobs never overwrite their inputs: each run writes into a fresh folder under a
work root.  The work root is the shared folder named by `spark.checkpoint.dir`
when the session has one (the cluster's shared storage); otherwise it is a
folder inside the session's warehouse directory, which is what a local test
session uses.  `boxoffice.work.dir` overrides both.  On a cluster one of the two
settings is required, because executors do not share a local warehouse folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "boxoffice.work.dir"


def _strip_scheme_local(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") and not path.startswith("file://") else path


def work_root(spark: SparkSession) -> str:
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if shared:
        return shared.rstrip("/") + "/boxoffice"
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(f"set spark.checkpoint.dir or {WORK_DIR_CONF} to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return _strip_scheme_local(warehouse).rstrip("/") + "/boxoffice"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder path no earlier run has used: `<work root>/<job>/<UTC time>-<random>`."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the SparkContext a checkpoint folder when it has none.

    The cluster's `spark.checkpoint.dir` wins; only a session without one (a
    local test) gets a folder under the work root.
    """
    jsc = spark.sparkContext._jsc
    if jsc.getCheckpointDir().isPresent():
        return
    shared = spark.conf.get("spark.checkpoint.dir", None)
    spark.sparkContext.setCheckpointDir(shared or f"{work_root(spark)}/_checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the reliable checkpoint folder and return the checkpointed frame.

    Used between steps whose plans would otherwise refer to the same inputs
    many times, and where a recomputation after a lost executor must see the
    same rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
