"""Writing job results into a fresh versioned folder.

A change job writes the tables it changed, under their stored file names, and
its outcomes into `<work root>/<job>/<run id>/`.  The folder never existed
before, so a rerun or a retry never overwrites an earlier version, and the
returned frames read the written files, which cuts the plan's lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxoffice.schema import STORED, table_path
from boxoffice.session import new_run_dir


def write_frames(spark: SparkSession, job: str, frames: dict[str, DataFrame], run_dir: str | None = None) -> dict[str, str]:
    """Write each frame as parquet into the run folder; stored tables get their stored file stem.

    Returns name -> written path.
    """
    run_dir = run_dir or new_run_dir(spark, job)
    paths = {}
    for name, df in frames.items():
        stem = STORED[name][0] if name in STORED else name
        path = table_path(run_dir, stem)
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths


def write_and_read(spark: SparkSession, job: str, frames: dict[str, DataFrame], result: str) -> DataFrame:
    """Write all frames, then return the written `result` frame read back from disk."""
    paths = write_frames(spark, job, frames)
    return spark.read.parquet(paths[result])
