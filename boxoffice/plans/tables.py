"""Table maintenance and ingest jobs: reset, snapshot, sample data, uploads and feed parsing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.operators import generate, ingest, inserts, quarantine
from boxoffice.plans.lookup_tables import write_lookup_tables
from boxoffice.plans.outputs import write_and_read, write_frames
from boxoffice.schema import STORED, read_feed, read_tables
from boxoffice.session import new_run_dir
from boxoffice.sources import commands, event_csv

log = logging.getLogger(__name__)


def _row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    parts = [spark.read.parquet(paths[name]).select(F.lit(name).alias("table_name")) for name in STORED]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    totals = counts.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
    names = spark.createDataFrame([(n,) for n in STORED], "table_name string")
    return names.join(totals, "table_name", "left").select("table_name", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))


def clean_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four tables emptied, with their schemas, to a new folder; report row counts."""
    emptied = inserts.clean_tables(read_tables(spark, data_dir))
    paths = write_frames(spark, "clean_tables", dict(emptied.items()))
    return _row_counts(spark, paths)


def enforce_table_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four tables without the rows that break a rule, and those rows to a quarantine; list what was moved."""
    kept, moved = quarantine.enforce_table_rules(read_tables(spark, data_dir))
    run_dir = new_run_dir(spark, "enforce_table_rules")
    write_frames(spark, "enforce_table_rules", dict(kept.items()), run_dir)
    paths = write_frames(spark, "enforce_table_rules", moved, f"{run_dir}/quarantine")
    return quarantine.list_moved({name: spark.read.parquet(path) for name, path in paths.items()})


def snapshot_ticketing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the four tables, read with their declared schemas, into a new versioned folder."""
    paths = write_frames(spark, "snapshot_ticketing_tables", dict(read_tables(spark, data_dir).items()))
    return _row_counts(spark, paths)


def store_lookup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the four tables into a new folder, sorted and with Bloom filters, so that lookups of one key read little; report row counts."""
    paths = write_lookup_tables(read_tables(spark, data_dir), new_run_dir(spark, "store_lookup_tables"))
    return _row_counts(spark, paths)


def generate_sample_data(spark: SparkSession, data_dir: str, n_events: int = 100, n_spectators: int = 100) -> DataFrame:
    """Build the numbered load-test set and add it to the stored tables in a new folder.

    When a generated key already exists in the stored tables nothing is
    written; the generated tickets are returned either way.
    """
    generated = generate.sample_data(spark, n_events, n_spectators)
    try:
        combined = generate.add_sample_data(read_tables(spark, data_dir), generated)
    except generate.KeyConflictError as err:
        log.warning("sample data not written: %s", err)
    else:
        write_frames(spark, "generate_sample_data", dict(combined.items()))
    return generate.generated_tickets(generated)


def ingest_event_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and check uploaded event lines, append accepted events and quarantine the rest."""
    t = read_tables(spark, data_dir)
    lines = event_csv.read_event_csv_lines(spark, f"{data_dir.rstrip('/')}/event_csv_lines.parquet")
    accepted, outcomes, quarantine = ingest.ingest_event_lines(t, lines)
    frames = {"event": t.event.unionByName(accepted), "outcomes": outcomes, "quarantine": quarantine}
    return write_and_read(spark, "ingest_event_csv", frames, "outcomes")


def ingest_cancel_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every incoming audit row that passes the not-null and length rules; quarantine the rest."""
    t = read_tables(spark, data_dir)
    passing, quarantine = ingest.ingest_cancel_rows(t.cancel)
    run_dir = new_run_dir(spark, "ingest_cancel_log")
    paths = write_frames(spark, "ingest_cancel_log", {"appended": passing, "quarantine": quarantine}, run_dir)
    appended = spark.read.parquet(paths["appended"])
    write_frames(spark, "ingest_cancel_log", {"cancel": t.cancel.unionByName(appended)}, run_dir)
    return appended


def parse_command_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return commands.parse_command_lines(read_feed(spark, data_dir, "command_lines"))


def command_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return commands.command_log_profile(read_feed(spark, data_dir, "command_lines"))


def screen_event_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return commands.screen_event_commands(read_feed(spark, data_dir, "command_lines"))


def coerce_event_csv_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_csv.coerce_event_csv_fields(read_feed(spark, data_dir, "event_csv_lines"))
