"""Declared schemas of the ticketing tables and their input feeds.

The four stored tables are `event`, `spectator`, `ticket` and `cancel`.  On
disk they live as `event_catalog`, `spectator_roll`, `ticket_book` and
`cancel_log`.  Parquet cannot enforce keys, lengths or CHECK rules, so every
rule is a query (see :mod:`boxoffice.operators.checks`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EVENT = T.StructType(
    [
        T.StructField("ecode", T.StringType()),
        T.StructField("edesc", T.StringType()),
        T.StructField("elocation", T.StringType()),
        T.StructField("edate", T.DateType()),
        T.StructField("etime", T.StringType()),
        T.StructField("emax", T.ShortType()),
    ]
)

SPECTATOR = T.StructType(
    [
        T.StructField("sno", T.LongType()),
        T.StructField("sname", T.StringType()),
        T.StructField("semail", T.StringType()),
    ]
)

TICKET = T.StructType(
    [
        T.StructField("tno", T.LongType()),
        T.StructField("ecode", T.StringType()),
        T.StructField("sno", T.LongType()),
    ]
)

CANCEL = T.StructType(
    [
        T.StructField("tno", T.LongType()),
        T.StructField("ecode", T.StringType()),
        T.StructField("sno", T.LongType()),
        T.StructField("cdate", T.TimestampNTZType()),
        T.StructField("cuser", T.StringType()),
    ]
)

TICKET_REQUESTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ecode", T.StringType()),
        T.StructField("sno", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
    ]
)

EVENT_UPDATES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ecode", T.StringType()),
        T.StructField("set_columns", T.ArrayType(T.StringType())),
        T.StructField("new_ecode", T.StringType()),
        T.StructField("edesc", T.StringType()),
        T.StructField("elocation", T.StringType()),
        T.StructField("edate", T.DateType()),
        T.StructField("etime", T.StringType()),
        T.StructField("emax", T.IntegerType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

EVENT_CSV_LINES = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

COMMAND_LINES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

COMMANDS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("args", T.ArrayType(T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)

# Logical table name -> (file stem on disk, schema).
STORED = {
    "event": ("event_catalog", EVENT),
    "spectator": ("spectator_roll", SPECTATOR),
    "ticket": ("ticket_book", TICKET),
    "cancel": ("cancel_log", CANCEL),
}

FEEDS = {
    "ticket_requests": TICKET_REQUESTS,
    "event_updates": EVENT_UPDATES,
    "event_csv_lines": EVENT_CSV_LINES,
    "command_lines": COMMAND_LINES,
}

# Rule constants of the event table: capacity bounds, earliest start, July 2024.
EMAX_MIN = 1
EMAX_MAX = 1000
EARLIEST_START = "09:00:00"
FIRST_DAY = "2024-07-01"
DAY_AFTER_LAST = "2024-08-01"
CODE_LEN = 4
TEXT_LEN = 20
CUSER_LEN = 128


@dataclass(frozen=True)
class Tables:
    """An immutable bundle of the four stored tables."""

    event: DataFrame
    spectator: DataFrame
    ticket: DataFrame
    cancel: DataFrame

    def replace(self, **changes: DataFrame) -> "Tables":
        values = {k: getattr(self, k) for k in STORED}
        values.update(changes)
        return Tables(**values)

    def items(self):
        return [(k, getattr(self, k)) for k in STORED]


def table_path(base_dir: str, stem: str) -> str:
    return f"{base_dir.rstrip('/')}/{stem}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table (`event`, `spectator`, `ticket` or `cancel`) with its declared schema."""
    stem, schema = STORED[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, stem))


def read_tables(spark: SparkSession, base_dir: str) -> Tables:
    """Full scans of the four stored tables; Catalyst prunes columns and pushes filters later."""
    return Tables(**{name: read_table(spark, base_dir, name) for name in STORED})


def read_feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input feed (`ticket_requests`, `event_updates`, ...) with its declared schema."""
    return spark.read.schema(FEEDS[name]).parquet(table_path(base_dir, name))


def empty_tables(spark: SparkSession) -> Tables:
    """The four tables with their schemas and no rows."""
    # The limit lets Spark leave out joins with them.
    return Tables(**{name: spark.createDataFrame([], schema).limit(0) for name, (_, schema) in STORED.items()})
