"""The numbered load-test data set: events, spectators, one ticket per pair, a block of cancellations.

Event i and spectator j (both from 1) give ticket (i - 1) * n_spectators + j.
Tickets are generated from one `spark.range` over all ticket numbers, with i
and j computed from the number, so the pairs come from arithmetic rather than
a cross join and spread evenly over partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.schema import Tables

DEFAULT_AS_OF = dt.datetime(2024, 6, 15)
# Tickets 9000 to 10000 inclusive are the generator's cancelled block.
FIRST_CANCELLED, LAST_CANCELLED = 9000, 10000
#: Up to here event codes are E001, E002, ... and addresses end in example.com.
SHORT_NUMBERS = 999
#: Later codes are numbers to base 36, which would come to E000 next; later addresses have room for six digits.
MAX_EVENTS = int("E000", 36) - 1
MAX_SPECTATORS = 999_999


class KeyConflictError(RuntimeError):
    """A generated key already exists in the target tables."""


def _code(number: Column) -> Column:
    """The code of an event number, always four characters."""
    short = F.concat(F.lit("E"), F.lpad(number.cast("string"), 3, "0"))
    return F.when(number <= SHORT_NUMBERS, short).otherwise(F.lpad(F.conv(number.cast("string"), 10, 36), 4, "0"))


def sample_data(spark: SparkSession, n_events: int = 100, n_spectators: int = 100, as_of: dt.datetime = DEFAULT_AS_OF) -> Tables:
    if not (1 <= n_events <= MAX_EVENTS and 1 <= n_spectators <= MAX_SPECTATORS):
        raise ValueError(f"n_events must lie in 1..{MAX_EVENTS} and n_spectators in 1..{MAX_SPECTATORS}")
    i = F.col("id") + 1
    domain = F.when(i <= SHORT_NUMBERS, "@example.com").otherwise("@mail.com")
    event = spark.range(n_events).select(
        _code(i).alias("ecode"),
        F.concat(F.lit("Event"), i.cast("string")).alias("edesc"),
        F.concat(F.lit("Location"), i.cast("string")).alias("elocation"),
        F.lit(dt.date(2024, 7, 1)).alias("edate"),
        F.lit("12:00:00").alias("etime"),
        F.lit(100).cast("smallint").alias("emax"),
    )
    spectator = spark.range(n_spectators).select(
        i.cast("long").alias("sno"),
        F.concat(F.lit("Spectator"), i.cast("string")).alias("sname"),
        F.concat(F.lit("email"), i.cast("string"), domain).alias("semail"),
    )
    n = F.lit(n_spectators)
    ev = (F.col("id") / n).cast("long") + 1
    sp = F.col("id") % n + 1
    ticket = spark.range(n_events * n_spectators).select(
        (F.col("id") + 1).alias("tno"),
        _code(ev).alias("ecode"),
        sp.cast("long").alias("sno"),
    )
    cancel = ticket.where(F.col("tno").between(FIRST_CANCELLED, LAST_CANCELLED)).select(
        "tno", "ecode", "sno", F.lit(as_of).cast("timestamp_ntz").alias("cdate"), F.lit("admin").alias("cuser")
    )
    return Tables(event=event, spectator=spectator, ticket=ticket, cancel=cancel)


def generated_tickets(generated: Tables) -> DataFrame:
    """One row per generated ticket with whether it is in the cancelled block."""
    return generated.ticket.select(
        "tno", "ecode", "sno", F.col("tno").between(FIRST_CANCELLED, LAST_CANCELLED).alias("cancelled")
    )


def key_conflicts(stored: Tables, generated: Tables) -> DataFrame:
    """(table_name, key_value) of generated keys that already exist in the stored tables."""
    return (
        generated.event.join(stored.event, "ecode", "left_semi")
        .select(F.lit("event").alias("table_name"), F.col("ecode").alias("key_value"))
        .unionByName(
            generated.spectator.join(stored.spectator, "sno", "left_semi").select(
                F.lit("spectator").alias("table_name"), F.col("sno").cast("string").alias("key_value")
            )
        )
        .unionByName(
            generated.ticket.join(stored.ticket, "tno", "left_semi").select(
                F.lit("ticket").alias("table_name"), F.col("tno").cast("string").alias("key_value")
            )
        )
    )


def add_sample_data(stored: Tables, generated: Tables) -> Tables:
    """The stored tables with the generated rows added; raises KeyConflictError if a key exists."""
    conflicts = key_conflicts(stored, generated)
    if not conflicts.isEmpty():
        found = conflicts.groupBy("table_name").count().collect()
        raise KeyConflictError("generated keys already exist: " + ", ".join(f"{r['table_name']}={r['count']}" for r in found))
    return Tables(**{name: df.unionByName(getattr(generated, name)) for name, df in stored.items()})
