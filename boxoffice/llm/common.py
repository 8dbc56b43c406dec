"""Column helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

#: Largest number of (key, value) rows handed to every executor; beyond it a join shuffles instead.
BROADCAST_ROWS = 500_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once per row even where `body` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text between ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(NOT_SPACE + "+")), F.lit(0)).cast("long")


def unit_hash(*key: Column) -> Column:
    """A repeatable number in (0, 1), spread evenly over keys."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 11) + 0.5) / float(1 << 53)


def hand_over_few_texts(df: DataFrame) -> None:
    """Lets Spark pass rows to Python a thousand at a time, since each may hold a long text."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """`df`, marked for broadcast if a count shows that it has at most `limit` rows.

    Use it on frames that are already materialised and have few, narrow columns.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df
