"""Typing text rows into a stored table's columns, and loading literal rows.

Every value arrives as text.  Each column is converted with an explicit
format; a non-null input that does not convert, or text longer than its
column once trailing spaces are dropped, is an error named after the
column.  Event codes shorter than 4 are padded; over-long text whose excess
is only spaces is cut.  No table rule (capacity, dates, keys) is applied
here; that is the job of :mod:`boxoffice.operators.checks`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.functions.columns import first_reason, fit_text, pad_code, parse_long, parse_time, too_long
from boxoffice.schema import CODE_LEN, CUSER_LEN, STORED, TEXT_LEN

# Text limits per column; codes are handled separately.
_TEXT = {"edesc": TEXT_LEN, "elocation": TEXT_LEN, "sname": TEXT_LEN, "semail": TEXT_LEN, "cuser": CUSER_LEN}
SMALLINT_MIN, SMALLINT_MAX = -32768, 32767


def coerce_types(df: DataFrame, table: str, date_format: str = "yyyy-M-d", timestamp_format: str = "yyyy-M-d H:mm[:ss]") -> DataFrame:
    """The table's typed columns plus `error`: the first column whose non-null text does not fit or convert."""
    _, schema = STORED[table]
    typed, failed = [], []
    for f in schema.fields:
        raw = F.col(f.name).cast("string")
        kind = f.dataType.simpleString()
        if f.name == "ecode":
            value = F.when(~too_long(raw, CODE_LEN), pad_code(raw))
        elif kind == "string" and f.name in _TEXT:
            value = F.when(~too_long(raw, _TEXT[f.name]), fit_text(raw, _TEXT[f.name]))
        elif kind == "string":
            value = parse_time(raw)
        elif kind == "bigint":
            value = parse_long(raw)
        elif kind == "smallint":
            n = parse_long(raw)
            value = F.when(n.between(SMALLINT_MIN, SMALLINT_MAX), n).cast("smallint")
        elif kind == "date":
            value = F.try_to_date(raw, date_format)
        else:
            value = F.try_to_timestamp(raw, F.lit(timestamp_format)).cast("timestamp_ntz")
        typed.append(value.cast(f.dataType).alias(f.name))
        failed.append((raw.isNotNull() & value.isNull(), f.name))
    return df.select(*typed, first_reason(*failed).alias("error"))


def load_rows(spark: SparkSession, table: str, rows: list[tuple], **formats) -> tuple[DataFrame, DataFrame]:
    """Literal rows, given positionally as text or numbers, typed into `table`.

    Returns (rows that converted, typed; rows that did not, with `error`).
    """
    _, schema = STORED[table]
    text_schema = ", ".join(f"`{f.name}` string" for f in schema.fields)
    as_text = [tuple(None if v is None else str(v) for v in row) for row in rows]
    typed = coerce_types(spark.createDataFrame(as_text, text_schema), table, **formats)
    return typed.where(F.col("error").isNull()).drop("error"), typed.where(F.col("error").isNotNull())
