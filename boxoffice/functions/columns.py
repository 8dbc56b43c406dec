"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxoffice.schema import (
    CODE_LEN,
    DAY_AFTER_LAST,
    EARLIEST_START,
    EMAX_MAX,
    EMAX_MIN,
    FIRST_DAY,
)

# Characters removed around command arguments: space, tab, carriage return, line feed.
_EDGE_WHITESPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Remove spaces, tabs, CR and LF at both ends (Spark's `trim` only removes spaces)."""
    return F.regexp_replace(col_(c), _EDGE_WHITESPACE, "")


def too_long(c, n: int) -> Column:
    """True when text exceeds `n` characters once trailing spaces are dropped.

    A fixed- or bounded-length text column accepts a longer value whose excess
    is only spaces, and stores it cut to `n`.
    """
    return F.length(F.rtrim(col_(c))) > n


def fit_text(c, n: int) -> Column:
    """The stored form of a text that passed :func:`too_long`: cut to `n` characters."""
    c = col_(c)
    return F.when(F.length(c) > n, F.substring(c, 1, n)).otherwise(c)


def pad_code(c) -> Column:
    """Stored form of an event code: padded with spaces to 4, excess trailing spaces cut."""
    c = col_(c)
    return F.when(F.length(c) < CODE_LEN, F.rpad(c, CODE_LEN, " ")).otherwise(F.substring(c, 1, CODE_LEN))


def code_too_long(c) -> Column:
    return too_long(c, CODE_LEN)


def parse_long(c) -> Column:
    """Strict integer of at most 64 bits with an optional sign; NULL if the text is anything else."""
    c = col_(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("bigint"))


def parse_ymd(c) -> Column:
    """Date written year-month-day, 4-digit year and 1-2 digit month and day; NULL if not a real date."""
    c = col_(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(c, "yyyy-M-d"))


def parse_time(c) -> Column:
    """Time written H:mm or H:mm:ss with hour below 24, as zero-padded HH:mm:ss; NULL otherwise."""
    c = col_(c)
    pattern = r"^([0-9]{1,2}):([0-5][0-9])(:([0-5][0-9]))?$"
    hour = F.regexp_extract(c, pattern, 1)
    minute = F.regexp_extract(c, pattern, 2)
    second = F.regexp_extract(c, pattern, 4)
    formatted = F.concat_ws(
        ":",
        F.lpad(hour, 2, "0"),
        minute,
        F.when(second == "", F.lit("00")).otherwise(second),
    )
    return F.when(c.rlike(pattern) & (hour.cast("int") < 24), formatted)


def in_july_2024(d) -> Column:
    d = col_(d)
    return (d >= F.lit(FIRST_DAY).cast("date")) & (d < F.lit(DAY_AFTER_LAST).cast("date"))


def breaks_edate(d) -> Column:
    """`check_edate`: a non-null day outside July 2024.  NULL passes, as a CHECK does."""
    d = col_(d)
    return d.isNotNull() & ~in_july_2024(d)


def breaks_emax(m) -> Column:
    """`check_emax`: a non-null capacity outside 1..1000."""
    m = col_(m)
    return m.isNotNull() & ((m < EMAX_MIN) | (m > EMAX_MAX))


def breaks_etime(t) -> Column:
    """`check_etime`: a non-null HH:mm:ss start before 09:00."""
    t = col_(t)
    return t.isNotNull() & (t < F.lit(EARLIEST_START))


def first_reason(*pairs: tuple[Column, str]) -> Column:
    """The name of the first rule whose violation column is true, else NULL."""
    expr = None
    for broken, name in reversed(pairs):
        expr = F.when(broken, F.lit(name)) if expr is None else F.when(broken, F.lit(name)).otherwise(expr)
    return expr


def command_fields(line) -> Column:
    """Fields of a command line: text after the first '#', stripped of whitespace, split on every '#'.

    NULL when the line has no '#'.
    """
    line = col_(line)
    after = F.substring(line, F.instr(line, "#") + 1, F.length(line))
    return F.when(F.instr(line, "#") > 0, F.split(strip_whitespace(after), "#", -1))


def field(arr, i: int) -> Column:
    """The i-th field (1-based) or NULL when the list is shorter."""
    return F.try_element_at(col_(arr), F.lit(i))
