"""Command logs: one text line per command, parsed into opcode, arguments and a verdict.

A line's opcode is its first character (case and leading spaces count).  Its
arguments are the text after the first `#`, stripped of whitespace and split
on every `#` with no quoting.  Lines carry a `seq` that orders the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.columns import command_fields, field, parse_ymd, strip_whitespace

# Number of arguments each command needs.
ARITY = {"A": 3, "B": 6, "C": 1, "D": 1, "E": 2, "F": 0, "G": 0, "H": 1, "I": 1, "J": 1, "K": 1, "L": 0, "X": 0}


def parse_command_lines(lines: DataFrame, *others: str) -> DataFrame:
    """(seq, op, args, error) for every line, and after `seq` the `others` of its columns.

    `error` is NULL for a usable command, `skipped` for blank lines and unknown
    opcodes, and `malformed` when a command has fewer arguments than it needs
    (or no `#` although it needs arguments).  Extra arguments are kept.
    """
    line = F.col("line")
    op = F.when(F.length(line) > 0, F.substring(line, 1, 1))
    fields = command_fields(line)
    args = F.coalesce(fields, F.array().cast("array<string>"))
    arity = F.create_map(*[x for k, v in ARITY.items() for x in (F.lit(k), F.lit(v))])
    needed = arity[op]
    blank = strip_whitespace(line) == ""
    error = (
        F.when(blank | needed.isNull(), F.lit("skipped"))
        .when((needed > 0) & (fields.isNull() | (F.size(args) < needed)), F.lit("malformed"))
    )
    return lines.select("seq", *others, op.alias("op"), args.alias("args"), error.alias("error"))


PARSE_COMMAND_LINES_SQL = """
WITH p AS (
  SELECT seq, line,
         CASE WHEN length(line) > 0 THEN substr(line, 1, 1) END AS op,
         CASE WHEN instr(line, '#') > 0 THEN string_split(regexp_replace(substr(line, instr(line, '#') + 1),
              '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), '#') ELSE []::VARCHAR[] END AS args
  FROM command_lines
), n AS (
  SELECT *, CASE op WHEN 'A' THEN 3 WHEN 'B' THEN 6 WHEN 'C' THEN 1 WHEN 'D' THEN 1 WHEN 'E' THEN 2
    WHEN 'F' THEN 0 WHEN 'G' THEN 0 WHEN 'H' THEN 1 WHEN 'I' THEN 1 WHEN 'J' THEN 1 WHEN 'K' THEN 1
    WHEN 'L' THEN 0 WHEN 'X' THEN 0 END AS needed
  FROM p
)
SELECT seq, op, args,
  CASE WHEN regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') = '' OR needed IS NULL THEN 'skipped'
       WHEN needed > 0 AND (instr(line, '#') = 0 OR len(args) < needed) THEN 'malformed' END AS error
FROM n
"""


def command_log_profile(lines: DataFrame) -> DataFrame:
    """Lines and distinct source files per (opcode, verdict)."""
    parsed = parse_command_lines(lines, "src_file")
    return parsed.groupBy("op", "error").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("src_file").alias("n_files")
    )


COMMAND_LOG_PROFILE_SQL = f"""
SELECT p.op, p.error, COUNT(*) AS n_lines, COUNT(DISTINCT c.src_file) AS n_files
FROM ({PARSE_COMMAND_LINES_SQL}) p JOIN command_lines c ON c.seq = p.seq GROUP BY p.op, p.error
"""


def requests_of(lines: DataFrame, op: str) -> DataFrame:
    """(seq, fields) for lines whose first character is `op` and that contain a `#`."""
    return lines.where((F.substring("line", 1, 1) == F.lit(op)) & (F.instr("line", "#") > 0)).select(
        "seq", command_fields("line").alias("fields")
    )


def screen_event_commands(lines: DataFrame) -> DataFrame:
    """The client's two screens on add-event lines: a 4-character code and a July 2024 date."""
    reqs = requests_of(lines, "B").where(F.size("fields") >= 6)
    day = parse_ymd(field("fields", 4))
    return reqs.select(
        "seq",
        (F.length(field("fields", 1)) == 4).alias("code_ok"),
        F.coalesce((F.year(day) == 2024) & (F.month(day) == 7), F.lit(False)).alias("date_ok"),
    )


SCREEN_EVENT_COMMANDS_SQL = """
WITH r AS (
  SELECT seq, string_split(regexp_replace(substr(line, instr(line, '#') + 1), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), '#') AS f
  FROM command_lines WHERE substr(line, 1, 1) = 'B' AND instr(line, '#') > 0
)
SELECT seq, length(f[1]) = 4 AS code_ok,
  COALESCE(regexp_full_match(f[4], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    AND year(CAST(try_strptime(f[4], '%Y-%m-%d') AS DATE)) = 2024
    AND month(CAST(try_strptime(f[4], '%Y-%m-%d') AS DATE)) = 7, FALSE) AS date_ok
FROM r WHERE len(f) >= 6
"""
