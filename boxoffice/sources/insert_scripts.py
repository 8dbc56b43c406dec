"""SQL scripts of literal insert statements, read in parallel as numbered statements and their values.

A quoted text may hold semicolons and line breaks, so neither ends a statement by
itself.  The files are cut at every semicolon, and a semicolon ends a statement if
the quotes before it pair up; a doubled quote counts as two.  Each task counts
along its own blocks of the files, and a table with one row for each block tells where a
block begins, so the text stays where it was read.  Only statements that hold a semicolon
are put together from several pieces.  Each statement stands in one file; comments may
stand between statements but hold neither quote nor semicolon.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxoffice.sources.text_files import file_name

_INSERT = r"(?is)^(?:\s|--[^\n]*\n)*insert\s+into\s+(\w+)\s+values\s*\((.*)\)\s*$"
# A comma separates values unless an odd number of quotes follows it.
_VALUE_SEPARATOR = r",(?=(?:[^']*'[^']*')*[^']*$)"
# What may follow the last statement of a file.
_NO_STATEMENT = r"^(?:\s|--[^\n]*(?:\n|$))*$"


def _counted(pieces: DataFrame) -> DataFrame:
    """`pieces` (`path`, `block`, `quotes`, `text`), just as they are read, with counts along each block of a file.

    `row` is a piece's place in its block, `odd` tells that the block has an odd number of quotes up to the
    piece's end, and `evens` counts the pieces before it at whose end that was not so.
    """

    @F.pandas_udf("row long, odd boolean, evens long")
    def counts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        here, row, quotes, evens = None, 0, 0, 0
        for blocks, found in batches:
            blocks, found, counted = blocks.to_numpy(), found.to_numpy(), []
            for first, end in pairwise([0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)]):
                if blocks[first] != here:
                    here, row, quotes, evens = blocks[first], 0, 0, 0
                odd = (quotes + np.cumsum(found[first:end])) % 2 == 1
                upto = evens + np.cumsum(~odd)
                counted.append(pd.DataFrame({"row": np.arange(row, row + end - first), "odd": odd, "evens": upto - ~odd}))
                row, quotes, evens = row + end - first, int(odd[-1]), int(upto[-1])
            yield pd.concat(counted, ignore_index=True)

    # It depends on the rows before, so Spark must not filter them first.
    counts = counts.asNondeterministic()
    return pieces.select("*", counts(F.xxhash64("path", "block"), "quotes").alias("counts")).select(*pieces.columns, "counts.*")


def _block_starts(pieces: DataFrame, folder: str) -> DataFrame:
    """For each block: whether it starts inside quotes (`inside`) or inside a statement (`open`), and the statements that end `before` it.

    `idle` is the row after the last statement of a file, if it is blank or a comment; it belongs to the next file's first statement.
    """
    end = F.struct("row", "odd", F.col("text").rlike(_NO_STATEMENT).alias("blank"))
    even = F.count_if(~F.col("odd")).alias("evens")
    blocks = pieces.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"), even, F.max(end).alias("end"))
    blocks = blocks.withColumn("src_file", file_name(folder, F.col("path")))
    in_file, overall = Window.partitionBy("src_file").orderBy("block"), Window.orderBy("src_file", "block")
    earlier = (Window.unboundedPreceding, -1)
    quotes = F.coalesce(F.sum(F.col("end.odd").cast("int")).over(in_file.rowsBetween(*earlier)), F.lit(0))
    blocks = blocks.select("*", (quotes % 2 == 1).alias("inside"), F.lead("block").over(in_file).isNull().alias("last"))
    closed = F.col("end.odd") == F.col("inside")
    blocks = blocks.withColumn("idle", F.when(F.col("last") & closed & F.col("end.blank"), F.col("end.row")))
    ended = F.when(F.col("inside"), F.col("n") - F.col("evens")).otherwise(F.col("evens")) - F.col("idle").isNotNull().cast("int")
    is_open = F.lag(~closed | F.col("idle").isNotNull(), 1, False).over(overall)
    before = F.coalesce(F.sum(ended).over(overall.rowsBetween(*earlier)), F.lit(0))
    return blocks.select("path", "block", "src_file", "inside", "idle", is_open.alias("open"), before.alias("before"))


def read_statements(spark: SparkSession, folder: str) -> DataFrame:
    """(stmt_no, statement) for every statement of all scripts in `folder`, numbered from 1 by file name and place."""
    found = spark.read.option("recursiveFileLookup", True).text(folder, lineSep=";")
    quotes = F.length("value") - F.length(F.replace("value", F.lit("'"), F.lit("")))
    path, block = F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block")
    pieces = _counted(found.select(path, block, quotes.alias("quotes"), F.col("value").alias("text")))
    placed = pieces.join(F.broadcast(_block_starts(pieces, folder)), ["path", "block"])

    inside = F.col("odd") != F.col("inside")
    earlier = F.when(F.col("inside"), F.col("row") - F.col("evens")).otherwise(F.col("evens"))
    was_open = F.when(F.col("row") == 0, F.col("open")).otherwise(inside != (F.col("quotes") % 2 == 1))
    whole = ~was_open & ~inside & ~F.col("row").eqNullSafe(F.col("idle"))
    placed = placed.select(
        (F.col("before") + earlier + 1).alias("stmt_no"),
        whole.alias("whole"),
        F.struct("src_file", "block", "row").alias("at"),
        F.when(inside, F.concat("text", F.lit(";"))).otherwise(F.col("text")).alias("statement"),
    )
    ordered = F.sort_array(F.collect_list(F.struct("at", "statement")))
    joined = placed.where("not whole").groupBy("stmt_no").agg(F.array_join(F.transform(ordered, lambda x: x["statement"]), "").alias("statement"))
    return placed.where("whole").select("stmt_no", "statement").unionByName(joined).where(F.col("statement").rlike(r"\S"))


def inserted_values(statement: Column) -> Column:
    """The values of an insert statement as texts: quoted ones without their quotes, `null` as NULL, others as they stand."""

    def value(bare: Column) -> Column:
        quoted = F.replace(F.substring(bare, F.lit(2), F.length(bare) - 2), F.lit("''"), F.lit("'"))
        return F.when(bare.startswith("'"), quoted).when(F.lower(bare) != "null", bare)

    raw = F.split(F.regexp_extract(statement, _INSERT, 2), _VALUE_SEPARATOR, -1)
    return F.transform(F.transform(raw, lambda x: F.regexp_replace(x, r"^\s+|\s+$", "")), value)


def parse_inserts(statements: DataFrame) -> DataFrame:
    """Adds `table_name` (lower case; empty if this is no insert statement) and `fields`, the values in column order."""
    table = F.lower(F.regexp_extract("statement", _INSERT, 1))
    return statements.select("*", table.alias("table_name"), inserted_values(F.col("statement")).alias("fields"))
