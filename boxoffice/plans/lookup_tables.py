"""Stored tables laid out for single lookups: sorted by key, with Bloom filters for the other keys.

A lookup by the sort key reads the few row groups whose range holds it.  Ticket and
spectator numbers are scattered over the files of the ticket and cancellation tables, so
there each row group carries a Bloom filter that tells whether it may hold a number.
Spark's reader applies both by itself, so every lookup works on these files as on any others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from boxoffice.schema import STORED, Tables, table_path

#: Table -> the columns it is sorted by, and those with Bloom filters.
LAYOUT = {
    "event": (["ecode"], []),
    "spectator": (["sno"], []),
    "ticket": (["ecode", "sno"], ["tno", "sno"]),
    "cancel": (["ecode", "tno"], ["tno", "sno"]),
}
ROW_GROUP_BYTES = 16 << 20


def write_for_lookups(rows: DataFrame, path: str, sort_by: list[str], filtered: list[str], row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Write `rows` to the new folder `path`; ranges of all sort columns together keep a busy key from filling one task."""
    writer = rows.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by).write.option("parquet.block.size", row_group_bytes)
    for column in filtered:
        # A column that is wholly dictionary-encoded gets no Bloom filter.
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true").option(f"parquet.enable.dictionary#{column}", "false")
    writer.option("parquet.bloom.filter.adaptive.enabled", "true").mode("errorifexists").parquet(path)


def write_lookup_tables(tables: Tables, run_dir: str, row_group_bytes: int = ROW_GROUP_BYTES) -> dict[str, str]:
    """Write the four tables for lookups below `run_dir`, under their stored file names; returns name -> path."""
    paths = {name: table_path(run_dir, STORED[name][0]) for name in LAYOUT}
    for name, rows in tables.items():
        write_for_lookups(rows, paths[name], *LAYOUT[name], row_group_bytes)
    return paths
