"""Table rules as bulk validation queries.

Parquet enforces no keys, lengths or CHECK rules, so each rule is a query that
returns the rows breaking it with the rule's name as `reason`.  A CHECK whose
predicate is NULL passes, so NULL values never break a value rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.columns import breaks_edate, breaks_emax, breaks_etime, first_reason
from boxoffice.schema import CODE_LEN, CUSER_LEN, TEXT_LEN, Tables

EVENT_RULES = (("check_edate", breaks_edate, "edate"), ("check_emax", breaks_emax, "emax"), ("check_etime", breaks_etime, "etime"))

# Required columns per logical table: the keys and the NOT NULL columns.
REQUIRED = {
    "event": ["ecode"],
    "spectator": ["sno", "sname", "semail"],
    "ticket": ["tno"],
    "cancel": ["tno", "ecode", "sno", "cdate", "cuser"],
}

KEYS = {"event": ("ecode", "pk_event_ecode"), "spectator": ("sno", "spectator_pkey"), "ticket": ("tno", "ticket_pkey")}


def check_event_rules(event: DataFrame) -> DataFrame:
    """Events breaking the date, capacity or start-time rule, with the first broken rule."""
    reason = first_reason(*[(rule(F.col(c)), name) for name, rule, c in EVENT_RULES])
    return event.select("ecode", reason.alias("reason")).where(F.col("reason").isNotNull())


CHECK_EVENT_RULES_SQL = """
SELECT ecode, CASE
  WHEN edate IS NOT NULL AND (edate < DATE '2024-07-01' OR edate >= DATE '2024-08-01') THEN 'check_edate'
  WHEN emax IS NOT NULL AND (emax < 1 OR emax > 1000) THEN 'check_emax'
  WHEN etime IS NOT NULL AND etime < '09:00:00' THEN 'check_etime' END AS reason
FROM event_catalog WHERE reason IS NOT NULL
"""


def check_required_columns(t: Tables) -> DataFrame:
    """Null count of every required column, one row per (table, column), zeros included."""
    parts = []
    for table, cols in REQUIRED.items():
        df = getattr(t, table)
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(
            counts.selectExpr(f"'{table}' AS table_name", f"stack({len(cols)}, {stack}) AS (column_name, null_rows)")
        )
    return reduce(DataFrame.unionByName, parts).select("table_name", "column_name", F.col("null_rows").cast("long"))


CHECK_REQUIRED_COLUMNS_SQL = """
SELECT 'event' AS table_name, 'ecode' AS column_name, COUNT(*) FILTER (WHERE ecode IS NULL) AS null_rows FROM event_catalog
UNION ALL SELECT 'spectator', 'sno', COUNT(*) FILTER (WHERE sno IS NULL) FROM spectator_roll
UNION ALL SELECT 'spectator', 'sname', COUNT(*) FILTER (WHERE sname IS NULL) FROM spectator_roll
UNION ALL SELECT 'spectator', 'semail', COUNT(*) FILTER (WHERE semail IS NULL) FROM spectator_roll
UNION ALL SELECT 'ticket', 'tno', COUNT(*) FILTER (WHERE tno IS NULL) FROM ticket_book
UNION ALL SELECT 'cancel', 'tno', COUNT(*) FILTER (WHERE tno IS NULL) FROM cancel_log
UNION ALL SELECT 'cancel', 'ecode', COUNT(*) FILTER (WHERE ecode IS NULL) FROM cancel_log
UNION ALL SELECT 'cancel', 'sno', COUNT(*) FILTER (WHERE sno IS NULL) FROM cancel_log
UNION ALL SELECT 'cancel', 'cdate', COUNT(*) FILTER (WHERE cdate IS NULL) FROM cancel_log
UNION ALL SELECT 'cancel', 'cuser', COUNT(*) FILTER (WHERE cuser IS NULL) FROM cancel_log
"""


def check_primary_keys(t: Tables) -> DataFrame:
    """Key values held by more than one row, per keyed table."""
    parts = []
    for table, (key, reason) in KEYS.items():
        df = getattr(t, table)
        parts.append(
            df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") >= 2)
            .select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("string").alias("key_value"),
                "n_rows",
                F.lit(reason).alias("reason"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


CHECK_PRIMARY_KEYS_SQL = """
SELECT 'event' AS table_name, ecode AS key_value, COUNT(*) AS n_rows, 'pk_event_ecode' AS reason
FROM event_catalog WHERE ecode IS NOT NULL GROUP BY ecode HAVING COUNT(*) >= 2
UNION ALL SELECT 'spectator', CAST(sno AS VARCHAR), COUNT(*), 'spectator_pkey'
FROM spectator_roll WHERE sno IS NOT NULL GROUP BY sno HAVING COUNT(*) >= 2
UNION ALL SELECT 'ticket', CAST(tno AS VARCHAR), COUNT(*), 'ticket_pkey'
FROM ticket_book WHERE tno IS NOT NULL GROUP BY tno HAVING COUNT(*) >= 2
"""


def check_unique_ticket_pairs(ticket: DataFrame) -> DataFrame:
    """(event, holder) pairs, both non-null, held by two or more tickets."""
    return (
        ticket.where(F.col("ecode").isNotNull() & F.col("sno").isNotNull())
        .groupBy("ecode", "sno")
        .agg(F.count(F.lit(1)).alias("n_tickets"))
        .where(F.col("n_tickets") >= 2)
    )


CHECK_UNIQUE_TICKET_PAIRS_SQL = """
SELECT ecode, sno, COUNT(*) AS n_tickets FROM ticket_book
WHERE ecode IS NOT NULL AND sno IS NOT NULL GROUP BY ecode, sno HAVING COUNT(*) >= 2
"""


def check_ticket_foreign_keys(t: Tables) -> DataFrame:
    """Tickets naming a missing event or holder; one row per broken reference."""
    bad_event = (
        t.ticket.where(F.col("ecode").isNotNull())
        .join(t.event.select("ecode"), "ecode", "left_anti")
        .select("tno", F.lit("ticket_fk_ecode").alias("reason"))
    )
    bad_holder = (
        t.ticket.where(F.col("sno").isNotNull())
        .join(t.spectator.select("sno"), "sno", "left_anti")
        .select("tno", F.lit("ticket_fk_sno").alias("reason"))
    )
    return bad_event.unionByName(bad_holder)


CHECK_TICKET_FOREIGN_KEYS_SQL = """
SELECT tno, 'ticket_fk_ecode' AS reason FROM ticket_book t
WHERE ecode IS NOT NULL AND NOT EXISTS (SELECT 1 FROM event_catalog e WHERE e.ecode = t.ecode)
UNION ALL
SELECT tno, 'ticket_fk_sno' FROM ticket_book t
WHERE sno IS NOT NULL AND NOT EXISTS (SELECT 1 FROM spectator_roll s WHERE s.sno = t.sno)
"""


def check_cancel_references(t: Tables) -> DataFrame:
    """Audit rows pointing at missing tickets, events or spectators; three rows, zeros included.

    Each reference is one anti join of the audit log against a key list, and
    the three counts come from one pass over the flagged rows.  Keys are made distinct
    first, so a repeated one doesn't multiply the audit rows.
    """
    flagged = (
        t.cancel.select("tno", "ecode", "sno")
        .join(t.ticket.select("tno").distinct().withColumn("has_ticket", F.lit(True)), "tno", "left")
        .join(t.event.select("ecode").distinct().withColumn("has_event", F.lit(True)), "ecode", "left")
        .join(t.spectator.select("sno").distinct().withColumn("has_spectator", F.lit(True)), "sno", "left")
    )
    refs = [("cancel_fk_tno", "has_ticket"), ("cancel_fk_ecode", "has_event"), ("cancel_fk_sno", "has_spectator")]
    aggs = []
    for reason, flag in refs:
        broken = F.col(flag).isNull()
        aggs += [F.count_if(broken).alias(f"{reason}_rows"), F.count_distinct(F.when(broken, F.col("tno"))).alias(f"{reason}_tno")]
    counts = flagged.agg(*aggs)
    stack = ", ".join(f"'{r}', `{r}_rows`, `{r}_tno`" for r, _ in refs)
    return counts.selectExpr(f"stack(3, {stack}) AS (reason, n_rows, n_tno)").select(
        "reason", F.col("n_rows").cast("long"), F.col("n_tno").cast("long")
    )


CHECK_CANCEL_REFERENCES_SQL = """
SELECT 'cancel_fk_tno' AS reason, COUNT(*) AS n_rows, COUNT(DISTINCT tno) AS n_tno FROM cancel_log c
WHERE NOT EXISTS (SELECT 1 FROM ticket_book t WHERE t.tno = c.tno)
UNION ALL SELECT 'cancel_fk_ecode', COUNT(*), COUNT(DISTINCT tno) FROM cancel_log c
WHERE NOT EXISTS (SELECT 1 FROM event_catalog e WHERE e.ecode = c.ecode)
UNION ALL SELECT 'cancel_fk_sno', COUNT(*), COUNT(DISTINCT tno) FROM cancel_log c
WHERE NOT EXISTS (SELECT 1 FROM spectator_roll s WHERE s.sno = c.sno)
"""


def check_event_key_updates(updates: DataFrame, ticket: DataFrame) -> DataFrame:
    """Update requests that would change the code of an event that has tickets (each judged alone)."""
    renames = updates.where(
        F.array_contains("set_columns", "ecode") & ~F.col("new_ecode").eqNullSafe(F.col("ecode"))
    ).select("seq", "ecode", "new_ecode")
    counts = ticket.where(F.col("ecode").isNotNull()).groupBy("ecode").agg(F.count(F.lit(1)).alias("n_tickets"))
    return renames.join(counts, "ecode").select(
        "seq", "ecode", "new_ecode", "n_tickets", F.lit("ticket_fk_ecode").alias("reason")
    )


CHECK_EVENT_KEY_UPDATES_SQL = """
SELECT u.seq, u.ecode, u.new_ecode, COUNT(*) AS n_tickets, 'ticket_fk_ecode' AS reason
FROM event_updates u JOIN ticket_book t ON t.ecode = u.ecode
WHERE list_contains(u.set_columns, 'ecode') AND u.new_ecode IS DISTINCT FROM u.ecode
GROUP BY u.seq, u.ecode, u.new_ecode
"""


def longer_than(c: str, n: int):
    """Stored text longer than `n` characters (stored values are never padded)."""
    return F.length(F.col(c)) > n


def _key_shared(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose (non-null) key another row also holds."""
    non_null = F.lit(True)
    for k in keys:
        non_null = non_null & F.col(k).isNotNull()
    dup = df.where(non_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    return dup


def table_integrity_report(t: Tables) -> DataFrame:
    """Violation counts for every stored-table rule, one row per (table, rule), zeros included."""
    ev = t.event
    event_counts = ev.agg(
        F.count_if(breaks_edate("edate")).alias("check_edate"),
        F.count_if(breaks_emax("emax")).alias("check_emax"),
        F.count_if(breaks_etime("etime")).alias("check_etime"),
        F.count_if(
            F.coalesce(longer_than("ecode", CODE_LEN), F.lit(False))
            | F.coalesce(longer_than("edesc", TEXT_LEN), F.lit(False))
            | F.coalesce(longer_than("elocation", TEXT_LEN), F.lit(False))
        ).alias("value_too_long"),
    )
    event_pk = _key_shared(ev, ["ecode"]).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("pk_event_ecode"))

    sp = t.spectator
    spectator_counts = sp.agg(
        F.count_if(F.coalesce(longer_than("sname", TEXT_LEN), F.lit(False)) | F.coalesce(longer_than("semail", TEXT_LEN), F.lit(False))).alias(
            "value_too_long"
        ),
        F.count_if(F.col("sno").isNull() | F.col("sname").isNull() | F.col("semail").isNull()).alias("not_null"),
    )
    spectator_pk = _key_shared(sp, ["sno"]).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("spectator_pkey"))

    tk = t.ticket
    ticket_pk = _key_shared(tk, ["tno"]).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("ticket_pkey"))
    ticket_pair = _key_shared(tk, ["ecode", "sno"]).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("ticket_composite_spec_event"))
    fks = check_ticket_foreign_keys(t).groupBy().agg(
        F.count_if(F.col("reason") == "ticket_fk_ecode").alias("ticket_fk_ecode"),
        F.count_if(F.col("reason") == "ticket_fk_sno").alias("ticket_fk_sno"),
    )

    cn = t.cancel
    cancel_counts = cn.agg(
        F.count_if(
            F.col("tno").isNull() | F.col("ecode").isNull() | F.col("sno").isNull() | F.col("cdate").isNull() | F.col("cuser").isNull()
        ).alias("not_null"),
        F.count_if(F.coalesce(longer_than("cuser", CUSER_LEN), F.lit(False))).alias("value_too_long"),
    )

    def rows(table: str, frame: DataFrame, rules: list[str]) -> DataFrame:
        stack = ", ".join(f"'{r}', CAST(`{r}` AS BIGINT)" for r in rules)
        return frame.selectExpr(f"'{table}' AS table_name", f"stack({len(rules)}, {stack}) AS (rule, n_violations)")

    parts = [
        rows("event", event_counts, ["check_edate", "check_emax", "check_etime", "value_too_long"]),
        rows("event", event_pk, ["pk_event_ecode"]),
        rows("spectator", spectator_pk, ["spectator_pkey"]),
        rows("spectator", spectator_counts, ["value_too_long", "not_null"]),
        rows("ticket", ticket_pk, ["ticket_pkey"]),
        rows("ticket", ticket_pair, ["ticket_composite_spec_event"]),
        rows("ticket", fks, ["ticket_fk_ecode", "ticket_fk_sno"]),
        rows("cancel", cancel_counts, ["not_null", "value_too_long"]),
    ]
    return reduce(DataFrame.unionByName, parts)


TABLE_INTEGRITY_REPORT_SQL = """
WITH ev AS (SELECT * FROM event_catalog), sp AS (SELECT * FROM spectator_roll), tk AS (SELECT * FROM ticket_book)
SELECT 'event' AS table_name, 'check_edate' AS rule, COUNT(*) FILTER (WHERE edate < DATE '2024-07-01' OR edate >= DATE '2024-08-01')::BIGINT AS n_violations FROM ev
UNION ALL SELECT 'event', 'check_emax', COUNT(*) FILTER (WHERE emax < 1 OR emax > 1000) FROM ev
UNION ALL SELECT 'event', 'check_etime', COUNT(*) FILTER (WHERE etime < '09:00:00') FROM ev
UNION ALL SELECT 'event', 'value_too_long', COUNT(*) FILTER (WHERE length(ecode) > 4 OR length(edesc) > 20 OR length(elocation) > 20) FROM ev
UNION ALL SELECT 'event', 'pk_event_ecode', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) n FROM ev WHERE ecode IS NOT NULL GROUP BY ecode HAVING COUNT(*) > 1)
UNION ALL SELECT 'spectator', 'spectator_pkey', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) n FROM sp WHERE sno IS NOT NULL GROUP BY sno HAVING COUNT(*) > 1)
UNION ALL SELECT 'spectator', 'value_too_long', COUNT(*) FILTER (WHERE length(sname) > 20 OR length(semail) > 20) FROM sp
UNION ALL SELECT 'spectator', 'not_null', COUNT(*) FILTER (WHERE sno IS NULL OR sname IS NULL OR semail IS NULL) FROM sp
UNION ALL SELECT 'ticket', 'ticket_pkey', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) n FROM tk WHERE tno IS NOT NULL GROUP BY tno HAVING COUNT(*) > 1)
UNION ALL SELECT 'ticket', 'ticket_composite_spec_event', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) n FROM tk WHERE ecode IS NOT NULL AND sno IS NOT NULL GROUP BY ecode, sno HAVING COUNT(*) > 1)
UNION ALL SELECT 'ticket', 'ticket_fk_ecode', COUNT(*) FILTER (WHERE ecode IS NOT NULL AND ecode NOT IN (SELECT ecode FROM ev)) FROM tk
UNION ALL SELECT 'ticket', 'ticket_fk_sno', COUNT(*) FILTER (WHERE sno IS NOT NULL AND sno NOT IN (SELECT sno FROM sp)) FROM tk
UNION ALL SELECT 'cancel', 'not_null', COUNT(*) FILTER (WHERE tno IS NULL OR ecode IS NULL OR sno IS NULL OR cdate IS NULL OR cuser IS NULL) FROM cancel_log
UNION ALL SELECT 'cancel', 'value_too_long', COUNT(*) FILTER (WHERE length(cuser) > 128) FROM cancel_log
"""
