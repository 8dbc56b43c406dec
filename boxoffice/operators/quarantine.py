"""Bringing tables that were stored without any checks under the table rules.

Every row that breaks a rule is taken out, and with an event or a spectator go the
tickets that refer to it.  Of several tickets for one event and holder the lowest
number stays.  Cancellations are an audit log: they need no ticket and may repeat.
Null values pass.  What is left breaks no rule, so a second run takes nothing out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.columns import first_reason, too_long
from boxoffice.operators.checks import EVENT_RULES
from boxoffice.operators.joins import spread_join
from boxoffice.schema import CODE_LEN, CUSER_LEN, STORED, TEXT_LEN, Tables

KEY_COLUMNS = {"event": "ecode", "spectator": "sno", "ticket": "tno", "cancel": "tno"}


def _judge_tickets(ticket: DataFrame, event: DataFrame, spectator: DataFrame) -> DataFrame:
    """`ticket` with the first rule that each row breaks, given the events and spectators that stay."""
    codes = event.select("ecode", F.lit(True).alias("event_stays")).distinct()
    holders = spectator.select("sno", F.lit(True).alias("holder_stays")).distinct()
    # The lowest number is asked for pairs with several tickets only; they are few.
    pairs = ticket.where("ecode is not null and sno is not null").groupBy("ecode", "sno")
    shared = pairs.agg(F.min("tno").alias("lowest"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    found = spread_join(ticket, codes, ["ecode"], "left").join(holders, "sno", "left").join(shared, ["ecode", "sno"], "left")
    reason = first_reason(
        (F.col("ecode").isNotNull() & F.col("event_stays").isNull(), "ticket_fk_ecode"),
        (F.col("sno").isNotNull() & F.col("holder_stays").isNull(), "ticket_fk_sno"),
        (F.col("tno") > F.col("lowest"), "ticket_composite_spec_event"),
    )
    return found.select(*ticket.columns, reason.alias("reason"))


def enforce_table_rules(t: Tables) -> tuple[Tables, dict[str, DataFrame]]:
    """The tables without the rows that break a rule, and those rows by table, whole and with `reason`."""
    long_event = [(too_long("ecode", CODE_LEN), "value_too_long"), *((too_long(c, TEXT_LEN), "value_too_long") for c in ("edesc", "elocation"))]
    event_reason = first_reason(*long_event, *[(rule(c), name) for name, rule, c in EVENT_RULES])
    spectator_reason = first_reason(*[(too_long(c, TEXT_LEN), "value_too_long") for c in ("sname", "semail")])
    cancel_reason = first_reason((too_long("ecode", CODE_LEN), "value_too_long"), (too_long("cuser", CUSER_LEN), "value_too_long"))
    judged = {
        "event": t.event.withColumn("reason", event_reason),
        "spectator": t.spectator.withColumn("reason", spectator_reason),
        "cancel": t.cancel.withColumn("reason", cancel_reason),
    }
    stays = {name: df.where("reason is null").drop("reason") for name, df in judged.items()}
    judged["ticket"] = _judge_tickets(t.ticket, stays["event"], stays["spectator"])
    stays["ticket"] = judged["ticket"].where("reason is null").drop("reason")
    return t.replace(**stays), {name: judged[name].where("reason is not null") for name in STORED}


def list_moved(moved: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_value, reason) for every row that was taken out."""
    parts = [df.select(F.lit(name).alias("table_name"), F.col(KEY_COLUMNS[name]).cast("string").alias("key_value"), "reason") for name, df in moved.items()]
    return reduce(DataFrame.unionByName, parts)


ENFORCE_TABLE_RULES_SQL = """
WITH events AS (
  SELECT ecode, CASE
    WHEN length(rtrim(ecode, ' ')) > 4 OR length(rtrim(edesc, ' ')) > 20 OR length(rtrim(elocation, ' ')) > 20 THEN 'value_too_long'
    WHEN edate < DATE '2024-07-01' OR edate >= DATE '2024-08-01' THEN 'check_edate'
    WHEN emax < 1 OR emax > 1000 THEN 'check_emax'
    WHEN etime < '09:00:00' THEN 'check_etime' END AS reason
  FROM event_catalog),
spectators AS (
  SELECT sno, CASE WHEN length(rtrim(sname, ' ')) > 20 OR length(rtrim(semail, ' ')) > 20 THEN 'value_too_long' END AS reason
  FROM spectator_roll),
tickets AS (
  SELECT tno, ecode, sno, CASE
    WHEN ecode IS NOT NULL AND NOT EXISTS (SELECT 1 FROM events e WHERE e.ecode = b.ecode AND e.reason IS NULL) THEN 'ticket_fk_ecode'
    WHEN sno IS NOT NULL AND NOT EXISTS (SELECT 1 FROM spectators s WHERE s.sno = b.sno AND s.reason IS NULL) THEN 'ticket_fk_sno'
    END AS reason
  FROM ticket_book b)
SELECT 'event' AS table_name, ecode AS key_value, reason FROM events WHERE reason IS NOT NULL
UNION ALL SELECT 'spectator', sno::VARCHAR, reason FROM spectators WHERE reason IS NOT NULL
UNION ALL SELECT 'ticket', tno::VARCHAR, reason FROM tickets WHERE reason IS NOT NULL
UNION ALL SELECT 'ticket', tno::VARCHAR, 'ticket_composite_spec_event' FROM tickets b WHERE reason IS NULL AND EXISTS (
  SELECT 1 FROM tickets o WHERE o.reason IS NULL AND o.ecode = b.ecode AND o.sno = b.sno AND o.tno < b.tno)
UNION ALL SELECT 'cancel', tno::VARCHAR, 'value_too_long' FROM cancel_log
  WHERE length(rtrim(ecode, ' ')) > 4 OR length(rtrim(cuser, ' ')) > 128
"""
