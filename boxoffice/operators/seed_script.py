"""Loading literal insert statements into empty tables, under every table rule.

The tables are filled in the order event, spectator, ticket, cancel, each by
statement number, so a ticket finds its event and holder wherever the script adds
them.  A rejected statement never blocks a later one.  Cancellations are an audit
log: they need no ticket and may repeat.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.columns import (
    breaks_edate,
    breaks_emax,
    breaks_etime,
    code_too_long,
    field,
    first_reason,
    fit_text,
    pad_code,
    parse_long,
    parse_time,
    too_long,
)
from boxoffice.operators.inserts import SMALLINT_MAX, SMALLINT_MIN, first_new_key, insert_tickets
from boxoffice.schema import CUSER_LEN, STORED, TEXT_LEN, Tables, empty_tables
from boxoffice.session import cut_lineage

_MONTH_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _rows(inserts: DataFrame, table: str) -> DataFrame:
    """The table's statements with a text column `raw_<name>` for each value; `malformed` if there are more or fewer."""
    names = STORED[table][1].fieldNames()
    raw = [field("fields", i).alias(f"raw_{name}") for i, name in enumerate(names, 1)]
    return inserts.where(F.col("table_name") == table).select("stmt_no", (F.size("fields") != len(names)).alias("malformed"), *raw)


def _unread(raw: str, value: str):
    """A value is given, but is none of the column's type."""
    return F.col(raw).isNotNull() & F.col(value).isNull()


def _judged(checked: DataFrame, table: str, key: str, stored_keys: DataFrame, duplicate: str) -> DataFrame:
    checked = checked.select("stmt_no", *STORED[table][1].fieldNames(), "reason")
    decided = first_new_key(checked, stored_keys, key, ["stmt_no"])
    return cut_lineage(decided.withColumn("reason", F.when(F.col("dup"), F.lit(duplicate)).otherwise(F.col("reason"))))


def judge_events(inserts: DataFrame, stored: DataFrame) -> DataFrame:
    """The event columns of every event statement, with `stmt_no` and `reason` (NULL if it is applied)."""
    typed = _rows(inserts, "event").select(
        "*",
        F.when(~code_too_long("raw_ecode"), pad_code("raw_ecode")).alias("ecode"),
        fit_text("raw_edesc", TEXT_LEN).alias("edesc"),
        fit_text("raw_elocation", TEXT_LEN).alias("elocation"),
        F.when(F.col("raw_edate").rlike(_MONTH_FIRST), F.try_to_date("raw_edate", "M/d/yyyy")).alias("edate"),
        parse_time("raw_etime").alias("etime"),
        parse_long("raw_emax").alias("number"),
    )
    emax = F.when(F.col("number").between(SMALLINT_MIN, SMALLINT_MAX), F.col("number")).cast("smallint")
    reason = first_reason(
        (F.col("malformed"), "malformed"),
        (code_too_long("raw_ecode"), "value_too_long"),
        (too_long("raw_edesc", TEXT_LEN), "value_too_long"),
        (too_long("raw_elocation", TEXT_LEN), "value_too_long"),
        (_unread("raw_edate", "edate") | _unread("raw_etime", "etime") | _unread("raw_emax", "number"), "invalid_input"),
        (_unread("number", "emax"), "out_of_range"),
        (F.col("ecode").isNull(), "not_null"),
        (breaks_edate("edate"), "check_edate"),
        (breaks_emax("emax"), "check_emax"),
        (breaks_etime("etime"), "check_etime"),
    )
    checked = typed.withColumn("emax", emax).withColumn("reason", reason)
    return _judged(checked, "event", "ecode", stored.select("ecode"), "pk_event_ecode")


def judge_spectators(inserts: DataFrame, stored: DataFrame) -> DataFrame:
    """The same for spectators."""
    typed = _rows(inserts, "spectator").select(
        "*",
        parse_long("raw_sno").alias("sno"),
        fit_text("raw_sname", TEXT_LEN).alias("sname"),
        fit_text("raw_semail", TEXT_LEN).alias("semail"),
    )
    reason = first_reason(
        (F.col("malformed"), "malformed"),
        (F.col("sno").isNull(), "invalid_input"),
        (too_long("raw_sname", TEXT_LEN), "value_too_long"),
        (too_long("raw_semail", TEXT_LEN), "value_too_long"),
    )
    return _judged(typed.withColumn("reason", reason), "spectator", "sno", stored.select("sno"), "spectator_pkey")


def judge_cancellations(inserts: DataFrame, now: str) -> DataFrame:
    """The same for cancellations; `current_date` in a statement stands for `now`."""
    cdate = F.when(F.lower("raw_cdate") == "current_date", F.lit(now)).otherwise(F.col("raw_cdate"))
    typed = _rows(inserts, "cancel").select(
        "*",
        parse_long("raw_tno").alias("tno"),
        pad_code("raw_ecode").alias("ecode"),
        parse_long("raw_sno").alias("sno"),
        cdate.try_cast("timestamp_ntz").alias("cdate"),
        F.col("raw_cuser").alias("cuser"),
    )
    reason = first_reason(
        (F.col("malformed"), "malformed"),
        (code_too_long("raw_ecode"), "value_too_long"),
        (too_long("raw_cuser", CUSER_LEN), "value_too_long"),
        (_unread("raw_tno", "tno") | _unread("raw_sno", "sno") | _unread("raw_cdate", "cdate"), "invalid_input"),
    )
    return typed.withColumn("reason", reason)


def load_inserts(inserts: DataFrame, now: str) -> tuple[Tables, DataFrame]:
    """The tables that parsed insert statements (`stmt_no`, `table_name`, `fields`) fill, and every statement's fate.

    Outcomes: (stmt_no, table_name, status, reason).  Statements of another kind, for
    another table or with a wrong number of values are rejected as `malformed`.
    """
    t = empty_tables(inserts.sparkSession)
    judged = {
        "event": judge_events(inserts, t.event),
        "spectator": judge_spectators(inserts, t.spectator),
        "cancel": judge_cancellations(inserts, now),
    }
    accepted = {name: df.where("reason is null").select(*STORED[name][1].fieldNames()) for name, df in judged.items()}
    t = t.replace(**accepted)

    numbers = _rows(inserts, "ticket").select("*", parse_long("raw_tno").alias("tno"), parse_long("raw_sno").alias("sno"))
    unread = _unread("raw_tno", "tno") | _unread("raw_sno", "sno")
    early = first_reason((F.col("malformed"), "malformed"), (unread, "invalid_input"))
    numbers = numbers.withColumn("reason", early)
    tickets = numbers.where("reason is null").select("tno", F.col("raw_ecode").alias("ecode"), "sno", F.col("stmt_no").alias("ord"))
    t, decided = insert_tickets(t, tickets)

    others = inserts.where(~F.col("table_name").isin(*STORED)).select("stmt_no", "table_name", F.lit("malformed").alias("reason"))
    parts = [df.select("stmt_no", F.lit(name).alias("table_name"), "reason") for name, df in judged.items()]
    parts.append(numbers.where("reason is not null").select("stmt_no", F.lit("ticket").alias("table_name"), "reason"))
    parts.append(decided.select(F.col("ord").alias("stmt_no"), F.lit("ticket").alias("table_name"), "reason"))
    status = F.when(F.col("reason").isNull(), "applied").otherwise("rejected").alias("status")
    return t, reduce(DataFrame.unionByName, parts, others).select("stmt_no", "table_name", status, "reason")
