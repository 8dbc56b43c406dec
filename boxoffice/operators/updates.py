"""Applying event column changes in `seq` order, with the reassignment audit trigger.

Each request assigns some columns of one event; the new row must pass the
table rules, and assigning the venue, date or time logs every ticket of the
event in the audit log.

The requests are decided set-based.  Two facts make that exact:

* Stored rows may break a rule (they were loaded before the rule existed).
  Such a row rejects every update until one request assigns all of its
  broken columns with valid values.  After that first success every column
  is valid, and each later request only needs its own values to pass.  So per
  event, one grouped minimum finds the first success; requests before it are
  judged against the stored row, requests after it on their own values.
* A code change succeeds only for an event without tickets and changes which
  event later requests name.  Decisions are computed as if no code changes
  succeed; everything up to the first code change that does succeed is then
  final, the event table is advanced to that point, and the rest is decided
  in a new round.  Events are independent unless requests would rename one to
  another's code, directly or through others, so each such group of codes advances
  on its own.  Rounds follow the group with the most successful changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.columns import breaks_edate, breaks_emax, breaks_etime, first_reason, pad_code, too_long
from boxoffice.operators.components import connected_components
from boxoffice.operators.joins import spread_join
from boxoffice.operators.ordered import previous_in_key
from boxoffice.schema import CODE_LEN, TEXT_LEN, Tables
from boxoffice.session import cut_lineage

DEFAULT_AS_OF = dt.datetime(2024, 6, 15)
ADMIN = "admin"
VALUE_COLUMNS = ["edesc", "elocation", "edate", "etime", "emax"]
LOGGED_COLUMNS = ["elocation", "edate", "etime"]


def _assigned(c: str):
    return F.array_contains("set_columns", c)


def _decide(event: DataFrame, requests: DataFrame, ticket_info: DataFrame, only_if_changed: bool) -> DataFrame:
    """Decide `requests` against `event`, assuming no code change succeeds among them."""
    cur = event.select("ecode", *[F.col(c).alias(f"cur_{c}") for c in VALUE_COLUMNS], F.lit(True).alias("exists"))
    taken = event.select(F.col("ecode").alias("new_code"), F.lit(True).alias("taken"))
    r = (
        requests.withColumn("new_code", pad_code("new_ecode"))
        .join(cur, "ecode", "left")
        .join(ticket_info, "ecode", "left")
        .join(taken, "new_code", "left")
    )
    a = {c: _assigned(c) for c in [*VALUE_COLUMNS, "ecode"]}
    new_value = {c: F.when(a[c], F.col(c)).otherwise(F.col(f"cur_{c}")) for c in VALUE_COLUMNS}
    code_change = a["ecode"] & ~F.col("new_code").eqNullSafe(F.col("ecode"))
    too_long_own = (
        (a["edesc"] & F.coalesce(too_long("edesc", TEXT_LEN), F.lit(False)))
        | (a["elocation"] & F.coalesce(too_long("elocation", TEXT_LEN), F.lit(False)))
        | (a["ecode"] & F.coalesce(too_long("new_ecode", CODE_LEN), F.lit(False)))
    )
    null_code = a["ecode"] & F.col("new_ecode").isNull()
    has_tickets = F.coalesce(F.col("n_tickets"), F.lit(0)) > 0
    has_null_holder = F.coalesce(F.col("n_null_holder"), F.lit(0)) > 0
    pk = code_change & F.col("taken").isNotNull()
    fk = code_change & has_tickets
    lists_logged = a["elocation"] | a["edate"] | a["etime"]
    if only_if_changed:
        # An event with a holderless ticket can never log, so its venue, date
        # and time never change: comparing with the stored values is exact.
        changed = F.lit(False)
        for c in LOGGED_COLUMNS:
            changed = changed | (a[c] & ~F.col(c).eqNullSafe(F.col(f"cur_{c}")))
        would_log = changed
    else:
        would_log = lists_logged
    null_holder = would_log & has_null_holder

    def reasons(date_bad, max_bad, time_bad):
        return first_reason(
            (too_long_own, "value_too_long"),
            (null_code, "not_null"),
            (date_bad, "check_edate"),
            (max_bad, "check_emax"),
            (time_bad, "check_etime"),
            (pk, "pk_event_ecode"),
            (fk, "ticket_fk_ecode"),
            (null_holder, "cancel_not_null"),
        )

    against_stored = reasons(
        breaks_edate(new_value["edate"]), breaks_emax(new_value["emax"]), breaks_etime(new_value["etime"])
    )
    own_only = reasons(
        a["edate"] & breaks_edate("edate"), a["emax"] & breaks_emax("emax"), a["etime"] & breaks_etime("etime")
    )
    judged = r.select(
        "*",
        against_stored.alias("stored_reason"),
        own_only.alias("own_reason"),
        code_change.alias("code_change"),
        lists_logged.alias("lists_logged"),
        *[a[c].alias(f"a_{c}") for c in [*VALUE_COLUMNS, "ecode"]],
    )
    first_ok = (
        judged.where(F.col("exists").isNotNull() & F.col("stored_reason").isNull())
        .groupBy("ecode")
        .agg(F.min("seq").alias("first_ok"))
    )
    judged = judged.join(first_ok, "ecode", "left")
    reason = (
        F.when(F.col("first_ok").isNull() | (F.col("seq") < F.col("first_ok")), F.col("stored_reason"))
        .when(F.col("seq") == F.col("first_ok"), F.lit(None).cast("string"))
        .otherwise(F.col("own_reason"))
    )
    return judged.select(
        "*",
        F.when(F.col("exists").isNull(), F.lit("noop"))
        .when(reason.isNull(), F.lit("applied"))
        .otherwise(F.lit("rejected"))
        .alias("status"),
        F.when(F.col("exists").isNotNull(), reason).alias("reason"),
    )


def _advance(event: DataFrame, applied: DataFrame) -> DataFrame:
    """The event table after the applied requests, each column taking its last assigned value."""
    lasts = applied.groupBy("ecode").agg(
        *[
            F.max_by(F.when(F.col(f"a_{c}"), F.struct(F.col(c).alias("v"))), F.when(F.col(f"a_{c}"), F.col("seq"))).alias(f"last_{c}")
            for c in VALUE_COLUMNS
        ],
        F.max_by(F.when(F.col("a_ecode"), F.struct(F.col("new_code").alias("v"))), F.when(F.col("a_ecode"), F.col("seq"))).alias(
            "last_ecode"
        ),
    )
    joined = event.join(lasts, "ecode", "left")
    cols = [
        F.when(F.col("last_ecode").isNotNull(), F.col("last_ecode.v")).otherwise(F.col("ecode")).alias("ecode"),
    ]
    for c in VALUE_COLUMNS:
        value = F.col(f"last_{c}.v")
        if c == "emax":
            value = value.cast("smallint")
        cols.append(F.when(F.col(f"last_{c}").isNotNull(), value).otherwise(F.col(c)).alias(c))
    return joined.select(*cols)


def _grouped(requests: DataFrame) -> DataFrame:
    """Adds `code_group`, the same for requests whose events may come to share a code."""
    renames = requests.where(_assigned("ecode") & F.col("new_ecode").isNotNull())
    renames = cut_lineage(renames.select(F.col("ecode").alias("a"), pad_code("new_ecode").alias("b")).distinct())
    if renames.isEmpty():
        return requests.withColumn("code_group", F.col("ecode"))
    groups = connected_components(renames).select(F.col("node").alias("ecode"), "component")
    return requests.join(groups, "ecode", "left").withColumn("code_group", F.coalesce("component", "ecode")).drop("component")


def update_events(
    t: Tables,
    updates: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    only_if_changed: bool = False,
) -> tuple[Tables, DataFrame]:
    """Apply event updates in seq order.  Returns (new tables, outcomes (seq, status, reason, n_logged)).

    With `only_if_changed=False` (the stored trigger), listing the venue, date
    or time logs every ticket of the event even if the value is unchanged.
    With `only_if_changed=True`, tickets are logged only when one of those
    columns really changes (NULL equals NULL).
    """
    ticket_info = t.ticket.where(F.col("ecode").isNotNull()).groupBy("ecode").agg(
        F.count(F.lit(1)).alias("n_tickets"), F.count_if(F.col("sno").isNull()).alias("n_null_holder")
    )
    ticket_info = cut_lineage(ticket_info)
    event = t.event
    remaining = _grouped(updates.select("seq", "ecode", "set_columns", "new_ecode", *VALUE_COLUMNS))
    decided_parts = []
    while True:
        decided = cut_lineage(_decide(event, remaining, ticket_info, only_if_changed))
        stops = decided.where((F.col("status") == "applied") & F.col("code_change"))
        stops = cut_lineage(stops.groupBy("code_group").agg(F.min("seq").alias("stop")))
        if stops.isEmpty():
            decided_parts.append(decided)
            event = _advance(event, decided.where(F.col("status") == "applied"))
            break
        final = decided.join(stops, "code_group", "left").where("stop is null or seq <= stop").drop("stop")
        decided_parts.append(final)
        event = cut_lineage(_advance(event, final.where(F.col("status") == "applied")))
        remaining = cut_lineage(remaining.join(stops, "code_group").where("seq > stop").drop("stop"))

    all_decided = decided_parts[0]
    for part in decided_parts[1:]:
        all_decided = all_decided.unionByName(part)

    applied = all_decided.where(F.col("status") == "applied")
    if only_if_changed:
        logging = _really_changed(t.event, applied)
    else:
        logging = applied.where(F.col("lists_logged")).select("seq", "ecode")
    audit = spread_join(t.ticket.where(F.col("ecode").isNotNull()), logging, ["ecode"]).select(
        "tno", "ecode", "sno", F.lit(as_of).cast("timestamp_ntz").alias("cdate"), F.lit(ADMIN).alias("cuser"), "seq"
    )
    logged = audit.groupBy("seq").agg(F.count(F.lit(1)).alias("n_logged"))
    outcomes = all_decided.select("seq", "status", "reason").join(logged, "seq", "left").select(
        "seq", "status", "reason", F.coalesce("n_logged", F.lit(0)).cast("long").alias("n_logged")
    )
    new = t.replace(event=event, cancel=t.cancel.unionByName(audit.drop("seq")))
    return new, outcomes


def change_notices(t: Tables, event: DataFrame) -> DataFrame:
    """One row per ticket and holder of each event whose venue, day or time differs in the new `event` table.

    A sold event keeps its code, so the code names the same event in both versions.
    """
    old = t.event.select("ecode", *[F.col(c).alias(f"old_{c}") for c in LOGGED_COLUMNS])
    new = event.select("ecode", *[F.col(c).alias(f"new_{c}") for c in LOGGED_COLUMNS])
    same = F.lit(True)
    for c in LOGGED_COLUMNS:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    tickets = spread_join(t.ticket, old.join(new, "ecode").where(~same), ["ecode"])
    values = [f"{age}_{c}" for c in LOGGED_COLUMNS for age in ("old", "new")]
    return tickets.join(t.spectator, "sno").select("tno", "ecode", "sno", "sname", "semail", *values)


def _really_changed(stored_event: DataFrame, applied: DataFrame) -> DataFrame:
    """(seq, ecode) of applied requests that change the venue, date or time of their event.

    The value before a request is the last applied assignment of that column
    before it, else the stored value.  Each (request, assigned column) becomes
    one row, and its predecessor comes from the skew-safe previous-row helper,
    so a busy event is spread over several tasks.
    """
    stack = ", ".join(
        f"'{c}', a_{c}, CAST({c} AS STRING)" for c in LOGGED_COLUMNS
    )
    assigned = applied.selectExpr("seq", "ecode", f"stack({len(LOGGED_COLUMNS)}, {stack}) AS (col, is_set, value)").where(
        F.col("is_set")
    ).withColumn("present", F.lit(True))
    with_prev = previous_in_key(assigned.drop("is_set"), ["ecode", "col"], "seq", ["value", "present"])
    stored = stored_event.selectExpr(
        "ecode", f"stack({len(LOGGED_COLUMNS)}, " + ", ".join(f"'{c}', CAST({c} AS STRING)" for c in LOGGED_COLUMNS) + ") AS (col, stored)"
    )
    before = F.when(F.col("prev_present").isNotNull(), F.col("prev_value")).otherwise(F.col("stored"))
    changed = with_prev.join(stored, ["ecode", "col"], "left").select("seq", "ecode", (~F.col("value").eqNullSafe(before)).alias("changed"))
    return changed.groupBy("seq", "ecode").agg(F.max(F.col("changed").cast("int")).alias("c")).where(F.col("c") == 1).select("seq", "ecode")
