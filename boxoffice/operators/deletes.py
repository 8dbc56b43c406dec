"""Deleting spectators and events named by command lines, with the guard and audit rules.

Deletion requests are independent across keys: deleting one spectator or
event never changes the guard of another (the guards read only the key's own
tickets, the spectator list and the audit log, which a deletion either leaves
alone or changes only for the deleted key).  So for each key the first
request in `seq` order decides, and later requests of the same key are
`noop` (already deleted) or repeat the refusal.  Each status is then a join
of the requests with per-key flags.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.columns import field, parse_long
from boxoffice.operators.joins import join_in_parts, spread_join
from boxoffice.schema import Tables
from boxoffice.session import cut_lineage
from boxoffice.sources.commands import requests_of

DEFAULT_AS_OF = dt.datetime(2024, 6, 15)
ADMIN = "admin"


def _mark_first(requests: DataFrame, key: str) -> DataFrame:
    """Adds `is_first`: the request has the lowest seq among requests of its (non-null) key."""
    firsts = requests.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("seq").alias("seq"))
    return requests.join(firsts.select("seq", F.lit(True).alias("is_first")), "seq", "left").withColumn(
        "is_first", F.coalesce("is_first", F.lit(False))
    )


def _counts_for(df: DataFrame, key: str, keys: DataFrame, name: str) -> DataFrame:
    """Rows of `df` per requested key value (only requested keys are counted)."""
    return df.join(keys, key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias(name))


def _flag(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.select(key).distinct().withColumn(name, F.lit(True))


# ---------------------------------------------------------------------------
# Spectators
# ---------------------------------------------------------------------------


def spectator_delete_requests(command_lines: DataFrame) -> DataFrame:
    """(seq, sno, raw) for `C` lines; sno is NULL when the field is not an integer."""
    return requests_of(command_lines, "C").select("seq", parse_long(field("fields", 1)).alias("sno"))


def delete_spectators(t: Tables, requests: DataFrame, guard: str = "valid") -> tuple[Tables, DataFrame]:
    """Delete requested spectators unless the guard refuses; their tickets go with them.

    guard='valid' refuses a spectator holding a ticket whose number has no
    audit row; guard='any' refuses a spectator holding any ticket.  The audit
    log is kept.  Outcomes: (seq, sno, status, reason, n_tickets_deleted).
    """
    if guard not in ("valid", "any"):
        raise ValueError("guard must be 'valid' or 'any'")
    rows = t.ticket.count()
    req = cut_lineage(_mark_first(requests, "sno"))
    keys = req.where(F.col("sno").isNotNull()).select("sno").distinct()
    held = join_in_parts(t.ticket.where(F.col("sno").isNotNull()), keys, ["sno"], "left_semi", rows)
    guards = F.lit(True)
    if guard == "valid":
        logged = t.cancel.select("tno").distinct().withColumn("logged", F.lit(True))
        held = join_in_parts(held, logged, ["tno"], "left", rows)
        guards = F.col("logged").isNull()
    per_holder = held.groupBy("sno").agg(F.count(F.lit(1)).alias("n_held"), F.bool_or(guards).alias("guarded"))
    flagged = req.join(_flag(t.spectator.join(keys, "sno", "left_semi"), "sno", "exists"), "sno", "left").join(per_holder, "sno", "left")
    status = (
        F.when(F.col("sno").isNull(), F.lit("rejected"))
        .when(F.col("exists").isNull(), F.lit("noop"))
        .when(F.col("guarded"), F.lit("refused"))
        .when(F.col("is_first"), F.lit("applied"))
        .otherwise(F.lit("noop"))
    )
    outcomes = flagged.select(
        "seq",
        "sno",
        status.alias("status"),
        F.when(F.col("sno").isNull(), F.lit("invalid_input")).alias("reason"),
        "n_held",
    ).select(
        "seq",
        "sno",
        "status",
        "reason",
        F.when(F.col("status") == "applied", F.coalesce("n_held", F.lit(0))).otherwise(F.lit(0)).cast("long").alias(
            "n_tickets_deleted"
        ),
    )
    # The outcomes are settled once; both tables are written from them.
    outcomes = cut_lineage(outcomes)
    deleted = outcomes.where(F.col("status") == "applied").select("sno")
    has_holder = F.col("sno").isNotNull()
    kept = join_in_parts(t.ticket.where(has_holder), deleted, ["sno"], "left_anti", rows)
    new = t.replace(
        spectator=join_in_parts(t.spectator, deleted, ["sno"], "left_anti", t.spectator.count()),
        ticket=kept.select(*t.ticket.columns).unionByName(t.ticket.where(~has_holder)),
    )
    return new, outcomes


# ---------------------------------------------------------------------------
# Events
# ---------------------------------------------------------------------------


def event_delete_requests(command_lines: DataFrame) -> DataFrame:
    """(seq, ecode) for `D` lines; the code is compared exactly, without padding."""
    return requests_of(command_lines, "D").select("seq", field("fields", 1).alias("ecode"))


def delete_events(
    t: Tables,
    requests: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    match: str = "ecode",
    audit_sno: int | None = 1,
) -> tuple[Tables, DataFrame]:
    """Log the event's not-cancelled tickets in the audit log, then delete the event and its tickets.

    match='ecode' (the stored rule): if any audit row carries the event's
    code, nothing is logged; otherwise every ticket of the event is logged
    with holder `audit_sno`.  match='tno': each ticket whose own number has no
    audit row and whose holder is non-null is logged with its true holder.
    Outcomes: (seq, ecode, status, n_logged, n_tickets_deleted).
    """
    if match not in ("ecode", "tno"):
        raise ValueError("match must be 'ecode' or 'tno'")
    req = _mark_first(requests, "ecode")
    keys = req.where(F.col("ecode").isNotNull()).select("ecode").distinct()
    flagged = req.join(_flag(t.event.join(keys, "ecode", "left_semi"), "ecode", "exists"), "ecode", "left")
    applied = F.col("exists").isNotNull() & F.col("is_first")
    decided = cut_lineage(flagged.select("seq", "ecode", F.when(applied, F.lit("applied")).otherwise(F.lit("noop")).alias("status")))
    # Codes of stored events have four characters, so there are few enough to broadcast.
    # Tickets then stay where they are, however many a busy event has.
    deleted = F.broadcast(decided.where(F.col("status") == "applied").select("ecode"))
    tickets = t.ticket.join(deleted, "ecode", "left_semi")
    held = tickets.groupBy("ecode").agg(F.count(F.lit(1)).alias("n_held"))

    if match == "ecode":
        quiet = t.cancel.select("ecode").distinct()
        to_log = spread_join(tickets, deleted.join(quiet, "ecode", "left_anti"), ["ecode"])
        holder = F.lit(audit_sno).cast("long") if audit_sno is not None else F.col("sno")
        if audit_sno is None:
            to_log = to_log.where(F.col("sno").isNotNull())
    else:
        owned = t.ticket.join(deleted, "ecode").where(F.col("sno").isNotNull())
        to_log = join_in_parts(owned, t.cancel.select("tno").distinct(), ["tno"], "left_anti", t.ticket.count())
        holder = F.col("sno")
    audit = to_log.select(
        "tno", "ecode", holder.alias("sno"), F.lit(as_of).cast("timestamp_ntz").alias("cdate"), F.lit(ADMIN).alias("cuser")
    )
    logged = audit.groupBy("ecode").agg(F.count(F.lit(1)).alias("n_logged"))
    outcomes = decided.join(held, "ecode", "left").join(logged, "ecode", "left").select(
        "seq",
        "ecode",
        "status",
        F.when(F.col("status") == "applied", F.coalesce("n_logged", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("n_logged"),
        F.when(F.col("status") == "applied", F.coalesce("n_held", F.lit(0))).otherwise(F.lit(0)).cast("long").alias(
            "n_tickets_deleted"
        ),
    )
    new = t.replace(
        event=t.event.join(deleted, "ecode", "left_anti"),
        ticket=t.ticket.join(deleted, "ecode", "left_anti"),
        cancel=t.cancel.unionByName(audit),
    )
    return new, outcomes


def delete_events_if_cancelled(t: Tables, requests: DataFrame) -> tuple[Tables, DataFrame]:
    """Earlier rule: delete an event only if no ticket of it is held by a spectator free of cancellations.

    "Free of cancellations" means the holder exists and appears in no audit
    row, for any event.  Nothing is logged.  Outcomes: (seq, ecode, status,
    n_tickets_deleted).
    """
    req = _mark_first(requests, "ecode")
    keys = req.where(F.col("ecode").isNotNull()).select("ecode").distinct()
    tickets = t.ticket.join(keys, "ecode", "left_semi")
    blocking = (
        tickets.join(t.spectator.select("sno"), "sno", "left_semi")
        .join(t.cancel.select("sno").distinct(), "sno", "left_anti")
    )
    flagged = (
        req.join(_flag(t.event.join(keys, "ecode", "left_semi"), "ecode", "exists"), "ecode", "left")
        .join(_flag(blocking, "ecode", "blocked"), "ecode", "left")
        .join(_counts_for(tickets, "ecode", keys, "n_held"), "ecode", "left")
    )
    status = (
        F.when(F.col("exists").isNull(), F.lit("noop"))
        .when(F.col("blocked").isNotNull(), F.lit("refused"))
        .when(F.col("is_first"), F.lit("applied"))
        .otherwise(F.lit("noop"))
    )
    outcomes = flagged.select("seq", "ecode", status.alias("status"), "n_held").select(
        "seq",
        "ecode",
        "status",
        F.when(F.col("status") == "applied", F.coalesce("n_held", F.lit(0))).otherwise(F.lit(0)).cast("long").alias(
            "n_tickets_deleted"
        ),
    )
    deleted = outcomes.where(F.col("status") == "applied").select("ecode")
    new = t.replace(event=t.event.join(deleted, "ecode", "left_anti"), ticket=t.ticket.join(deleted, "ecode", "left_anti"))
    return new, outcomes
