"""Issuing tickets from a batch of requests, as if they were issued one by one in `seq` order.

A request (ecode, sno) is decided against the stored tickets plus the requests
accepted before it.  Only one rule depends on earlier requests: an
(event, holder) pair holds at most one ticket.  For a pair that no stored
ticket holds, the first request of the pair (lowest `seq`) is accepted if its
references exist, and every later request of the pair is then a duplicate;
if the references are missing, every request of the pair fails the same way.
So the whole batch is decided with one grouped minimum per pair and joins on
unique keys, and accepted requests are then numbered without gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.columns import code_too_long, field, pad_code, parse_long
from boxoffice.operators.numbering import number_in_order
from boxoffice.schema import Tables
from boxoffice.session import cut_lineage
from boxoffice.sources.commands import requests_of


def highest_ticket_number(t: Tables, reuse_numbers: bool = True) -> int:
    """Highest live ticket number (0 if none); with `reuse_numbers=False` audited numbers count too."""
    numbers = t.ticket.select("tno")
    if not reuse_numbers:
        numbers = numbers.unionByName(t.cancel.select("tno"))
    return numbers.agg(F.coalesce(F.max("tno"), F.lit(0).cast("long"))).first()[0]


def decide_ticket_requests(t: Tables, requests: DataFrame) -> DataFrame:
    """(seq, ecode, sno, reason) for requests (seq, ecode, sno); `reason` is NULL when accepted.

    `ecode` in the result is the stored form (padded to 4).
    """
    too_long = F.col("raw_ecode").isNotNull() & code_too_long("raw_ecode")
    req = requests.select("seq", F.col("ecode").alias("raw_ecode"), "sno").select(
        "seq",
        too_long.alias("too_long"),
        F.when(~too_long, pad_code("raw_ecode")).alias("ecode"),
        "sno",
    )
    pair = F.col("ecode").isNotNull() & F.col("sno").isNotNull() & ~F.col("too_long")

    first_of_pair = (
        req.where(pair).groupBy("ecode", "sno").agg(F.min("seq").alias("seq")).select("seq", F.lit(True).alias("is_first"))
    )
    # Only requested pairs leave the scan of the ticket table, so a small batch shuffles few tickets.
    asked = req.where(pair).select("ecode", "sno").distinct()
    stored_pairs = t.ticket.select("ecode", "sno").join(asked, ["ecode", "sno"], "left_semi").distinct().withColumn("in_book", F.lit(True))
    events = t.event.select("ecode", F.lit(True).alias("event_exists"))
    holders = t.spectator.select("sno", F.lit(True).alias("holder_exists"))

    flagged = (
        req.join(first_of_pair, "seq", "left")
        .join(stored_pairs, ["ecode", "sno"], "left")
        .join(events, "ecode", "left")
        .join(holders, "sno", "left")
    )
    event_ok = F.col("ecode").isNull() | F.col("event_exists").isNotNull()
    holder_ok = F.col("sno").isNull() | F.col("holder_exists").isNotNull()
    duplicate = pair & (
        F.col("in_book").isNotNull() | (F.col("is_first").isNull() & event_ok & holder_ok)
    )
    reason = (
        F.when(F.col("too_long"), F.lit("value_too_long"))
        .when(duplicate, F.lit("ticket_composite_spec_event"))
        .when(~event_ok, F.lit("ticket_fk_ecode"))
        .when(~holder_ok, F.lit("ticket_fk_sno"))
    )
    return flagged.select("seq", "ecode", "sno", reason.alias("reason"))


def issue_tickets(t: Tables, requests: DataFrame, reuse_numbers: bool = True) -> tuple[DataFrame, DataFrame]:
    """Decide and number a batch of requests; returns (new ticket table, outcomes).

    Outcomes are (seq, status, reason, tno).  The k-th accepted request in
    `seq` order gets M + k, M the highest live ticket number (with
    `reuse_numbers=False`, the highest number ever used, audited ones too).
    """
    # Decisions are materialised once: the numbering, the outcomes and the new
    # ticket table all read them, and a recomputed stage must see the same rows.
    decided = cut_lineage(decide_ticket_requests(t, requests))
    base = highest_ticket_number(t, reuse_numbers)
    accepted = number_in_order(decided.where(F.col("reason").isNull()).select("seq"), "seq")
    numbered = accepted.select("seq", (F.col("k") + F.lit(base)).alias("tno"))
    outcomes = decided.join(numbered, "seq", "left").select(
        "seq",
        F.when(F.col("reason").isNull(), F.lit("applied")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
        "tno",
        "ecode",
        "sno",
    )
    new_tickets = outcomes.where(F.col("status") == "applied").select("tno", "ecode", "sno")
    ticket = t.ticket.unionByName(new_tickets)
    return ticket, outcomes.select("seq", "status", "reason", "tno")


def issued_tickets(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The tickets that a batch added, without a look at those that were there."""
    numbers = outcomes.where("status = 'applied'").select("seq", "tno")
    return requests.join(numbers, "seq").select("tno", pad_code("ecode").alias("ecode"), "sno")


def ticket_requests_from_commands(command_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `E` lines into well-formed requests (seq, ecode, sno) and early rejections.

    A line with fewer than two fields is `malformed`; a holder that is not an
    integer is `invalid_input`.
    """
    lines = requests_of(command_lines, "E")
    sno = parse_long(field("fields", 2))
    early = (
        F.when(F.size("fields") < 2, F.lit("malformed")).when(sno.isNull(), F.lit("invalid_input"))
    )
    parsed = lines.select("seq", field("fields", 1).alias("ecode"), sno.alias("sno"), early.alias("early"))
    good = parsed.where(F.col("early").isNull()).select("seq", "ecode", "sno")
    bad = parsed.where(F.col("early").isNotNull()).select(
        "seq", F.lit("rejected").alias("status"), F.col("early").alias("reason"), F.lit(None).cast("long").alias("tno")
    )
    return good, bad


def issue_tickets_from_commands(t: Tables, command_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Issue the tickets named by `E` lines; other command kinds are not applied."""
    good, bad = ticket_requests_from_commands(command_lines)
    ticket, outcomes = issue_tickets(t, good)
    return ticket, outcomes.unionByName(bad)
