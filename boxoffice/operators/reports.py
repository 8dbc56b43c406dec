"""Ticketing reports over a :class:`~boxoffice.schema.Tables` bundle.

Every report is a declarative DataFrame plan.  Where a report counts tickets
per event or per venue, tickets are first counted per event code (a partial
aggregate, so the busiest event costs no more than any other) and only the
small per-event result is joined to the event table.

"Cancelled" has three meanings in the ticketing rules, each kept as its own
report: matched by ticket number (the status report and the deletion guard),
matched by event code (the valid-ticket view), and matched by holder (the
all-cancelled test).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.operators.joins import join_in_parts
from boxoffice.schema import Tables


def _cancelled_tnos(t: Tables) -> DataFrame:
    """Distinct ticket numbers that have at least one cancellation row."""
    return t.cancel.select("tno").distinct()


def _flag_cancelled(t: Tables, tickets: DataFrame) -> DataFrame:
    """`tickets` with `is_cancelled`: 1 if a cancellation row carries their number, else null."""
    return join_in_parts(tickets, _cancelled_tnos(t).withColumn("is_cancelled", F.lit(1)), ["tno"], "left", t.ticket.count())


def _cancel_copies(t: Tables) -> DataFrame:
    """Cancellation rows per ticket number: (tno, n_copies)."""
    return t.cancel.groupBy("tno").agg(F.count(F.lit(1)).alias("n_copies"))


def _tickets_of_known_holders(t: Tables) -> DataFrame:
    """Tickets whose holder exists in the spectator table (NULL holders drop out)."""
    return join_in_parts(t.ticket, t.spectator.select("sno"), ["sno"], "left_semi", t.ticket.count())


def joined_ticket_counts(t: Tables, with_cancelled: bool = False) -> DataFrame:
    """Per event code, tickets with a known holder; callers join the counts with the event table.

    With `with_cancelled`, also the number of those tickets whose own number
    has a cancellation row (counted once per ticket).
    """
    tickets = _tickets_of_known_holders(t)
    if not with_cancelled:
        return tickets.groupBy("ecode").agg(F.count(F.lit(1)).alias("n"))
    flagged = _flag_cancelled(t, tickets)
    return flagged.groupBy("ecode").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("is_cancelled"), F.lit(0)).cast("long").alias("n_cancelled"),
    )


# ---------------------------------------------------------------------------
# Attendance and sales
# ---------------------------------------------------------------------------


def attendance_by_location_date(t: Tables) -> DataFrame:
    """Tickets issued per venue and day, cancelled ones included.

    Tickets must join both an event and a spectator.  A NULL venue forms its
    own group whose count is 0, because the count is of non-null venues.
    """
    return group_attendance(joined_ticket_counts(t), t.event)


def group_attendance(per_event: DataFrame, event: DataFrame) -> DataFrame:
    """Tickets per venue and day, from the number `n` of each event code."""
    return (
        per_event.join(event.select("ecode", "elocation", "edate"), "ecode")
        .groupBy("elocation", "edate")
        .agg(F.sum(F.when(F.col("elocation").isNotNull(), F.col("n")).otherwise(F.lit(0))).cast("long").alias("tickets_issued"))
    )


ATTENDANCE_BY_LOCATION_DATE_SQL = """
SELECT e.elocation, e.edate, COUNT(e.elocation) AS tickets_issued
FROM ticket_book t
JOIN event_catalog e ON t.ecode = e.ecode
JOIN spectator_roll s ON t.sno = s.sno
GROUP BY e.elocation, e.edate
"""


def tickets_per_event(t: Tables) -> DataFrame:
    """Tickets per sold event, whatever their holder or cancellation state."""
    counts = t.ticket.where(F.col("ecode").isNotNull()).groupBy("ecode").agg(F.count(F.lit(1)).alias("count"))
    return counts.join(t.event.select("ecode", "edesc"), "ecode").select("ecode", "edesc", "count")


TICKETS_PER_EVENT_SQL = """
SELECT e.ecode, e.edesc, COUNT(*) AS "count"
FROM ticket_book t JOIN event_catalog e ON t.ecode = e.ecode
GROUP BY e.ecode, e.edesc
"""


def top_events_by_tickets(t: Tables, k: int = 10) -> DataFrame:
    """Events ranked by tickets issued, keeping every event whose rank is at most `k`.

    rank = 1 + number of events that sold strictly more.  A distributed top-k
    (per-partition heaps, then a merge of at most k rows each) finds the k
    largest counts; every event that sold more than the k-th is among them,
    so `rank()` over those k rows is already the global rank.  Joining the
    (count, rank) pairs back on the count keeps every event tied at the
    boundary.  The broadcast side holds at most k rows.
    """
    per_event = tickets_per_event(t)
    top = per_event.orderBy(F.col("count").desc()).limit(k)
    ranks = (
        top.withColumn("rank", F.rank().over(Window.orderBy(F.col("count").desc())).cast("int"))
        .select("count", "rank")
        .distinct()
    )
    return per_event.join(F.broadcast(ranks), "count").select("ecode", "edesc", "count", "rank")


TOP_EVENTS_BY_TICKETS_SQL = """
WITH per_event AS (
  SELECT e.ecode, e.edesc, COUNT(*) AS "count"
  FROM ticket_book t JOIN event_catalog e ON t.ecode = e.ecode
  GROUP BY e.ecode, e.edesc
), ranked AS (
  SELECT *, CAST(RANK() OVER (ORDER BY "count" DESC) AS INTEGER) AS "rank" FROM per_event
)
SELECT ecode, edesc, "count", "rank" FROM ranked WHERE "rank" <= 10
"""


def event_sales_summary(t: Tables) -> DataFrame:
    """Per event: capacity, issued, cancelled by own number, valid, and whether issued exceeds capacity."""
    flagged = _flag_cancelled(t, t.ticket.where(F.col("ecode").isNotNull()))
    per_event = flagged.groupBy("ecode").agg(
        F.count(F.lit(1)).alias("issued"),
        F.coalesce(F.sum("is_cancelled"), F.lit(0)).cast("long").alias("cancelled"),
    )
    issued = F.coalesce(F.col("issued"), F.lit(0)).cast("long")
    cancelled = F.coalesce(F.col("cancelled"), F.lit(0)).cast("long")
    return t.event.select("ecode", "emax").join(per_event, "ecode", "left").select(
        "ecode",
        "emax",
        issued.alias("issued"),
        cancelled.alias("cancelled"),
        (issued - cancelled).alias("valid"),
        F.when(F.col("emax").isNotNull(), issued > F.col("emax")).alias("over_capacity"),
    )


EVENT_SALES_SUMMARY_SQL = """
WITH flagged AS (
  SELECT t.ecode, CASE WHEN EXISTS (SELECT 1 FROM cancel_log c WHERE c.tno = t.tno) THEN 1 ELSE 0 END AS is_cancelled
  FROM ticket_book t
), per_event AS (
  SELECT ecode, COUNT(*) AS issued, SUM(is_cancelled) AS cancelled FROM flagged GROUP BY ecode
)
SELECT e.ecode, e.emax,
       COALESCE(p.issued, 0)::BIGINT AS issued,
       COALESCE(p.cancelled, 0)::BIGINT AS cancelled,
       (COALESCE(p.issued, 0) - COALESCE(p.cancelled, 0))::BIGINT AS valid,
       CASE WHEN e.emax IS NULL THEN NULL ELSE COALESCE(p.issued, 0) > e.emax END AS over_capacity
FROM event_catalog e LEFT JOIN per_event p ON e.ecode = p.ecode
"""


def venue_day_status_summary(t: Tables) -> DataFrame:
    """Attendance per venue and day, split into valid and cancelled (by ticket number) tickets."""
    per_event = joined_ticket_counts(t, with_cancelled=True)
    return (
        per_event.join(t.event.select("ecode", "elocation", "edate"), "ecode")
        .groupBy("elocation", "edate")
        .agg(F.sum("n").cast("long").alias("tickets"), F.sum("n_cancelled").cast("long").alias("cancelled"))
        .withColumn("valid", F.col("tickets") - F.col("cancelled"))
    )


VENUE_DAY_STATUS_SUMMARY_SQL = """
WITH joined AS (
  SELECT e.elocation, e.edate,
         CASE WHEN EXISTS (SELECT 1 FROM cancel_log c WHERE c.tno = t.tno) THEN 1 ELSE 0 END AS is_cancelled
  FROM ticket_book t JOIN event_catalog e ON t.ecode = e.ecode JOIN spectator_roll s ON t.sno = s.sno
)
SELECT elocation, edate, COUNT(*)::BIGINT AS tickets, SUM(is_cancelled)::BIGINT AS cancelled,
       (COUNT(*) - SUM(is_cancelled))::BIGINT AS valid
FROM joined GROUP BY elocation, edate
"""


def approx_distinct_holders_per_venue(t: Tables, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct holders per venue.

    Each event's holders are summarised as a HyperLogLog sketch (a partial
    aggregate over tickets, grouped by event code), the per-event sketches
    are joined to the small event table and merged per venue.  The ticket
    table is never joined row by row.  lg_config_k = 14 gives a relative
    standard error near 0.8%.
    """
    sketches = t.ticket.where(F.col("ecode").isNotNull()).groupBy("ecode").agg(
        F.hll_sketch_agg("sno", lg_config_k).alias("sketch")
    )
    return (
        sketches.join(t.event.select("ecode", "elocation"), "ecode")
        .groupBy("elocation")
        .agg(F.hll_union_agg("sketch", True).alias("sketch"))
        .select("elocation", F.hll_sketch_estimate("sketch").cast("double").alias("holders"))
    )


def approx_tickets_per_event_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of tickets per sold event, and the exact number of sold events."""
    counts = tickets_per_event(t)
    q = F.percentile_approx("count", [0.5, 0.9, 0.99], accuracy)
    return counts.agg(F.count(F.lit(1)).alias("n_events"), q.alias("q")).select(
        "n_events",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


# ---------------------------------------------------------------------------
# Schedules and ticket status
# ---------------------------------------------------------------------------


def spectator_schedule(t: Tables) -> DataFrame:
    """One row per ticket that joins an event and a spectator, cancelled ones included."""
    return (
        t.ticket.join(t.event, "ecode")
        .join(t.spectator.select("sno", "sname"), "sno")
        .select("sname", "ecode", "edate", "elocation", "etime", "edesc", "sno")
    )


SPECTATOR_SCHEDULE_SQL = """
SELECT s.sname, e.ecode, e.edate, e.elocation, e.etime, e.edesc, s.sno
FROM ticket_book t JOIN event_catalog e ON t.ecode = e.ecode JOIN spectator_roll s ON t.sno = s.sno
"""


def ticket_status(t: Tables) -> DataFrame:
    """CANCELLED or VALID per joined ticket, one row per matching cancellation row.

    The audit log is first reduced to (tno, copies), so the join is one-to-one
    on ticket number even when one number was logged very many times; the
    copies are then restored locally with `explode`.
    """
    with_copies = t.ticket.join(t.event.select("ecode"), "ecode", "left_semi").join(_cancel_copies(t), "tno", "left")
    # Names come last, so that they are not shuffled once more with the tickets.
    joined = with_copies.join(t.spectator.select("sno", "sname"), "sno")
    matched = F.col("n_copies").isNotNull()
    return joined.select(
        "tno",
        "sname",
        "ecode",
        F.when(matched, F.col("tno")).alias("cancelled_tno"),
        F.when(matched, F.lit("CANCELLED")).otherwise(F.lit("VALID")).alias("case"),
        F.explode(F.array_repeat(F.lit(1), F.coalesce(F.col("n_copies"), F.lit(1)).cast("int"))).alias("_copy"),
    ).drop("_copy")


TICKET_STATUS_SQL = """
SELECT t.tno, s.sname, t.ecode, c.tno AS cancelled_tno,
       CASE WHEN c.tno IS NULL THEN 'VALID' ELSE 'CANCELLED' END AS "case"
FROM ticket_book t
JOIN event_catalog e ON t.ecode = e.ecode
JOIN spectator_roll s ON t.sno = s.sno
LEFT JOIN cancel_log c ON c.tno = t.tno
"""


def valid_tickets(t: Tables) -> DataFrame:
    """Tickets of existing events whose event code appears in no cancellation row."""
    # Settled per event first, so that tickets are joined once.
    untouched = t.event.select("ecode").join(t.cancel.select("ecode").distinct(), "ecode", "left_anti")
    return t.ticket.join(untouched, "ecode", "left_semi").select("tno", "ecode", "sno")


VALID_TICKETS_SQL = """
SELECT t.tno, t.ecode, t.sno FROM ticket_book t
WHERE t.ecode IN (SELECT ecode FROM event_catalog)
  AND NOT EXISTS (SELECT 1 FROM cancel_log c WHERE c.ecode = t.ecode)
"""


def valid_tickets_by_tno(t: Tables) -> DataFrame:
    """Tickets of existing events whose own number appears in no cancellation row."""
    of_events = t.ticket.join(t.event.select("ecode"), "ecode", "left_semi")
    return join_in_parts(of_events, _cancelled_tnos(t), ["tno"], "left_anti", t.ticket.count()).select("tno", "ecode", "sno")


VALID_TICKETS_BY_TNO_SQL = """
SELECT t.tno, t.ecode, t.sno FROM ticket_book t
WHERE t.ecode IN (SELECT ecode FROM event_catalog)
  AND NOT EXISTS (SELECT 1 FROM cancel_log c WHERE c.tno = t.tno)
"""


def cancelled_tickets_report(t: Tables) -> DataFrame:
    """Every audit row, repeats and orphans included, under the report's column names."""
    return t.cancel.select(
        F.col("tno").alias("ticket_no"),
        "ecode",
        F.col("sno").alias("spectator_no"),
        F.col("cdate").alias("cancel_date"),
        F.col("cuser").alias("cancelled_by"),
    )


CANCELLED_TICKETS_REPORT_SQL = """
SELECT tno AS ticket_no, ecode, sno AS spectator_no, cdate AS cancel_date, cuser AS cancelled_by FROM cancel_log
"""


def cancelled_live_tickets(t: Tables) -> DataFrame:
    """Audit rows whose ticket still exists and belongs to an existing event."""
    live = t.ticket.select("tno", "ecode").join(t.event.select("ecode"), "ecode", "left_semi").select("tno")
    return t.cancel.join(live, "tno", "left_semi").select("tno", "ecode", "cdate", "cuser")


CANCELLED_LIVE_TICKETS_SQL = """
SELECT c.tno, c.ecode, c.cdate, c.cuser FROM cancel_log c
WHERE EXISTS (SELECT 1 FROM ticket_book t JOIN event_catalog e ON t.ecode = e.ecode WHERE t.tno = c.tno)
"""


def next_ticket_number(t: Tables, reuse_numbers: bool = True) -> DataFrame:
    """Highest live ticket number plus one (or 1).  Without reuse, audited numbers count too."""
    numbers = t.ticket.select("tno")
    if not reuse_numbers:
        numbers = numbers.unionByName(t.cancel.select("tno"))
    return numbers.agg(F.coalesce(F.max("tno") + 1, F.lit(1).cast("long")).alias("tno"))


NEXT_TICKET_NUMBER_SQL = "SELECT COALESCE(MAX(tno) + 1, 1)::BIGINT AS tno FROM ticket_book"

NEXT_TICKET_NUMBER_NO_REUSE_SQL = """
SELECT COALESCE(MAX(tno) + 1, 1)::BIGINT AS tno
FROM (SELECT tno FROM ticket_book UNION ALL SELECT tno FROM cancel_log)
"""


# ---------------------------------------------------------------------------
# Per-spectator and per-event yes/no tests
# ---------------------------------------------------------------------------


def spectator_has_tickets(t: Tables) -> DataFrame:
    """Tickets held per spectator, cancelled ones included, and whether any are held."""
    counts = t.ticket.where(F.col("sno").isNotNull()).groupBy("sno").agg(F.count(F.lit(1)).alias("n"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return t.spectator.select("sno").join(counts, "sno", "left").select(
        "sno", n.alias("n_tickets"), (n > 0).alias("has_tickets")
    )


SPECTATOR_HAS_TICKETS_SQL = """
SELECT s.sno, COUNT(t.tno)::BIGINT AS n_tickets, COUNT(t.tno) > 0 AS has_tickets
FROM spectator_roll s LEFT JOIN ticket_book t ON t.sno = s.sno GROUP BY s.sno
"""


def spectator_has_valid_tickets(t: Tables) -> DataFrame:
    """Whether each spectator holds a ticket whose number has no cancellation row."""
    holders = (
        join_in_parts(t.ticket.where(F.col("sno").isNotNull()), _cancelled_tnos(t), ["tno"], "left_anti", t.ticket.count())
        .select("sno")
        .distinct()
        .withColumn("has_valid", F.lit(True))
    )
    return t.spectator.select("sno").join(holders, "sno", "left").select(
        "sno", F.coalesce(F.col("has_valid"), F.lit(False)).alias("has_valid")
    )


SPECTATOR_HAS_VALID_TICKETS_SQL = """
SELECT s.sno, EXISTS (
  SELECT 1 FROM ticket_book t WHERE t.sno = s.sno AND NOT EXISTS (SELECT 1 FROM cancel_log c WHERE c.tno = t.tno)
) AS has_valid
FROM spectator_roll s
"""


def spectator_activity_summary(t: Tables) -> DataFrame:
    """Per spectator: tickets, tickets cancelled by number, valid ones, and whether deletion is allowed."""
    flagged = _flag_cancelled(t, t.ticket.where(F.col("sno").isNotNull()))
    per_holder = flagged.groupBy("sno").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("is_cancelled"), F.lit(0)).alias("c")
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    c = F.coalesce(F.col("c"), F.lit(0)).cast("long")
    return t.spectator.select("sno").join(per_holder, "sno", "left").select(
        "sno",
        n.alias("n_tickets"),
        c.alias("n_cancelled"),
        (n - c).alias("n_valid"),
        ((n - c) == 0).alias("deletable"),
    )


SPECTATOR_ACTIVITY_SUMMARY_SQL = """
WITH flagged AS (
  SELECT t.sno, CASE WHEN EXISTS (SELECT 1 FROM cancel_log c WHERE c.tno = t.tno) THEN 1 ELSE 0 END AS is_cancelled
  FROM ticket_book t WHERE t.sno IS NOT NULL
), per_holder AS (SELECT sno, COUNT(*) AS n, SUM(is_cancelled) AS c FROM flagged GROUP BY sno)
SELECT s.sno, COALESCE(n, 0)::BIGINT AS n_tickets, COALESCE(c, 0)::BIGINT AS n_cancelled,
       (COALESCE(n, 0) - COALESCE(c, 0))::BIGINT AS n_valid, (COALESCE(n, 0) - COALESCE(c, 0)) = 0 AS deletable
FROM spectator_roll s LEFT JOIN per_holder p ON s.sno = p.sno
"""


def uncancelled_per_event(t: Tables, match: str = "sno") -> DataFrame:
    """Per event, tickets of existing holders with no cancellation.

    `match='sno'` (the stored rule) treats a holder as cancelled everywhere
    once any audit row names them; `match='tno'` matches the ticket's own
    number instead.
    """
    if match not in ("sno", "tno"):
        raise ValueError("match must be 'sno' or 'tno'")
    held = _tickets_of_known_holders(t).where(F.col("ecode").isNotNull())
    uncancelled = join_in_parts(held, t.cancel.select(match).distinct(), [match], "left_anti", t.ticket.count())
    counts = uncancelled.groupBy("ecode").agg(F.count(F.lit(1)).alias("n"))
    return t.event.select("ecode").join(counts, "ecode", "left").select(
        "ecode", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_uncancelled")
    )


UNCANCELLED_PER_EVENT_SQL = """
SELECT e.ecode, COUNT(t.tno)::BIGINT AS n_uncancelled
FROM event_catalog e LEFT JOIN ticket_book t ON t.ecode = e.ecode
  AND t.sno IN (SELECT sno FROM spectator_roll)
  AND t.sno NOT IN (SELECT sno FROM cancel_log)
GROUP BY e.ecode
"""

UNCANCELLED_PER_EVENT_BY_TNO_SQL = """
SELECT e.ecode, COUNT(t.tno)::BIGINT AS n_uncancelled
FROM event_catalog e LEFT JOIN ticket_book t ON t.ecode = e.ecode
  AND t.sno IN (SELECT sno FROM spectator_roll)
  AND t.tno NOT IN (SELECT tno FROM cancel_log)
GROUP BY e.ecode
"""


def all_tickets_cancelled(t: Tables, match: str = "sno") -> DataFrame:
    """Per event, whether no ticket of an existing holder remains uncancelled; unsold events are true."""
    return uncancelled_per_event(t, match).select("ecode", (F.col("n_uncancelled") == 0).alias("all_cancelled"))


ALL_TICKETS_CANCELLED_SQL = f"SELECT ecode, n_uncancelled = 0 AS all_cancelled FROM ({UNCANCELLED_PER_EVENT_SQL})"

ALL_TICKETS_CANCELLED_BY_TNO_SQL = f"SELECT ecode, n_uncancelled = 0 AS all_cancelled FROM ({UNCANCELLED_PER_EVENT_BY_TNO_SQL})"


# ---------------------------------------------------------------------------
# Audit-log reports
# ---------------------------------------------------------------------------


def daily_cancellations_by_user(t: Tables) -> DataFrame:
    """Audit rows and distinct tickets per calendar day and user (user text compared exactly)."""
    return t.cancel.groupBy(F.to_date("cdate").alias("cday"), "cuser").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("tno").alias("n_tickets")
    )


DAILY_CANCELLATIONS_BY_USER_SQL = """
SELECT CAST(cdate AS DATE) AS cday, cuser, COUNT(*) AS n_rows, COUNT(DISTINCT tno) AS n_tickets
FROM cancel_log GROUP BY 1, 2
"""


def repeated_cancel_rows(t: Tables) -> DataFrame:
    """Audit rows that occur more than once, with their number of copies."""
    cols = ["tno", "ecode", "sno", "cdate", "cuser"]
    return t.cancel.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") >= 2)


REPEATED_CANCEL_ROWS_SQL = """
SELECT tno, ecode, sno, cdate, cuser, COUNT(*) AS n_copies FROM cancel_log
GROUP BY ALL HAVING COUNT(*) >= 2
"""

