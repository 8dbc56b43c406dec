"""Change jobs: read the stored tables and a feed, apply the changes, write a new version.

Each job writes the tables it changed and an outcome per request into a new
run folder (see :mod:`boxoffice.plans.outputs`) and returns the outcomes
read back from that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.operators import deletes, ingest, inserts, issue, reports, updates
from boxoffice.plans.outputs import write_and_read, write_frames
from boxoffice.schema import Tables, read_feed, read_tables
from boxoffice.session import cut_lineage, new_run_dir


def issue_ticket_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    ticket, outcomes = issue.issue_tickets(t, read_feed(spark, data_dir, "ticket_requests"))
    return write_and_read(spark, "issue_ticket_batch", {"ticket": ticket, "outcomes": outcomes}, "outcomes")


def issue_ticket_batch_no_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    ticket, outcomes = issue.issue_tickets(t, read_feed(spark, data_dir, "ticket_requests"), reuse_numbers=False)
    return write_and_read(spark, "issue_ticket_batch_no_reuse", {"ticket": ticket, "outcomes": outcomes}, "outcomes")


def issue_tickets_from_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    ticket, outcomes = issue.issue_tickets_from_commands(t, read_feed(spark, data_dir, "command_lines"))
    return write_and_read(spark, "issue_tickets_from_commands", {"ticket": ticket, "outcomes": outcomes}, "outcomes")


def _write(spark: SparkSession, job: str, t_new, changed: list[str], outcomes: DataFrame) -> DataFrame:
    frames = {name: getattr(t_new, name) for name in changed}
    frames["outcomes"] = outcomes
    return write_and_read(spark, job, frames, "outcomes")


def insert_spectators_from_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    new, outcomes = inserts.insert_spectators_from_commands(t, read_feed(spark, data_dir, "command_lines"))
    return _write(spark, "insert_spectators_from_commands", new, ["spectator"], outcomes)


def insert_events_from_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    new, outcomes = inserts.insert_events_from_commands(t, read_feed(spark, data_dir, "command_lines"))
    return _write(spark, "insert_events_from_commands", new, ["event"], outcomes)


def delete_spectators_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    reqs = deletes.spectator_delete_requests(read_feed(spark, data_dir, "command_lines"))
    new, outcomes = deletes.delete_spectators(t, reqs, guard="valid")
    return _write(spark, "delete_spectators_guarded", new, ["spectator", "ticket"], outcomes)


def delete_spectators_any_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    reqs = deletes.spectator_delete_requests(read_feed(spark, data_dir, "command_lines"))
    new, outcomes = deletes.delete_spectators(t, reqs, guard="any")
    return _write(spark, "delete_spectators_any_ticket", new, ["spectator"], outcomes.drop("n_tickets_deleted"))


def delete_events_with_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    reqs = deletes.event_delete_requests(read_feed(spark, data_dir, "command_lines"))
    new, outcomes = deletes.delete_events(t, reqs, match="ecode", audit_sno=1)
    return _write(spark, "delete_events_with_audit", new, ["event", "ticket", "cancel"], outcomes)


def delete_events_audit_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    reqs = deletes.event_delete_requests(read_feed(spark, data_dir, "command_lines"))
    new, outcomes = deletes.delete_events(t, reqs, match="tno", audit_sno=None)
    return _write(spark, "delete_events_audit_holders", new, ["event", "ticket", "cancel"], outcomes)


def delete_events_if_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    reqs = deletes.event_delete_requests(read_feed(spark, data_dir, "command_lines"))
    new, outcomes = deletes.delete_events_if_cancelled(t, reqs)
    return _write(spark, "delete_events_if_cancelled", new, ["event", "ticket"], outcomes)


def restore_audited_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    new, outcomes = inserts.restore_audited_tickets(t)
    return _write(spark, "restore_audited_tickets", new, ["ticket"], outcomes)


def update_events_with_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    new, outcomes = updates.update_events(t, read_feed(spark, data_dir, "event_updates"), only_if_changed=False)
    return _write(spark, "update_events_with_audit", new, ["event", "cancel"], outcomes)


def update_events_only_if_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    new, outcomes = updates.update_events(t, read_feed(spark, data_dir, "event_updates"), only_if_changed=True)
    return _write(spark, "update_events_only_if_changed", new, ["event", "cancel"], outcomes)


def event_change_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom to tell that an event moved to another venue, day or time once all event updates are applied."""
    t = read_tables(spark, data_dir)
    new, _ = updates.update_events(t, read_feed(spark, data_dir, "event_updates"))
    return updates.change_notices(t, cut_lineage(new.event))


def _apply_feeds(spark: SparkSession, data_dir: str) -> tuple[Tables, dict[str, DataFrame]]:
    """The tables after uploads, event updates and ticket requests, and what became of each row of the feeds."""
    t = read_tables(spark, data_dir)
    accepted, uploaded, quarantine = ingest.ingest_event_lines(t, read_feed(spark, data_dir, "event_csv_lines"))
    t = t.replace(event=cut_lineage(t.event.unionByName(accepted)))
    t, updated = updates.update_events(t, read_feed(spark, data_dir, "event_updates"))
    t = t.replace(event=cut_lineage(t.event))
    ticket, issued = issue.issue_tickets(t, read_feed(spark, data_dir, "ticket_requests"))
    told = {"quarantine": quarantine, "upload_outcomes": uploaded, "update_outcomes": updated, "request_outcomes": issued}
    return t.replace(ticket=ticket), told


def apply_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply uploads, event updates and ticket requests, each to the result of the one before.

    Writes the final tables, every feed's outcomes and the quarantined upload lines.
    Returns each event with its tickets issued and cancelled.
    """
    t, told = _apply_feeds(spark, data_dir)
    frames = {"event": t.event, "ticket": t.ticket, "cancel": t.cancel} | told
    run_dir = new_run_dir(spark, "apply_all_feeds")
    paths = write_frames(spark, "apply_all_feeds", frames, run_dir)
    final = t.replace(**{name: spark.read.parquet(paths[name]) for name in ("event", "ticket", "cancel")})
    sales = reports.event_sales_summary(final).select("ecode", "issued", "cancelled")
    return final.event.drop("edesc").join(sales, "ecode")


def refresh_attendance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring stored attendance counts up to date after all feeds, and return each venue and day with its count before and after.

    The counts are stored per event too.  After the feeds only the new tickets are counted and
    added there; events that moved take their stored number along.
    """
    run_dir, t = new_run_dir(spark, "refresh_attendance_counts"), read_tables(spark, data_dir)

    def store(version: str, per_event: DataFrame, event: DataFrame) -> tuple[DataFrame, DataFrame]:
        folder = f"{run_dir}/{version}"
        written = write_frames(spark, "refresh_attendance_counts", {"tickets_per_event": per_event}, folder)
        per_event = spark.read.parquet(written["tickets_per_event"])
        written = write_frames(spark, "refresh_attendance_counts", {"attendance": reports.group_attendance(per_event, event)}, folder)
        return per_event, spark.read.parquet(written["attendance"])

    per_event, before = store("before", reports.joined_ticket_counts(t), t.event)
    new, told = _apply_feeds(spark, data_dir)
    added = issue.issued_tickets(read_feed(spark, data_dir, "ticket_requests"), told["request_outcomes"])
    more = reports.joined_ticket_counts(t.replace(ticket=added))
    per_event = per_event.unionByName(more).groupBy("ecode").agg(F.sum("n").alias("n"))
    _, after = store("after", per_event, new.event)

    none = F.lit(None).cast("long")
    both = before.select("elocation", "edate", F.col("tickets_issued").alias("tickets_before"), none.alias("tickets_after")).unionByName(
        after.select("elocation", "edate", none.alias("tickets_before"), F.col("tickets_issued").alias("tickets_after"))
    )
    return both.groupBy("elocation", "edate").agg(F.max("tickets_before").alias("tickets_before"), F.max("tickets_after").alias("tickets_after"))
