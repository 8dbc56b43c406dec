"""Report, lookup and validation jobs over a folder of stored tables.

Each job takes `(spark, data_dir)`, reads the tables it needs with their
declared schemas and returns the result as a DataFrame plan; nothing is
collected on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxoffice.operators import checks, lookups, reports
from boxoffice.schema import read_feed, read_table, read_tables

# Keys used by the single-key lookup jobs: spectator 1 always exists and
# event Z100 is the busiest event.
DEFAULT_SNO = 1
DEFAULT_ECODE = "Z100"


def attendance_by_location_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attendance_by_location_date(read_tables(spark, data_dir))


def tickets_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tickets_per_event(read_tables(spark, data_dir))


def top_events_by_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_events_by_tickets(read_tables(spark, data_dir), k=10)


def event_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.event_sales_summary(read_tables(spark, data_dir))


def venue_day_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.venue_day_status_summary(read_tables(spark, data_dir))


def approx_distinct_holders_per_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_holders_per_venue(read_tables(spark, data_dir))


def approx_tickets_per_event_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_tickets_per_event_quantiles(read_tables(spark, data_dir))


def spectator_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.spectator_schedule(read_tables(spark, data_dir))


def ticket_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ticket_status(read_tables(spark, data_dir))


def valid_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.valid_tickets(read_tables(spark, data_dir))


def valid_tickets_by_tno(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.valid_tickets_by_tno(read_tables(spark, data_dir))


def cancelled_tickets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cancelled_tickets_report(read_tables(spark, data_dir))


def cancelled_live_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cancelled_live_tickets(read_tables(spark, data_dir))


def next_ticket_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.next_ticket_number(read_tables(spark, data_dir))


def next_ticket_number_no_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.next_ticket_number(read_tables(spark, data_dir), reuse_numbers=False)


def spectator_has_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.spectator_has_tickets(read_tables(spark, data_dir))


def spectator_has_valid_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.spectator_has_valid_tickets(read_tables(spark, data_dir))


def spectator_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.spectator_activity_summary(read_tables(spark, data_dir))


def uncancelled_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.uncancelled_per_event(read_tables(spark, data_dir), match="sno")


def uncancelled_per_event_by_tno(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.uncancelled_per_event(read_tables(spark, data_dir), match="tno")


def all_tickets_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.all_tickets_cancelled(read_tables(spark, data_dir), match="sno")


def all_tickets_cancelled_by_tno(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.all_tickets_cancelled(read_tables(spark, data_dir), match="tno")


def daily_cancellations_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_cancellations_by_user(read_tables(spark, data_dir))


def repeated_cancel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repeated_cancel_rows(read_tables(spark, data_dir))


# ---------------------------------------------------------------------------
# Lookups
# ---------------------------------------------------------------------------


def find_spectator(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.find_spectator(read_tables(spark, data_dir), DEFAULT_SNO)


def find_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.find_event(read_tables(spark, data_dir), DEFAULT_ECODE)


def find_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.find_ticket_of_lowest_holder(read_tables(spark, data_dir), DEFAULT_ECODE)


def tickets_for_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.tickets_for_event(read_tables(spark, data_dir), DEFAULT_ECODE)


def schedule_for_spectator(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.schedule_for_spectator(read_tables(spark, data_dir), DEFAULT_SNO)


def status_for_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.status_for_most_logged_ticket(read_tables(spark, data_dir))


def cancelled_tickets_for_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.cancelled_tickets_for_event(read_tables(spark, data_dir), DEFAULT_ECODE)


def answer_event_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.answer_event_lookups(read_tables(spark, data_dir), read_feed(spark, data_dir, "command_lines"))


def answer_schedule_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.answer_schedule_lookups(read_tables(spark, data_dir), read_feed(spark, data_dir, "command_lines"))


def answer_status_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.answer_status_lookups(read_tables(spark, data_dir), read_feed(spark, data_dir, "command_lines"))


def answer_cancel_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.answer_cancel_lookups(read_tables(spark, data_dir), read_feed(spark, data_dir, "command_lines"))


# ---------------------------------------------------------------------------
# Validation
# ---------------------------------------------------------------------------


def check_event_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_event_rules(read_table(spark, data_dir, "event"))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_required_columns(read_tables(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_primary_keys(read_tables(spark, data_dir))


def check_unique_ticket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_unique_ticket_pairs(read_table(spark, data_dir, "ticket"))


def check_ticket_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_ticket_foreign_keys(read_tables(spark, data_dir))


def check_cancel_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_cancel_references(read_tables(spark, data_dir))


def check_event_key_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_event_key_updates(read_feed(spark, data_dir, "event_updates"), read_table(spark, data_dir, "ticket"))


def table_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.table_integrity_report(read_tables(spark, data_dir))
