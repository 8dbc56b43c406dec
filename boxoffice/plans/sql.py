"""The tables, reports and the two yes/no tests exposed to Spark SQL.

Views are session temp views over the DataFrame plans, so SQL over them
goes through the same optimiser.  The yes/no tests are SQL functions whose
bodies are EXISTS subqueries against small precomputed views; Catalyst turns
a call per row into a single existence join instead of a query per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.operators import reports
from boxoffice.schema import Tables, read_tables

# Report views under their SQL names.
REPORT_VIEWS = {
    "total_spectator_per_date_per_location": reports.attendance_by_location_date,
    "total_tickets_issued_per_event": reports.tickets_per_event,
    "report_spectator_schedule": reports.spectator_schedule,
    "ticket_status_report": reports.ticket_status,
    "cancelled_tickets_report": reports.cancelled_tickets_report,
    "valid_tickets_not_cancelled": reports.valid_tickets,
}
TABLE_VIEWS = ["event", "spectator", "ticket", "cancel"]


def register_views(t: Tables) -> list[str]:
    """Register the four tables and the six reports as temp views; returns the registered names."""
    for name, df in t.items():
        df.createOrReplaceTempView(name)
    for name, report in REPORT_VIEWS.items():
        report(t).createOrReplaceTempView(name)
    return [*TABLE_VIEWS, *REPORT_VIEWS]


def register_functions(t: Tables) -> None:
    """Register `has_valid_ticket(sno)` and `all_tickets_cancelled(ecode)` as SQL functions.

    has_valid_ticket: the spectator holds a ticket whose number has no audit
    row (false for unknown spectators).  all_tickets_cancelled: no ticket of
    the event is held by an existing spectator who appears in no audit row
    (true for unsold and unknown events).
    """
    spark = t.event.sparkSession
    valid_holders = t.ticket.where(F.col("sno").isNotNull()).join(t.cancel.select("tno").distinct(), "tno", "left_anti")
    valid_holders.select("sno").distinct().createOrReplaceTempView("boxoffice_valid_holders")
    open_events = (
        t.ticket.where(F.col("ecode").isNotNull())
        .join(t.spectator.select("sno"), "sno", "left_semi")
        .join(t.cancel.select("sno").distinct(), "sno", "left_anti")
        .select("ecode")
        .distinct()
    )
    open_events.createOrReplaceTempView("boxoffice_open_events")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION has_valid_ticket(holder BIGINT) RETURNS BOOLEAN "
        "RETURN EXISTS (SELECT 1 FROM boxoffice_valid_holders v WHERE v.sno = holder)"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION all_tickets_cancelled(code STRING) RETURNS BOOLEAN "
        "RETURN NOT EXISTS (SELECT 1 FROM boxoffice_open_events o WHERE o.ecode = code)"
    )


def register_ticketing_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ten SQL names and report each one's row count, read through SQL."""
    names = register_views(read_tables(spark, data_dir))
    counts = [spark.sql(f"SELECT '{n}' AS name, COUNT(*) AS row_count FROM {n}") for n in names]
    return reduce(DataFrame.unionByName, counts)


def sql_ticketing_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call both SQL functions for every spectator and every event."""
    t = read_tables(spark, data_dir)
    register_views(t)
    register_functions(t)
    return spark.sql(
        """
        SELECT 'spectator' AS kind, CAST(sno AS STRING) AS key, has_valid_ticket(sno) AS value FROM spectator
        UNION ALL
        SELECT 'event' AS kind, ecode AS key, all_tickets_cancelled(ecode) AS value FROM event
        """
    )


REGISTER_TICKETING_VIEWS_SQL = f"""
SELECT 'event' AS name, COUNT(*) AS row_count FROM event_catalog
UNION ALL SELECT 'spectator', COUNT(*) FROM spectator_roll
UNION ALL SELECT 'ticket', COUNT(*) FROM ticket_book
UNION ALL SELECT 'cancel', COUNT(*) FROM cancel_log
UNION ALL SELECT 'total_spectator_per_date_per_location', COUNT(*) FROM ({reports.ATTENDANCE_BY_LOCATION_DATE_SQL})
UNION ALL SELECT 'total_tickets_issued_per_event', COUNT(*) FROM ({reports.TICKETS_PER_EVENT_SQL})
UNION ALL SELECT 'report_spectator_schedule', COUNT(*) FROM ({reports.SPECTATOR_SCHEDULE_SQL})
UNION ALL SELECT 'ticket_status_report', COUNT(*) FROM ({reports.TICKET_STATUS_SQL})
UNION ALL SELECT 'cancelled_tickets_report', COUNT(*) FROM ({reports.CANCELLED_TICKETS_REPORT_SQL})
UNION ALL SELECT 'valid_tickets_not_cancelled', COUNT(*) FROM ({reports.VALID_TICKETS_SQL})
"""

SQL_TICKETING_FUNCTIONS_SQL = f"""
SELECT 'spectator' AS kind, CAST(s.sno AS VARCHAR) AS key, v.has_valid AS value
FROM ({reports.SPECTATOR_HAS_VALID_TICKETS_SQL}) v JOIN spectator_roll s ON s.sno = v.sno
UNION ALL
SELECT 'event', ecode, all_cancelled FROM ({reports.ALL_TICKETS_CANCELLED_SQL})
"""
