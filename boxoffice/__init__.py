"""Event-ticketing analytics and table maintenance on Spark.

Reports, bulk validation, ordered set-based changes with an audit log, and
batch or streaming processing of command logs over four tables: events,
spectators, tickets and cancellations.
"""

from boxoffice.schema import Tables, empty_tables, read_tables

__all__ = ["Tables", "empty_tables", "read_tables"]
