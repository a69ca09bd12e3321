"""tillstream: point-of-sale analytics on Spark.

Reads line items from a message topic, landed tables or JSON-lines file drops,
quarantines bad records and keeps three reports: departments whose hourly
takings rank keeps falling, the fastest-rising item per store and department,
and the periods when each register stood idle.  Every report is a DataFrame
plan that runs on batch tables and, through the same operators, on
Structured Streaming.
"""

from tillstream.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
