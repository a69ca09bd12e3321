"""Live reports: small tables kept up to date, a full snapshot every trigger.

Each report keeps a table of what it needs (a department's three latest hours, an item's last twelve, a register's
ten-minute slots of scans; see ``tillstream.streaming.live_tables``).  A trigger rewrites only the rows that its transactions
touch.  A row of any age counts in its own hour and may revise earlier results.  The batch operators then turn the table into the
whole report, written as a new JSON-lines snapshot, empty ones included.
Snapshots are numbered from the time a report starts, so those of a restarted
report, also with a new state folder, follow the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators import departments as dep
from tillstream.operators import items
from tillstream.operators import registers as reg
from tillstream.operators.registers import REGISTER
from tillstream.plans.lagging import lagging_departments_json, lagging_from_ranks
from tillstream.plans.registers import register_status_json
from tillstream.plans.shooting_stars import REPORT_COLUMNS, shooting_stars_json
from tillstream.sources import sinks
from tillstream.streaming import live_tables


def lagging_snapshot(recent_hours: DataFrame) -> DataFrame:
    return lagging_from_ranks(dep.rank_within_hour(recent_hours))


def start_lagging_departments(tx_stream: DataFrame, report_dir: str, state_dir: str,
                              trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    """Each trigger writes the lagging-departments snapshot; three hours per department are kept."""
    started = sinks.new_snapshot_id()

    def publish(recent_hours: DataFrame, batch_id: int) -> None:
        sinks.write_json_snapshot(lagging_departments_json(lagging_snapshot(recent_hours)), report_dir, started + batch_id)

    return live_tables.start_department_hours(tx_stream, state_dir, trigger, query_name, publish)


def stars_snapshot(item_totals: DataFrame) -> DataFrame:
    return items.shooting_stars_from_item_hours(item_totals).select(*REPORT_COLUMNS)


def start_shooting_stars(tx_stream: DataFrame, report_dir: str, state_dir: str,
                         trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    """Each trigger writes the shooting-stars snapshot; twelve hours per item are kept."""
    started = sinks.new_snapshot_id()

    def publish(item_hours: DataFrame, batch_id: int) -> None:
        sinks.write_json_snapshot(shooting_stars_json(stars_snapshot(item_hours)), report_dir, started + batch_id)

    return live_tables.start_recent_item_hours(tx_stream, state_dir, trigger, query_name, publish)


def sessions_json(sessions: DataFrame) -> DataFrame:
    return sessions.select(F.to_json(F.struct(*REGISTER, F.unix_millis("session_start").alias("session_start"),
                                              F.unix_millis("session_end").alias("session_end"), "scans"),
                                     {"ignoreNullFields": "false"}).alias("value"))


def read_sessions_json(values: DataFrame) -> DataFrame:
    """Parse session snapshot lines back into session rows."""
    parsed = F.from_json("value", "store_number string, register string, session_start bigint, "
                                  "session_end bigint, scans bigint")
    return values.select(parsed.alias("_r")).select(
        "_r.store_number", "_r.register", F.timestamp_millis("_r.session_start").alias("session_start"),
        F.timestamp_millis("_r.session_end").alias("session_end"), "_r.scans")


def start_register_reports(tx_stream: DataFrame, status_dir: str, sessions_dir: str | None, state_dir: str,
                           trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    """Each trigger writes the register-status snapshot (and, when ``sessions_dir`` is given, the sessions snapshot)."""
    started = sinks.new_snapshot_id()

    def publish(slots: DataFrame, batch_id: int) -> None:
        sinks.write_json_snapshot(register_status_json(reg.status_lists(slots)), status_dir, started + batch_id)
        if sessions_dir:
            sinks.write_json_snapshot(sessions_json(reg.sessions(slots)), sessions_dir, started + batch_id)

    return live_tables.start_scan_slots(tx_stream, state_dir, trigger, query_name, publish)
