"""Streaming jobs over a warehouse folder, run to completion.

The landed topic table in the warehouse folder stands in for the topic: it
is read as a file stream and processed with an ``availableNow`` trigger, then
the job returns what its sinks hold.  Landing folders, snapshots and
checkpoints go to a new folder below the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.plans.lagging import read_lagging_departments_json
from tillstream.plans.registers import read_register_status_json
from tillstream.plans.shooting_stars import read_shooting_stars_json
from tillstream.session import new_run_dir
from tillstream.sources import sinks
from tillstream.sources.drops import stream_drop_folder
from tillstream.sources.feed import read_topic_table
from tillstream.streaming import ingest as sing
from tillstream.streaming import live_tables
from tillstream.streaming import reports

RUN_ONCE = {"availableNow": True}


def land_feed_stream(spark: SparkSession, warehouse: str, run_dir: str) -> str:
    """Run the topic ingestion to completion; returns the landing folder."""
    landing = f"{run_dir}/landing"
    q = sing.start_feed_ingest(read_topic_table(spark, warehouse), landing, f"{run_dir}/checkpoints/ingest", RUN_ONCE)
    q.awaitTermination()
    return landing


def run_stream_ingest_feed(spark: SparkSession, warehouse: str) -> DataFrame:
    """Valid messages landed by the streaming ingestion."""
    landing = land_feed_stream(spark, warehouse, new_run_dir(spark, "stream_ingest_feed"))
    return sing.read_landed_transactions(spark, landing)


def run_stream_land_feed(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every message of the topic, landed once and unparsed."""
    run_dir = new_run_dir(spark, "stream_land_feed")
    sing.start_feed_ingest(read_topic_table(spark, warehouse), f"{run_dir}/landing", f"{run_dir}/checkpoints/land", RUN_ONCE,
                           land=sing.land_raw_batch).awaitTermination()
    return sing.read_landed_messages(spark, f"{run_dir}/landing")


def run_stream_bad_records(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rejected messages landed in quarantine by the streaming ingestion."""
    landing = land_feed_stream(spark, warehouse, new_run_dir(spark, "stream_bad_records"))
    return sing.read_landed_quarantine(spark, landing)


def _report_from_feed(spark: SparkSession, warehouse: str, job: str, start) -> str:
    run_dir = new_run_dir(spark, job)
    landing = land_feed_stream(spark, warehouse, run_dir)
    report_dir = f"{run_dir}/report"
    q = start(sing.stream_landed_transactions(spark, landing), report_dir, f"{run_dir}/checkpoints/report")
    q.awaitTermination()
    return report_dir


def run_stream_lagging_departments(spark: SparkSession, warehouse: str) -> DataFrame:
    """The latest lagging-departments snapshot of the live report."""
    report_dir = _report_from_feed(spark, warehouse, "stream_lagging_departments",
                                   lambda tx, out, ckpt: reports.start_lagging_departments(tx, out, ckpt, RUN_ONCE))
    return read_lagging_departments_json(sinks.read_latest_snapshot(spark, report_dir))


def run_stream_shooting_stars(spark: SparkSession, warehouse: str) -> DataFrame:
    """The latest shooting-stars snapshot of the live report."""
    report_dir = _report_from_feed(spark, warehouse, "stream_shooting_stars",
                                   lambda tx, out, ckpt: reports.start_shooting_stars(tx, out, ckpt, RUN_ONCE))
    return read_shooting_stars_json(sinks.read_latest_snapshot(spark, report_dir))


def run_stream_register_status(spark: SparkSession, warehouse: str) -> DataFrame:
    """The latest register-status snapshot of the live report."""
    report_dir = _report_from_feed(
        spark, warehouse, "stream_register_status",
        lambda tx, out, ckpt: reports.start_register_reports(tx, out, None, ckpt, RUN_ONCE))
    return read_register_status_json(sinks.read_latest_snapshot(spark, report_dir))


def run_stream_register_sessions(spark: SparkSession, warehouse: str) -> DataFrame:
    """The latest register-sessions snapshot of the live report."""
    holder = {}

    def start(tx, out, ckpt):
        holder["sessions"] = f"{out}-sessions"
        return reports.start_register_reports(tx, out, holder["sessions"], ckpt, RUN_ONCE)

    _report_from_feed(spark, warehouse, "stream_register_sessions", start)
    return reports.read_sessions_json(sinks.read_latest_snapshot(spark, holder["sessions"]))


def _table_from_feed(spark: SparkSession, warehouse: str, job: str, start, read) -> DataFrame:
    run_dir = new_run_dir(spark, job)
    landing = land_feed_stream(spark, warehouse, run_dir)
    start(sing.stream_landed_transactions(spark, landing), f"{run_dir}/state", RUN_ONCE).awaitTermination()
    return read(spark, f"{run_dir}/state")


def run_stream_latest_transactions(spark: SparkSession, warehouse: str) -> DataFrame:
    """The latest version of every transaction on the topic; resends and corrections count once."""
    return _table_from_feed(spark, warehouse, "stream_latest_transactions",
                            live_tables.start_latest_transactions, live_tables.read_latest_transactions)


def run_stream_item_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """Each item's takings of every hour, kept live from the topic, one nested row per item."""
    return _table_from_feed(spark, warehouse, "stream_item_history",
                            live_tables.start_item_history, live_tables.read_item_history)


def run_stream_department_recent_hours(spark: SparkSession, warehouse: str) -> DataFrame:
    """Each department's three latest hours with takings, kept live in a table of that size."""
    return _table_from_feed(spark, warehouse, "stream_department_recent_hours",
                            live_tables.start_department_hours, live_tables.read_department_hours)


def run_stream_file_ingest(spark: SparkSession, drop_folder: str, run_dir: str | None = None) -> DataFrame:
    """Ingest every file of ``drop_folder`` once; returns the valid lines landed."""
    run_dir = run_dir or new_run_dir(spark, "stream_file_ingest")
    landing = f"{run_dir}/landing"
    q = sing.start_file_ingest(stream_drop_folder(spark, drop_folder), landing, f"{run_dir}/checkpoints/files",
                               RUN_ONCE)
    q.awaitTermination()
    return sing.read_landed_transactions(spark, landing, keys=["path", "line_no"])
