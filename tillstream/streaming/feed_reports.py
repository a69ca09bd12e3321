"""One topic feed parsed once and fanned out to the quarantine and three live reports.

The ingestion stream validates each message once and lands valid
transactions and quarantined messages.  The three report streams read the
landed transactions as they appear, so parsing is never repeated, and each
keeps its own checkpointed state and writes a full snapshot per trigger.
All four queries run until stopped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.session import new_run_dir
from tillstream.sources import sinks
from tillstream.sources.feed import read_topic_table
from tillstream.streaming import ingest as sing
from tillstream.streaming import reports


@dataclass
class FeedLayout:
    """Where the fan-out writes: landing folder, report folders and checkpoints."""
    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


REPORTS = ["lagging_departments", "shooting_stars", "register_status", "register_sessions"]


def start_ingest(feed_stream: DataFrame, layout: FeedLayout, trigger: dict | None = None) -> StreamingQuery:
    return sing.start_feed_ingest(feed_stream, layout.landing, layout.checkpoint("ingest"), trigger, "feed_ingest")


def start_reports(spark: SparkSession, layout: FeedLayout, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the three live reports over the landed transactions."""
    def tx():
        return sing.stream_landed_transactions(spark, layout.landing)
    return [
        reports.start_lagging_departments(tx(), layout.report("lagging_departments"),
                                          layout.checkpoint("lagging_departments"), trigger, "lagging_departments"),
        reports.start_shooting_stars(tx(), layout.report("shooting_stars"), layout.checkpoint("shooting_stars"),
                                     trigger, "shooting_stars"),
        reports.start_register_reports(tx(), layout.report("register_status"), layout.report("register_sessions"),
                                       layout.checkpoint("registers"), trigger, "register_status"),
    ]


def start_feed_reports(spark: SparkSession, feed_stream: DataFrame, root: str,
                       trigger: dict | None = None) -> list[StreamingQuery]:
    """Start ingestion and the three reports; they run until stopped."""
    layout = FeedLayout(root)
    sinks.make_folder(spark, layout.landing)  # the reports read it before the first batch has landed
    return [start_ingest(feed_stream, layout, trigger), *start_reports(spark, layout, trigger)]


def latest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """(report, value) rows of the newest snapshot of every report."""
    layout = FeedLayout(root)
    frames = [sinks.read_latest_snapshot(spark, layout.report(name)).select(F.lit(name).alias("report"), "value")
              for name in REPORTS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def run_feed_reports(spark: SparkSession, warehouse: str) -> DataFrame:
    """Catch up on the landed topic table: ingest everything available, then
    bring every report up to date, and return the reports' latest snapshots."""
    root = new_run_dir(spark, "feed_reports")
    layout = FeedLayout(root)
    once = {"availableNow": True}
    start_ingest(read_topic_table(spark, warehouse), layout, once).awaitTermination()
    for q in start_reports(spark, layout, once):
        q.awaitTermination()
    return latest_snapshots(spark, root)
