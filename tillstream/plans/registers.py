"""Register tracker: when each register went idle for more than ten minutes.

All reports derive from one small table, the ten-minute slots in which a
register scanned (see ``tillstream.operators.registers``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators import registers as reg
from tillstream.operators.registers import REGISTER
from tillstream.session import shared_dir
from tillstream.sources import sinks, tables

PERCENTILE_ACCURACY = 10_000


def register_idle_gaps(tx: DataFrame) -> DataFrame:
    return reg.idle_gaps(reg.scan_slots(tx))


def register_status(tx: DataFrame) -> DataFrame:
    """One row per register: state lists (idle_from, false), (idle_to, true) per gap."""
    return reg.status_lists(reg.scan_slots(tx))


def register_sessions(tx: DataFrame) -> DataFrame:
    """Runs of scans no more than ten minutes apart, per register."""
    return reg.sessions(reg.scan_slots(tx))


def register_status_json(report: DataFrame) -> DataFrame:
    """The published line format: {"store", "register", "state": [{"time": ms, "active"}]}."""
    state = F.transform("state", lambda x: F.struct(F.unix_millis(x["time"]).alias("time"),
                                                    x["active"].alias("active")))
    return report.select(F.to_json(F.struct(F.col("store_number").alias("store"), F.col("register"),
                                            state.alias("state")),
                                   {"ignoreNullFields": "false"}).alias("value"))


def read_register_status_json(values: DataFrame) -> DataFrame:
    """Parse published lines back into (store_number, register, state)."""
    parsed = F.from_json("value", "store string, register string, state array<struct<time:bigint,active:boolean>>")
    return values.select(parsed.alias("_r")).select(
        F.col("_r.store").alias("store_number"), F.col("_r.register").alias("register"),
        F.transform("_r.state", lambda x: F.struct(F.timestamp_millis(x["time"]).alias("time"),
                                                   x["active"].alias("active"))).alias("state"))


def register_idle_summary(tx: DataFrame) -> DataFrame:
    """Per register: number, total and longest idle gap, first and last scan."""
    return reg.with_idle_time(reg.scan_slots(tx)).groupBy(*REGISTER).agg(
        F.count("idle_ms").alias("gaps"),
        F.coalesce(F.sum("idle_ms"), F.lit(0)).cast("bigint").alias("idle_ms"),
        F.max("idle_ms").alias("longest_idle_ms"),
        F.min("first_scan").alias("first_scan"),
        F.max("last_scan").alias("last_scan"))


def store_idle_gap_percentiles(tx: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per store: gap count and approximate 50th, 90th and 99th percentile gap length.

    ``percentile_approx`` keeps a bounded summary per store and merges partial
    summaries, so a store with most of the gaps is not collected in one place.
    """
    gaps = register_idle_gaps(tx)
    pct = F.percentile_approx("idle_ms", [0.5, 0.9, 0.99], accuracy)
    return (gaps.groupBy("store_number").agg(F.count(F.lit(1)).alias("gaps"), pct.alias("_p"))
                .select("store_number", "gaps", F.col("_p")[0].cast("bigint").alias("p50_ms"),
                        F.col("_p")[1].cast("bigint").alias("p90_ms"),
                        F.col("_p")[2].cast("bigint").alias("p99_ms")))


# Jobs over a warehouse folder -------------------------------------------------

def run_register_status(spark: SparkSession, warehouse: str) -> DataFrame:
    return register_status(tables.transactions(spark, warehouse))


def run_register_activity(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every scan time of each register, in order, repeats included."""
    return reg.scan_lists(tables.transactions(spark, warehouse))


def run_register_activity_by_day(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every scan time of each register per UTC day, in order, repeats included."""
    return reg.scan_lists(tables.transactions(spark, warehouse), by_day=True)


def run_register_idle_gaps(spark: SparkSession, warehouse: str) -> DataFrame:
    return register_idle_gaps(tables.transactions(spark, warehouse))


def run_register_transitions(spark: SparkSession, warehouse: str) -> DataFrame:
    return reg.transitions(register_idle_gaps(tables.transactions(spark, warehouse)))


def run_register_sessions(spark: SparkSession, warehouse: str) -> DataFrame:
    return register_sessions(tables.transactions(spark, warehouse))


def run_register_idle_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    return register_idle_summary(tables.transactions(spark, warehouse))


def run_store_idle_gap_percentiles(spark: SparkSession, warehouse: str) -> DataFrame:
    return store_idle_gap_percentiles(tables.transactions(spark, warehouse))


def run_store_peak_registers(spark: SparkSession, warehouse: str) -> DataFrame:
    """For staffing: the most registers each store had active at once in every hour, and when that was first reached."""
    return reg.peak_active(register_sessions(tables.transactions(spark, warehouse)))


def run_register_status_json(spark: SparkSession, warehouse: str, report_dir: str | None = None) -> DataFrame:
    """Write the report as a JSON-lines snapshot and return the lines written."""
    report_dir = report_dir or f"{shared_dir(spark)}/reports/register_status"
    values = register_status_json(run_register_status(spark, warehouse))
    path = sinks.write_json_snapshot(values, report_dir, sinks.new_snapshot_id())
    return spark.read.text(path)
