"""Ingestion jobs: the message topic and the stores' file drops.

Batch jobs validate every message or line, write valid rows to a typed
transactions table and rejected ones, with their original text and reason
code, to a quarantine table.  Both tables are written in one pass as the two
``outcome`` partitions of one landing folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators import ingest as ing
from tillstream.operators.ingest import LINE_KEY, MESSAGE_KEY
from tillstream.session import new_run_dir, shared_dir
from tillstream.sources import tables


def checked_feed(feed: DataFrame) -> DataFrame:
    return ing.check(ing.distinct_messages(feed), MESSAGE_KEY, "value")


def checked_drop_lines(lines: DataFrame) -> DataFrame:
    return ing.check(lines, LINE_KEY, "line")


def write_landing(checked: DataFrame, keys: list[str], landing_dir: str) -> str:
    """Write valid and quarantined rows in one pass, partitioned by outcome."""
    ing.landing_rows(checked, keys).write.partitionBy("outcome").parquet(landing_dir)
    return landing_dir


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    return spark.read.parquet(landing_dir)


def land_feed(feed: DataFrame, landing_dir: str) -> str:
    """Validate distinct topic messages and land them; returns the landing folder."""
    return write_landing(checked_feed(feed), MESSAGE_KEY, landing_dir)


def land_drop_lines(lines: DataFrame, landing_dir: str) -> str:
    """Validate dropped lines and land them; returns the landing folder."""
    return write_landing(checked_drop_lines(lines), LINE_KEY, landing_dir)


def drop_file_reconciliation(lines: DataFrame) -> DataFrame:
    """Per file: lines, valid and bad lines, and the span of valid order times."""
    c = checked_drop_lines(lines)
    valid = F.col("error").isNull()
    valid_time = F.when(valid, F.timestamp_millis("order_ms"))
    return c.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(valid, 1)).alias("valid_lines"),
        F.count(F.when(~valid, 1)).alias("bad_lines"),
        F.min(valid_time).alias("first_order_time"),
        F.max(valid_time).alias("last_order_time"))


def ingest_reconciliation(feed: DataFrame) -> DataFrame:
    """Per topic partition: stored rows, distinct messages, valid and rejected, offset span."""
    per_message = feed.groupBy(*MESSAGE_KEY, "value").agg(F.count(F.lit(1)).alias("copies"))
    c = ing.check(per_message, [*MESSAGE_KEY, "copies"], "value")
    valid = F.col("error").isNull()
    return c.groupBy("partition").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(valid, 1)).alias("valid"),
        F.count(F.when(~valid, 1)).alias("bad"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"))


def bad_record_summary(feed: DataFrame, lines: DataFrame) -> DataFrame:
    """Rejected records by source ('feed' or 'drops') and reason code."""
    feed_bad = ing.quarantined(checked_feed(feed), MESSAGE_KEY).select(F.lit("feed").alias("source"), "error")
    drop_bad = ing.quarantined(checked_drop_lines(lines), LINE_KEY).select(F.lit("drops").alias("source"), "error")
    return feed_bad.unionByName(drop_bad).groupBy("source", "error").agg(F.count(F.lit(1)).alias("records"))


def late_feed_messages(feed: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Valid messages that arrive after a later hour was already seen in their partition.

    The (partition, offset, hour) table is read twice (per message and per
    offset bucket); it is checkpointed to the shared folder so the messages
    are parsed once.
    """
    shared_dir(feed.sparkSession)
    hours = ing.valid_hours(checked_feed(feed), MESSAGE_KEY, toward_zero=True).checkpoint(eager=True)
    return ing.late_messages(hours, bucket_size)


# Jobs over a warehouse folder -------------------------------------------------

def run_ingest_feed(spark: SparkSession, warehouse: str, landing_dir: str | None = None) -> DataFrame:
    """Land the topic: returns the typed transactions written."""
    landing_dir = landing_dir or new_run_dir(spark, "feed_landing")
    land_feed(tables.feed(spark, warehouse), landing_dir)
    return ing.landed_transactions(read_landing(spark, landing_dir), MESSAGE_KEY)


def run_bad_records(spark: SparkSession, warehouse: str, landing_dir: str | None = None) -> DataFrame:
    """Land the topic: returns the quarantine rows written."""
    landing_dir = landing_dir or new_run_dir(spark, "feed_landing")
    land_feed(tables.feed(spark, warehouse), landing_dir)
    return ing.landed_quarantine(read_landing(spark, landing_dir), MESSAGE_KEY)


def run_valid_transactions(spark: SparkSession, warehouse: str) -> DataFrame:
    """The valid side of the split: typed transactions of distinct valid messages, nothing written."""
    return ing.typed(checked_feed(tables.feed(spark, warehouse)), MESSAGE_KEY)


def run_raw_transactions(spark: SparkSession, warehouse: str) -> DataFrame:
    return ing.raw_fields(checked_feed(tables.feed(spark, warehouse)), MESSAGE_KEY)


def run_typed_transactions(spark: SparkSession, warehouse: str) -> DataFrame:
    return ing.typed_attempt(checked_feed(tables.feed(spark, warehouse)), MESSAGE_KEY)


def run_ingest_drop_files(spark: SparkSession, warehouse: str, landing_dir: str | None = None) -> DataFrame:
    """Land the dropped lines: returns the typed transactions written."""
    landing_dir = landing_dir or new_run_dir(spark, "drop_landing")
    land_drop_lines(tables.drop_lines(spark, warehouse), landing_dir)
    return ing.landed_transactions(read_landing(spark, landing_dir), LINE_KEY)


def run_drop_file_reconciliation(spark: SparkSession, warehouse: str) -> DataFrame:
    return drop_file_reconciliation(tables.drop_lines(spark, warehouse))


def run_ingest_reconciliation(spark: SparkSession, warehouse: str) -> DataFrame:
    return ingest_reconciliation(tables.feed(spark, warehouse))


def run_bad_record_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    return bad_record_summary(tables.feed(spark, warehouse), tables.drop_lines(spark, warehouse))


def run_late_feed_messages(spark: SparkSession, warehouse: str) -> DataFrame:
    return late_feed_messages(tables.feed(spark, warehouse))

