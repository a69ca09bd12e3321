"""Landed tables: one Parquet table per name inside a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The ten fields of a point-of-sale line item, in message order.
TRANSACTION_FIELDS = ["id", "order_id", "order_time", "store_number", "department",
                      "register", "amount", "upc", "name", "description"]

AMOUNT_TYPE = T.DecimalType(18, 4)

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("order_time", T.TimestampType()),
    T.StructField("store_number", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("register", T.StringType()),
    T.StructField("amount", AMOUNT_TYPE),
    T.StructField("upc", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

DROP_LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read table ``name`` from ``warehouse``."""
    return spark.read.parquet(table_path(warehouse, name))


def transactions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Typed line items already landed (``pos_history``)."""
    return read_table(spark, warehouse, "pos_history")


def feed(spark: SparkSession, warehouse: str) -> DataFrame:
    """The message topic as landed (``pos_feed``): partition, offset, broker_time, msg_key, value."""
    return read_table(spark, warehouse, "pos_feed")


def drop_lines(spark: SparkSession, warehouse: str) -> DataFrame:
    """Lines of the JSON-lines files stores drop (``drop_lines``): path, line_no, line."""
    return read_table(spark, warehouse, "drop_lines")


def item_state(spark: SparkSession, warehouse: str) -> DataFrame:
    """Saved nested hourly item takings per store and department."""
    return read_table(spark, warehouse, "item_state")


def rank_lists(spark: SparkSession, warehouse: str) -> DataFrame:
    """Saved department rank histories from earlier report runs."""
    return read_table(spark, warehouse, "rank_lists")
