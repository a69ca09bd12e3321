"""Landed topic messages with an index from ranges of offsets to the folders that hold them.

Every batch of messages lands in a folder of its own.  The index has one row per folder and topic partition, with the first and
last offset in it.  So a batch is held only against the folders whose ranges it meets, and any range of offsets can be read
again, for example when parsing rules change, without opening the rest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.sources.keyed_table import KeyedTable
from tillstream.sources.sinks import path_exists

RANGE_SCHEMA = "folder string, partition int, first_offset bigint, last_offset bigint"
MESSAGE_KEY = ["partition", "offset"]


def offset_index(spark: SparkSession, landing_dir: str) -> KeyedTable:
    """The index lies beside the landing folder, whose files are all messages."""
    return KeyedTable(spark, f"{landing_dir.rstrip('/')}-index", ["folder", "partition"], RANGE_SCHEMA)


def offset_ranges(messages: DataFrame) -> DataFrame:
    return messages.groupBy("partition").agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))


def folders_holding(index: KeyedTable, ranges: DataFrame) -> list[str]:
    """Folders that may hold offsets of ``ranges`` (partition, first_offset, last_offset)."""
    kept, asked = index.rows().alias("kept"), ranges.alias("asked")
    meets = (F.col("kept.partition").eqNullSafe(F.col("asked.partition"))
             & (F.col("kept.first_offset") <= F.col("asked.last_offset")) & (F.col("kept.last_offset") >= F.col("asked.first_offset")))
    return [row["folder"] for row in kept.join(asked, meets, "left_semi").select("folder").distinct().orderBy("folder").collect()]


def _read(spark: SparkSession, landing_dir: str, folders: list[str], schema) -> DataFrame:
    files = spark.read.schema(schema).option("basePath", landing_dir)
    return files.parquet(*[f"{landing_dir}/{folder}" for folder in folders]).drop("batch", "outcome")


def land_messages(messages: DataFrame, landing_dir: str, batch_id: int, write: Callable[[DataFrame, str], None]) -> None:
    """Land the ``messages`` that aren't landed yet: ``write`` gets them and the batch's folder.

    The batch's own folder is always looked at, too, as an attempt that failed may have left messages in it.
    """
    spark, folder = messages.sparkSession, f"batch={batch_id}"
    index = offset_index(spark, landing_dir)
    messages = messages.persist()
    try:
        ranges = offset_ranges(messages)
        folders = folders_holding(index, ranges)
        if folder not in folders and path_exists(spark, f"{landing_dir}/{folder}"):
            folders.append(folder)
        if folders:
            landed = _read(spark, landing_dir, folders, "partition int, offset bigint")
        write(messages.join(landed, MESSAGE_KEY, "left_anti") if folders else messages, f"{landing_dir}/{folder}")
        wider = lambda present, arrived: present.unionByName(arrived).groupBy("folder", "partition").agg(
            F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"))
        index.update(index.version()["batch"] + 1, ranges.select(F.lit(folder).alias("folder"), "*"), wider)
    finally:
        messages.unpersist()


def read_offsets(spark: SparkSession, landing_dir: str, schema, partition: int, first: int, last: int) -> DataFrame:
    """Landed messages of one topic partition from offset ``first`` to ``last``."""
    asked = spark.createDataFrame([(partition, first, last)], "partition int, first_offset bigint, last_offset bigint")
    folders = folders_holding(offset_index(spark, landing_dir), asked)
    if not folders:
        return spark.createDataFrame([], schema)
    return _read(spark, landing_dir, folders, schema).where((F.col("partition") == partition) & F.col("offset").between(first, last))
