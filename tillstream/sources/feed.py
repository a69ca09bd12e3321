"""The message topic as a stream.

``read_kafka`` subscribes to the topic itself; ``read_landed_feed`` treats a
folder of landed topic files (Parquet with the ``pos_feed`` columns) as the
topic, one or more files per trigger.  Both give (partition, offset,
broker_time, msg_key, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.sources.tables import FEED_SCHEMA

# File streams skip files much older than the newest one unless told otherwise; late files count here.
ANY_AGE = "36500d"


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topic``; keeps the message position, time, key and text value.

    Progress lives in the query checkpoint, so a restart resumes after the
    last committed offsets rather than at the latest ones.
    """
    reader = (spark.readStream.format("kafka")
                   .option("kafka.bootstrap.servers", bootstrap_servers)
                   .option("subscribe", topic)
                   .option("startingOffsets", starting_offsets)
                   .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return kafka_messages(reader.load())


def kafka_messages(records: DataFrame) -> DataFrame:
    """Kafka records (key and value as bytes) as topic messages with text key and value."""
    return records.select(
        F.col("partition").cast("int").alias("partition"), F.col("offset").cast("long").alias("offset"),
        F.col("timestamp").alias("broker_time"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"))


def read_topic_table(spark: SparkSession, warehouse: str) -> DataFrame:
    """The landed topic table of a warehouse as a stream, be it one file or a folder of part files."""
    return read_landed_feed(spark, f"{warehouse.rstrip('/')}/pos_feed.parquet*")


def read_landed_feed(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """Landed topic files in ``folder`` (matching ``file_glob``, in subfolders too
    when ``recursive``) as a stream of messages."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", file_glob).option("maxFileAge", ANY_AGE)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
