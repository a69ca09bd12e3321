"""Streaming ingestion: the topic and the file drops, landed exactly once.

Topic messages are validated in each micro-batch and land in the batch's own folder
(``outcome=valid`` is the transactions table, ``outcome=quarantined``
the dead-letter table).  A message is identified by (partition, offset);
an index of offset ranges (``tillstream.sources.landing``) names the folders that may already
hold a batch's messages, so a batch replayed after a failure, or a message
delivered twice, is never landed twice, and no other folder is opened.

File drops need no key check: the file source records every file it has
processed in the checkpoint and the Parquet sink commits each batch once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators import ingest as ing
from tillstream.operators.ingest import ARRIVAL, LINE_KEY, MESSAGE_KEY
from tillstream.plans.ingest import checked_drop_lines
from tillstream.sources.feed import ANY_AGE
from tillstream.sources.landing import land_messages, read_offsets
from tillstream.sources.tables import FEED_SCHEMA


def land_feed_batch(batch: DataFrame, landing_dir: str, batch_id: int) -> None:
    """Validate one micro-batch of topic messages and land both outcomes."""

    def write(messages: DataFrame, folder: str) -> None:
        checked = ing.check(messages, ARRIVAL, "value")
        (ing.landing_rows(checked, ARRIVAL).sortWithinPartitions(*MESSAGE_KEY)
            .write.mode("append").partitionBy("outcome").parquet(folder))

    land_messages(ing.distinct_messages(batch, ["broker_time"]), landing_dir, batch_id, write)


def land_raw_batch(batch: DataFrame, landing_dir: str, batch_id: int) -> None:
    """Land one micro-batch of topic messages just as received."""

    def write(messages: DataFrame, folder: str) -> None:
        messages.sortWithinPartitions(*MESSAGE_KEY).write.mode("append").parquet(folder)

    land_messages(batch.select(*FEED_SCHEMA.names).distinct(), landing_dir, batch_id, write)


def read_landed_transactions(spark: SparkSession, landing_dir: str, keys=MESSAGE_KEY) -> DataFrame:
    """Valid landed transactions (batch read)."""
    return ing.landed_transactions(spark.read.parquet(landing_dir), keys)


def read_landed_quarantine(spark: SparkSession, landing_dir: str, keys=MESSAGE_KEY) -> DataFrame:
    return ing.landed_quarantine(spark.read.parquet(landing_dir), keys)


def stream_landed_transactions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Valid transactions as they land, with their arrival, as a stream (each landed file is read once)."""
    landed = spark.readStream.schema(ing.FEED_LANDING_SCHEMA).option("maxFileAge", ANY_AGE).parquet(landing_dir)
    return ing.landed_transactions(landed, ARRIVAL)


def start_feed_ingest(feed_stream: DataFrame, landing_dir: str, checkpoint_dir: str,
                      trigger: dict | None = None, query_name: str | None = None, land=land_feed_batch) -> StreamingQuery:
    """Start landing the topic.  ``trigger`` defaults to one batch per minute; ``land_raw_batch`` as ``land`` keeps messages unparsed."""
    writer = (feed_stream.writeStream
                         .foreachBatch(lambda batch, batch_id: land(batch, landing_dir, batch_id))
                         .option("checkpointLocation", checkpoint_dir)
                         .trigger(**(trigger or {"processingTime": "1 minute"})))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def read_landed_messages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All messages landed unparsed."""
    return spark.read.schema(FEED_SCHEMA).parquet(landing_dir).select(*FEED_SCHEMA.names)


def replay_messages(spark: SparkSession, landing_dir: str, partition: int, first: int, last: int) -> DataFrame:
    """Messages landed unparsed, of one topic partition from offset ``first`` to ``last``; opens only the folders that hold them."""
    return read_offsets(spark, landing_dir, FEED_SCHEMA, partition, first, last)


def start_file_ingest(lines_stream: DataFrame, landing_dir: str, checkpoint_dir: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Start landing dropped files: valid lines to the transactions table, the rest to quarantine."""
    landing = ing.landing_rows(checked_drop_lines(lines_stream), LINE_KEY)
    return (landing.writeStream.format("parquet").partitionBy("outcome")
                   .option("path", landing_dir).option("checkpointLocation", checkpoint_dir)
                   .outputMode("append").trigger(**(trigger or {"processingTime": "1 minute"})).start())
