"""Tables kept up to date from the landed transactions, one small update per trigger.

Each stream carries its state in a keyed table: a trigger sums up its own rows, merges them with the present rows of the keys
it touches, and writes those keys alone.  The table and the stream's progress lie side by side in one folder, so a restart goes on
where both stand, and a batch that is replayed after a failure counts once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators import departments as dep
from tillstream.operators import items
from tillstream.operators import registers as reg
from tillstream.operators.ingest import ARRIVAL, MESSAGE_KEY
from tillstream.operators.items import HISTORY_HOURS, ITEM
from tillstream.operators.registers import REGISTER
from tillstream.sources.keyed_table import KeyedTable
from tillstream.sources.tables import TRANSACTION_FIELDS, TRANSACTION_SCHEMA

DEFAULT_TRIGGER = {"processingTime": "1 minute"}
RETAINED_HOURS = 3

ITEM_HISTORY = "store_number string, department string, upc string, hours array<struct<epoch_hour: bigint, amount: decimal(28,4)>>"
DEPARTMENT_HOURS = "department string, hours array<struct<epoch_hour: bigint, amount: decimal(28,4)>>"
SCAN_SLOTS = "store_number string, register string, slot bigint, first_scan timestamp, last_scan timestamp, scans bigint"
LATEST_TRANSACTIONS = ("partition int, offset bigint, broker_time timestamp, unnamed string, "
                       + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRANSACTION_SCHEMA))


def keep_table(changes: DataFrame, folder: str, keys: Sequence[str], schema: str, merge: Callable[[DataFrame, DataFrame], DataFrame],
               trigger: dict | None = None, query_name: str | None = None,
               publish: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start merging a stream into the keyed table of ``folder``; ``publish`` gets the whole table after every trigger."""
    table = KeyedTable(changes.sparkSession, f"{folder}/table", keys, schema)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.update(batch_id, batch, merge)
        if publish:
            publish(table.rows(), batch_id)

    writer = (changes.writeStream.foreachBatch(apply).option("checkpointLocation", f"{folder}/progress")
                     .trigger(**(trigger or DEFAULT_TRIGGER)))
    return (writer.queryName(query_name) if query_name else writer).start()


def kept_rows(spark: SparkSession, folder: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The table of a folder as its last trigger left it."""
    return KeyedTable(spark, f"{folder}/table", keys, schema).rows()


# Latest version of every transaction ------------------------------------------

LATEST_KEY = ["id", "unnamed"]


def latest_versions(present: DataFrame, arrived: DataFrame) -> DataFrame:
    """Of the rows of each id, the one whose message was appended last, then that of the greatest partition and offset."""
    last_first = Window.partitionBy(*LATEST_KEY).orderBy(*[F.col(c).desc() for c in ("broker_time", "partition", "offset")])
    return (present.unionByName(arrived).withColumn("_n", F.row_number().over(last_first)).where(F.col("_n") == 1).drop("_n"))


def start_latest_transactions(tx_stream: DataFrame, folder: str, trigger: dict | None = None,
                              query_name: str | None = None) -> StreamingQuery:
    """Keep the latest version of every transaction; an older one that arrives late changes nothing.

    A transaction without an id has no versions, so its message's position stands in for the id.
    """
    unnamed = F.when(F.col("id").isNull(), F.concat_ws("/", *MESSAGE_KEY))
    rows = tx_stream.select(*ARRIVAL, unnamed.alias("unnamed"), *TRANSACTION_FIELDS)
    return keep_table(rows, folder, LATEST_KEY, LATEST_TRANSACTIONS, latest_versions, trigger, query_name)


def read_latest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return kept_rows(spark, folder, LATEST_KEY, LATEST_TRANSACTIONS).select(*MESSAGE_KEY, *TRANSACTION_FIELDS)


# Hourly sums in nested rows ----------------------------------------------------

def nested_hours(keys: Sequence[str], hour_sums: DataFrame) -> DataFrame:
    """One row per key with its (epoch_hour, amount) pairs in ascending hour."""
    hours = F.sort_array(F.collect_list(F.struct("epoch_hour", F.col("amount").cast("decimal(28,4)").alias("amount"))))
    return hour_sums.groupBy(*keys).agg(hours.alias("hours"))


def flat_hours(keys: Sequence[str], nested: DataFrame) -> DataFrame:
    return nested.select(*keys, F.inline("hours"))


def adding_hours(keys: Sequence[str], trim: Callable[[DataFrame], DataFrame] = lambda sums: sums) -> Callable:
    """A merge that adds the sums of arrived line items to those present, hour by hour, and may ``trim`` what is kept."""

    def merge(present: DataFrame, arrived: DataFrame) -> DataFrame:
        sums = flat_hours(keys, present).unionByName(arrived).groupBy(*keys, "epoch_hour").agg(F.sum("amount").alias("amount"))
        return nested_hours(keys, trim(sums))

    return merge


def hourly_amounts(tx_stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    return tx_stream.select(*keys, items.epoch_hour("order_time", toward_zero=True).alias("epoch_hour"), "amount")


def start_item_history(tx_stream: DataFrame, folder: str, trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    """Keep each item's takings of every hour, in one nested row per item."""
    return keep_table(hourly_amounts(tx_stream, ITEM), folder, ITEM, ITEM_HISTORY, adding_hours(ITEM), trigger, query_name)


def start_recent_item_hours(tx_stream: DataFrame, folder: str, trigger: dict | None = None, query_name: str | None = None,
                            publish: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Keep each item's takings of the twelve hours that end at its latest one; ``publish`` gets them as one row per hour."""

    def trim(sums: DataFrame) -> DataFrame:
        latest = F.max("epoch_hour").over(Window.partitionBy(*ITEM))
        return sums.withColumn("_latest", latest).where(F.col("epoch_hour") > F.col("_latest") - HISTORY_HOURS).drop("_latest")

    flat = publish and (lambda rows, batch_id: publish(flat_hours(ITEM, rows), batch_id))
    return keep_table(hourly_amounts(tx_stream, ITEM), folder, ITEM, ITEM_HISTORY, adding_hours(ITEM, trim), trigger, query_name, flat)


def read_item_history(spark: SparkSession, folder: str) -> DataFrame:
    return kept_rows(spark, folder, ITEM, ITEM_HISTORY)


def start_department_hours(tx_stream: DataFrame, folder: str, trigger: dict | None = None, query_name: str | None = None,
                           publish: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Keep each department's three latest hours with takings; ``publish`` gets them as one row per hour.

    An hour that three later ones have pushed out never comes back, so what is kept is exact in any order of arrival.
    """
    trim = lambda sums: dep.recent_hours(sums, RETAINED_HOURS)
    flat = publish and (lambda rows, batch_id: publish(flat_hours(["department"], rows), batch_id))
    return keep_table(hourly_amounts(tx_stream, ["department"]), folder, ["department"], DEPARTMENT_HOURS,
                      adding_hours(["department"], trim), trigger, query_name, flat)


def read_department_hours(spark: SparkSession, folder: str) -> DataFrame:
    return flat_hours(["department"], kept_rows(spark, folder, ["department"], DEPARTMENT_HOURS))


# Scans of registers -------------------------------------------------------------

SLOT_KEY = [*REGISTER, "slot"]


def merged_slots(present: DataFrame, arrived: DataFrame) -> DataFrame:
    """Ten-minute slots with the scans that have arrived added."""
    return present.unionByName(reg.scan_slots(arrived)).groupBy(*SLOT_KEY).agg(
        F.min("first_scan").alias("first_scan"), F.max("last_scan").alias("last_scan"), F.sum("scans").alias("scans"))


def start_scan_slots(tx_stream: DataFrame, folder: str, trigger: dict | None = None, query_name: str | None = None,
                     publish: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Keep the ten-minute slots in which each register scanned."""
    scans = tx_stream.select(*REGISTER, reg.scan_slot().alias("slot"), "order_time")
    return keep_table(scans, folder, SLOT_KEY, SCAN_SLOTS, merged_slots, trigger, query_name, publish)
