"""Shooting stars: per store, department and hour, the fastest-rising item.

An item's share in an hour is its amount over its own trailing six-hour
total; the item whose share rose most since the hour before wins.  Each item
only competes in its own last six hours, which may precede its first sale.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.time import epoch_hour, hour_label
from tillstream.operators import items
from tillstream.session import shared_dir
from tillstream.sources import sinks, tables

REPORT_COLUMNS = ["store_number", "department", "epoch_hour", "upc", "share_change"]
TASK_ROWS = 500_000  # line items whose item-hours one task sorts


def shooting_stars(tx: DataFrame, toward_zero: bool = False) -> DataFrame:
    """(store_number, department, epoch_hour, upc, share_change) from line items."""
    return items.shooting_stars_from_item_hours(items.item_hourly_takings(tx, toward_zero)).select(*REPORT_COLUMNS)


def shooting_stars_json(report: DataFrame) -> DataFrame:
    """The published line format: {"store", "department", "upc", "hour": "<h> hours", "pctIncrease"}."""
    return report.select(F.to_json(F.struct(
        F.col("store_number").alias("store"), F.col("department"), F.col("upc"),
        hour_label("epoch_hour").alias("hour"), F.col("share_change").alias("pctIncrease")),
        {"ignoreNullFields": "false"}).alias("value"))


def read_shooting_stars_json(values: DataFrame) -> DataFrame:
    """Parse published lines back into report rows."""
    parsed = F.from_json("value", "store string, department string, upc string, hour string, pctIncrease double")
    return values.select(parsed.alias("_r")).select(
        F.col("_r.store").alias("store_number"), F.col("_r.department").alias("department"),
        F.regexp_extract("_r.hour", r"^(-?[0-9]+) hours$", 1).cast("bigint").alias("epoch_hour"),
        F.col("_r.upc").alias("upc"), F.col("_r.pctIncrease").alias("share_change"))


def _winners(tx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Winners with the report hours ``from_hour`` to ``to_hour`` they held their place, once per run of hours; and the
    report hours, each with the one after it.

    An item competes for an hour h from one report hour, h..h+5, up to another.  Sorted from the best change down, it
    holds the report hours that no item before it competes in.  From h+5 on all have entered, so those before it cover
    every hour until the last of them leaves; the five hours h..h+4 are looked at one by one.  Items enter and leave
    only at report hours, so a run of clock hours is a run of report hours.
    """
    group = ["store_number", "department", "epoch_hour"]
    settled = items.HISTORY_HOURS - items.SHARE_WINDOW - 1
    hour, leaves = F.col("epoch_hour"), F.col("leaves")
    better = (Window.partitionBy(*group).orderBy(F.col("share_change").desc(), F.col("upc").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))

    def competes(k: int) -> Column:
        return (F.col("enters") <= hour + k) & (leaves > hour + k)

    holds = [F.col(f"holds{k}") for k in range(settled)]
    late = leaves > F.col("free")
    winners = (items.competing_changes(items.item_hourly_takings(tx)).where(F.col("share_change").isNotNull())
               .select(*group, "upc", "share_change", "leaves",
                       F.greatest(hour + settled, F.max("leaves").over(better)).alias("free"),
                       *[(competes(k) & ~F.coalesce(F.max(competes(k)).over(better), F.lit(False))).alias(f"holds{k}")
                         for k in range(settled)])
               .where(reduce(or_, holds, late)))
    goes_on = late & (F.col("free") == hour + settled)
    runs = [F.when(late & ~(goes_on & holds[-1]), F.struct(F.col("free").alias("from_hour"), leaves.alias("until")))]
    end = F.when(goes_on, leaves).otherwise(hour + settled)
    for k in reversed(range(settled)):
        starts = holds[k] & ~holds[k - 1] if k else holds[k]
        runs.append(F.when(starts, F.struct((hour + k).alias("from_hour"), end.alias("until"))))
        end = F.when(holds[k], end).otherwise(hour + k)
    held = winners.select(*group, "upc", "share_change", F.explode(F.array(*runs)).alias("run")).where("run is not null")

    listed = tx.select(epoch_hour("order_time").alias("hour")).agg(F.sort_array(F.collect_set("hour")).alias("all"))
    report_hours = (listed.select("all", F.posexplode("all").alias("i", "to_hour"))
                    .select("to_hour", F.coalesce(F.try_element_at("all", F.col("i") + 2), F.lit(items.NEVER)).alias("until")))
    return (held.select(*group, "upc", "share_change", "run.*").join(report_hours, "until")
            .select(*group, "from_hour", "to_hour", "upc", "share_change"), report_hours)


def shooting_stars_history(tx: DataFrame) -> DataFrame:
    """The report as it stood at the end of every hour with takings."""
    winners, report_hours = _winners(tx)
    return (winners.withColumn("as_of_hour", F.explode(F.sequence("from_hour", "to_hour")))
            .join(report_hours.select(F.col("to_hour").alias("as_of_hour")), "as_of_hour")
            .select("as_of_hour", *REPORT_COLUMNS))


def shooting_stars_spans(tx: DataFrame) -> DataFrame:
    """The same history with each winner once per run of as-of hours, ``from_hour`` to ``to_hour``, that it held."""
    return _winners(tx)[0]


# Jobs over a warehouse folder -------------------------------------------------

def _item_hours(tx: DataFrame) -> DataFrame:
    """Takings per item and hour of a landed table, dealt out by item.

    A large table goes to a task per ``TASK_ROWS`` line items, so a task's memory does not grow with it; for a small
    one Spark chooses.  To count the rows, Spark reads no column.
    """
    item_hours, tasks = items.item_hourly_takings(tx), tx.count() // TASK_ROWS
    if tasks <= tx.sparkSession.sparkContext.defaultParallelism:
        return item_hours
    return item_hours.repartition(tasks, *items.ITEM)


def run_shooting_stars(spark: SparkSession, warehouse: str) -> DataFrame:
    item_hours = _item_hours(tables.transactions(spark, warehouse))
    return items.shooting_stars_from_item_hours(item_hours).select(*REPORT_COLUMNS)


def run_item_hourly_takings(spark: SparkSession, warehouse: str) -> DataFrame:
    """Exact takings per store, department, item and hour."""
    return items.item_hourly_takings(tables.transactions(spark, warehouse))


def _per_item(spark: SparkSession, warehouse: str) -> DataFrame:
    return items.last_hours(_item_hours(tables.transactions(spark, warehouse)))


def run_item_hourly_filled(spark: SparkSession, warehouse: str) -> DataFrame:
    """Twelve hourly amounts per item ending at its own latest hour, zero where nothing sold."""
    return items.filled_hours(_per_item(spark, warehouse))


def run_item_trailing_share(spark: SparkSession, warehouse: str) -> DataFrame:
    """Each item's hourly amount as a share of its trailing six-hour total, last seven hours."""
    return items.shares_rows(items.with_shares(_per_item(spark, warehouse)))


def run_item_share_change(spark: SparkSession, warehouse: str) -> DataFrame:
    """Hour-over-hour change of each item's trailing share over its last six hours."""
    return items.change_rows(items.with_changes(items.with_shares(_per_item(spark, warehouse))))


def run_item_history_flatten(spark: SparkSession, warehouse: str) -> DataFrame:
    return items.flatten_item_state(tables.item_state(spark, warehouse))


def run_item_takings_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """Hourly item takings of the line items, in the saved nested history layout."""
    return items.nested_item_history(items.item_hourly_takings(tables.transactions(spark, warehouse)))


def run_item_state_gap_fill(spark: SparkSession, warehouse: str) -> DataFrame:
    """Twelve hourly amounts per item from the saved histories."""
    sums = items.item_state_hourly_takings(tables.item_state(spark, warehouse))
    filled = items.filled_hours(items.last_hours(sums))
    return filled.withColumn("amount", F.col("amount").cast("decimal(38,4)"))


def run_shooting_stars_from_state(spark: SparkSession, warehouse: str) -> DataFrame:
    """The report computed from the saved item histories instead of line items."""
    sums = items.item_state_hourly_takings(tables.item_state(spark, warehouse))
    return items.shooting_stars_from_item_hours(sums).select(*REPORT_COLUMNS)


def run_shooting_stars_history(spark: SparkSession, warehouse: str) -> DataFrame:
    return shooting_stars_history(tables.transactions(spark, warehouse))


def run_shooting_stars_spans(spark: SparkSession, warehouse: str) -> DataFrame:
    return shooting_stars_spans(tables.transactions(spark, warehouse))


def run_shooting_stars_json(spark: SparkSession, warehouse: str, report_dir: str | None = None) -> DataFrame:
    """Write the report as a JSON-lines snapshot and return the lines written."""
    report_dir = report_dir or f"{shared_dir(spark)}/reports/shooting_stars"
    values = shooting_stars_json(run_shooting_stars(spark, warehouse))
    path = sinks.write_json_snapshot(values, report_dir, sinks.new_snapshot_id())
    return spark.read.text(path)
