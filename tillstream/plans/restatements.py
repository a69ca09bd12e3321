"""Restatements: where late messages changed the lagging-departments report after it was published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.time import epoch_hour
from tillstream.operators import departments as dep
from tillstream.operators import ingest as ing
from tillstream.plans.lagging import RETAINED_HOURS, lagging_from_ranks
from tillstream.session import shared_dir
from tillstream.sources import tables

SCOPE = ["report", "as_of_hour"]


def department_hour_versions(tx: DataFrame, known_from: Column) -> DataFrame:
    """Each department-hour's total as it stood from hour ``as_of_from`` to hour ``as_of_to`` (null: for good).

    A transaction counts from hour ``known_from`` on.  Spans end where three later hours of the department are known,
    as the report no longer holds the hour from then on.
    """
    sums = tx.groupBy("department", "epoch_hour", known_from.alias("as_of_from")).agg(F.sum("amount").alias("amount"))
    by_arrival = Window.partitionBy("department", "epoch_hour").orderBy("as_of_from")
    versions = sums.select("department", "epoch_hour", "as_of_from", F.sum("amount").over(by_arrival).alias("amount"),
                           (F.lead("as_of_from").over(by_arrival) - 1).alias("next_version"))
    hours = sums.groupBy("department", "epoch_hour").agg(F.min("as_of_from").alias("first_known"))
    later = Window.partitionBy("department").orderBy("epoch_hour").rowsBetween(1, RETAINED_HOURS)
    dropped = hours.select("department", "epoch_hour", F.when(
        F.count("*").over(later) == RETAINED_HOURS, F.max("first_known").over(later) - 1).alias("last_held"))
    same = F.col("v.department").eqNullSafe(F.col("d.department")) & (F.col("v.epoch_hour") == F.col("d.epoch_hour"))
    return (versions.alias("v").join(dropped.alias("d"), same)
            .select("v.department", "v.epoch_hour", "v.amount", "v.as_of_from", F.least("next_version", "last_held").alias("as_of_to")))


def lagging_report_restatements(tx: DataFrame) -> DataFrame:
    """Per hour and department, the report's ranks as published at the end of that hour and with all messages, where they differ.

    ``tx`` has department, amount, epoch_hour and arrival_hour, the hour in which the message was appended.  The published report of
    an hour knows the messages appended before the hour ended.  Both reports are replayed at once over spans of hours in which a
    department's totals stay the same, so the work grows with departments times hours, not with the line items.
    """
    shared_dir(tx.sparkSession)
    sums = (tx.groupBy("department", "epoch_hour", F.greatest("epoch_hour", "arrival_hour").alias("known_hour"))
            .agg(F.sum("amount").alias("amount")).checkpoint())
    spans = (department_hour_versions(sums, F.col("known_hour")).withColumn("report", F.lit("published"))
             .unionByName(department_hour_versions(sums, F.col("epoch_hour")).withColumn("report", F.lit("final"))))
    as_of = sums.select(F.col("epoch_hour").alias("as_of_hour")).distinct()
    last = sums.agg(F.max("epoch_hour")).first()[0]
    to = F.least(F.coalesce("as_of_to", F.lit(last)), F.lit(last))
    held = (spans.where(F.col("as_of_from") <= to).withColumn("as_of_hour", F.explode(F.sequence("as_of_from", to)))
            .join(as_of, "as_of_hour").select(*SCOPE, "department", "epoch_hour", "amount"))
    ranked = dep.rank_within_hour(dep.recent_hours(held, RETAINED_HOURS, SCOPE), SCOPE)
    of = lambda report: F.first(F.when(F.col("report") == report, F.col("ranks")), ignorenulls=True)
    both = lagging_from_ranks(ranked, SCOPE).groupBy("as_of_hour", "department").agg(
        of("published").alias("published_ranks"), of("final").alias("final_ranks"))
    return both.where(~F.col("published_ranks").eqNullSafe(F.col("final_ranks")))


def arrived_transactions(feed: DataFrame) -> DataFrame:
    """Valid messages of the topic with the hours of their sale and of their arrival."""
    checked = ing.check(ing.distinct_messages(feed, ["broker_time"]), ing.ARRIVAL, "value")
    return ing.typed(checked, ing.ARRIVAL).select("department", "amount", epoch_hour("order_time", toward_zero=True).alias("epoch_hour"),
                                                  epoch_hour("broker_time").alias("arrival_hour"))


def run_lagging_report_restatements(spark: SparkSession, warehouse: str) -> DataFrame:
    return lagging_report_restatements(arrived_transactions(tables.feed(spark, warehouse)))
