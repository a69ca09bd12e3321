"""Lagging departments: departments whose hourly takings rank got strictly worse.

Per department only its three latest hours with takings are kept; each hour is
then ranked among the departments that still keep it (trimming comes before
ranking), and a department is reported when its three ranks strictly
increase in hour order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.time import hour_label
from tillstream.operators import departments as dep
from tillstream.session import shared_dir
from tillstream.sources import sinks, tables

RETAINED_HOURS = 3


def lagging_departments(tx: DataFrame, scope: Sequence[str] = (), hours: int = RETAINED_HOURS,
                        toward_zero: bool = False) -> DataFrame:
    """(scope..., department, ranks) for departments whose rank worsened each retained hour."""
    takings = dep.hourly_takings(tx, scope, toward_zero)
    ranked = dep.rank_within_hour(dep.recent_hours(takings, hours, scope), scope)
    return lagging_from_ranks(ranked, scope, hours)


def lagging_from_ranks(ranked: DataFrame, scope: Sequence[str] = (), hours: int = RETAINED_HOURS) -> DataFrame:
    history = dep.rank_history(ranked, scope)
    return history.where(dep.strictly_worsening("ranks", hours)).select(*scope, "department", "ranks")


def lagging_departments_json(report: DataFrame) -> DataFrame:
    """The published line format: {"department", "ranks": [{"hour": "<h> hours", "rank"}]}."""
    ranks = F.transform("ranks", lambda x: F.struct(hour_label(x["epoch_hour"]).alias("hour"),
                                                    x["rank"].alias("rank")))
    return report.select(F.to_json(F.struct(F.col("department"), ranks.alias("ranks")),
                                   {"ignoreNullFields": "false"}).alias("value"))


def read_lagging_departments_json(values: DataFrame) -> DataFrame:
    """Parse published lines back into (department, ranks)."""
    parsed = F.from_json("value", "department string, ranks array<struct<hour:string,rank:int>>")

    def hour(x):
        return F.regexp_extract(x["hour"], r"^(-?[0-9]+) hours$", 1).cast("bigint")

    return values.select(parsed.alias("_r")).select(
        F.col("_r.department").alias("department"),
        F.transform("_r.ranks", lambda x: F.struct(hour(x).alias("epoch_hour"), x["rank"].alias("rank"))).alias("ranks"))


def lagging_departments_history(tx: DataFrame, hours: int = RETAINED_HOURS) -> DataFrame:
    """The report as it stood at the end of every hour with takings.

    For a department with hours h1 < ... < hm, its retained set is the same for
    every as-of hour in [hk, hk+1): the up to ``hours`` latest hours ending at
    hk.  Each such version is expanded over the as-of hours of its interval
    with an equi-join against the distinct hours, so the work is bounded by
    departments x hours, never by the raw rows.
    """
    # The department-hour table is small; checkpointing it to the shared folder
    # lets the three uses below read it instead of scanning the line items again.
    shared_dir(tx.sparkSession)
    takings = dep.hourly_takings(tx).checkpoint(eager=True)
    by_dept = Window.partitionBy("department").orderBy("epoch_hour")
    max_hour = takings.select(F.max("epoch_hour")).scalar()
    versions = (takings
                .withColumn("kept", F.collect_list(F.struct("epoch_hour", "amount"))
                            .over(by_dept.rowsBetween(-(hours - 1), 0)))
                .withColumn("valid_to", F.coalesce(F.lead("epoch_hour").over(by_dept) - 1, max_hour))
                .select("department", "kept",
                        F.explode(F.sequence("epoch_hour", "valid_to")).alias("as_of_hour")))
    as_of = takings.select(F.col("epoch_hour").alias("as_of_hour")).distinct()
    kept = (versions.join(as_of, "as_of_hour")
                    .select("as_of_hour", "department", F.inline("kept")))
    ranked = dep.rank_within_hour(kept, scope=["as_of_hour"])
    return lagging_from_ranks(ranked, scope=["as_of_hour"], hours=hours)


# Jobs over a warehouse folder -------------------------------------------------

def run_lagging_departments(spark: SparkSession, warehouse: str) -> DataFrame:
    return lagging_departments(tables.transactions(spark, warehouse))


def run_store_lagging_departments(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per store: departments whose in-store rank worsened over their three latest hours."""
    return lagging_departments(tables.transactions(spark, warehouse), scope=["store_number"])


def run_department_hourly_takings(spark: SparkSession, warehouse: str) -> DataFrame:
    """Chain-wide takings per department and hour, every store summed."""
    return dep.hourly_takings(tables.transactions(spark, warehouse))


def run_department_recent_hours(spark: SparkSession, warehouse: str) -> DataFrame:
    """Each department's three latest hours with takings and their chain-wide totals."""
    return dep.recent_hours(dep.hourly_takings(tables.transactions(spark, warehouse)), RETAINED_HOURS)


def run_department_hourly_ranks(spark: SparkSession, warehouse: str) -> DataFrame:
    """Ranks within each hour among the departments that still keep that hour."""
    recent = dep.recent_hours(dep.hourly_takings(tables.transactions(spark, warehouse)), RETAINED_HOURS)
    return dep.rank_within_hour(recent).select("epoch_hour", "department", "amount", "rank")


def run_department_rank_history(spark: SparkSession, warehouse: str) -> DataFrame:
    recent = dep.recent_hours(dep.hourly_takings(tables.transactions(spark, warehouse)), RETAINED_HOURS)
    return dep.rank_history(dep.rank_within_hour(recent))


def run_department_hour_leaderboard(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every department with takings in an hour, ranked chain-wide, with no trimming."""
    takings = dep.hourly_takings(tables.transactions(spark, warehouse))
    return dep.rank_within_hour(takings).select("epoch_hour", "department", "amount", "rank")


def run_worsening_ranks(spark: SparkSession, warehouse: str) -> DataFrame:
    """Saved rank lists whose ranks strictly worsen hour after hour."""
    saved = tables.rank_lists(spark, warehouse).select(
        "snapshot_id", "department", dep.order_rank_list("ranks").alias("ranks"))
    return saved.where(dep.strictly_worsening("ranks", 3))


def run_lagging_departments_history(spark: SparkSession, warehouse: str) -> DataFrame:
    return lagging_departments_history(tables.transactions(spark, warehouse))


def run_lagging_departments_json(spark: SparkSession, warehouse: str, report_dir: str | None = None) -> DataFrame:
    """Write the report as a JSON-lines snapshot and return the lines written."""
    report_dir = report_dir or f"{shared_dir(spark)}/reports/lagging_departments"
    values = lagging_departments_json(run_lagging_departments(spark, warehouse))
    path = sinks.write_json_snapshot(values, report_dir, sinks.new_snapshot_id())
    return spark.read.text(path)
