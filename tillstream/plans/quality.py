"""Data-quality reports over the landed line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.time import epoch_hour
from tillstream.sources import tables
from tillstream.sources.tables import TRANSACTION_FIELDS


def distinct_items_per_department_hour(tx: DataFrame) -> DataFrame:
    """Number of distinct non-null upc strings per (department, epoch_hour).

    A single distinct count is planned as two aggregates: (department, hour,
    upc) triples are de-duplicated map-side, shuffled once, then counted.  That
    is exact, needs no per-group sketch buffer (a HyperLogLog sketch costs
    kilobytes per group per task and undercounts small groups when two items
    share a register), and a hot department-hour is reduced before it moves.
    """
    return (tx.select("department", epoch_hour("order_time").alias("epoch_hour"), "upc")
              .groupBy("department", "epoch_hour")
              .agg(F.count_distinct("upc").cast("double").alias("distinct_items")))


def repeated_transaction_ids(tx: DataFrame) -> DataFrame:
    """Ids on two or more rows: copies, distinct versions and distinct amounts.

    Rows are first reduced to one per distinct version of an id (all ten
    columns, nulls equal) with a row count, so an id copied very often is
    combined map-side before its rows move.  A version moves as two 64-bit
    hashes of its columns, which spares the shuffle the long descriptions.
    """
    # Hashing passes over nulls, so a text of flags tells which columns have one.
    nulls = F.concat(*[F.when(F.col(name).isNull(), "1").otherwise("0") for name in TRANSACTION_FIELDS])
    version = [F.xxhash64(F.lit(seed), nulls, *TRANSACTION_FIELDS).alias(f"_version{seed}") for seed in (0, 1)]
    versions = (tx.where(F.col("id").isNotNull())
                  .groupBy("id", "amount", *version).agg(F.count(F.lit(1)).alias("_rows")))
    return (versions.groupBy("id")
                    .agg(F.sum("_rows").cast("bigint").alias("copies"),
                         F.count(F.lit(1)).alias("versions"),
                         F.sort_array(F.collect_set("amount")).alias("amounts"))
                    .where(F.col("copies") >= 2))


def run_distinct_items_per_department_hour(spark: SparkSession, warehouse: str) -> DataFrame:
    return distinct_items_per_department_hour(tables.transactions(spark, warehouse))


def run_repeated_transaction_ids(spark: SparkSession, warehouse: str) -> DataFrame:
    return repeated_transaction_ids(tables.transactions(spark, warehouse))
