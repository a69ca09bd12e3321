"""Department operators behind the lagging-departments report.

The report asks which departments' hourly takings rank got strictly worse over
their latest hours with takings.  Every step after the first aggregate works on
one row per (department, hour), so the only large shuffle is the partial +
final sum over the raw line items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.time import epoch_hour

RANK_ENTRY = "struct<epoch_hour:bigint,rank:int>"


def hourly_takings(tx: DataFrame, scope: Sequence[str] = (), toward_zero: bool = False) -> DataFrame:
    """Sum of amount per (scope..., department, epoch_hour).

    With an empty scope all stores are summed together, so departments are
    compared chain-wide.  Map-side partial aggregation keeps hot stores or
    departments from concentrating raw rows in one task.
    """
    keys = [*scope, "department", "epoch_hour"]
    return (tx.select(*scope, "department", epoch_hour("order_time", toward_zero).alias("epoch_hour"), "amount")
              .groupBy(*keys).agg(F.sum("amount").alias("amount")))


def recent_hours(takings: DataFrame, hours: int = 3, scope: Sequence[str] = ()) -> DataFrame:
    """Keep each department's ``hours`` greatest epoch hours (all, if fewer).

    The hours need not be adjacent or recent; only their order matters, so the
    result depends on the set of rows alone.  Spark plans the ``row_number``
    filter as a window group limit, pruning rows before the sort.
    """
    w = Window.partitionBy(*scope, "department").orderBy(F.col("epoch_hour").desc())
    return (takings.withColumn("_n", F.row_number().over(w))
                 .where(F.col("_n") <= hours).drop("_n"))


def rank_within_hour(takings: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Number the departments of each (scope..., hour) from 0 by descending amount.

    Equal amounts go to the smaller department string (null last), so ranks in
    an hour are 0..n-1 without gaps or repeats.
    """
    w = (Window.partitionBy(*scope, "epoch_hour")
               .orderBy(F.col("amount").desc(), F.col("department").asc_nulls_last()))
    return takings.withColumn("rank", (F.row_number().over(w) - 1).cast("int"))


def rank_history(ranked: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One row per department with its (epoch_hour, rank) pairs in ascending hour.

    The list is bounded by the number of retained hours per department.
    """
    return (ranked.groupBy(*scope, "department")
                  .agg(F.sort_array(F.collect_list(F.struct(
                      F.col("epoch_hour").cast("bigint").alias("epoch_hour"),
                      F.col("rank").cast("int").alias("rank")))).alias("ranks")))


def strictly_worsening(ranks_col: str = "ranks", min_entries: int = 3) -> Column:
    """True when the list has ``min_entries`` or more complete entries whose
    ranks strictly increase in list order; every adjacent pair is checked."""
    r = ranks_col
    return F.expr(
        f"size({r}) >= {min_entries}"
        f" AND forall({r}, x -> x.epoch_hour IS NOT NULL AND x.rank IS NOT NULL)"
        f" AND forall(sequence(1, size({r}) - 1), i -> {r}[i].rank > {r}[i - 1].rank)"
    )


def order_rank_list(ranks_col: str = "ranks") -> Column:
    """Sort a saved rank list by epoch_hour, then rank; repeats are kept."""
    return F.array_sort(F.col(ranks_col))
