"""Item operators behind the shooting-stars report.

An item is (store_number, department, upc).  For each item with latest hour L
the report looks at the twelve hours L-11..L (zero where nothing sold), takes
each hour's amount as a share of the item's own trailing six-hour total, and
the hour-over-hour change of that share.  Per store, department and hour the
item with the greatest change wins.

Plan shape: one partial + final aggregate to item-hours; a window per item,
from its latest hour down, turns the last twelve hours into one row (one
shuffle and one sort that can spill, no totals per item held in memory);
shares and changes are array expressions inside that row; the winner per
(store, department, hour) is a ``row_number() == 1`` filter, planned as a
window group limit that keeps each group's leader per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.time import epoch_hour

ITEM = ["store_number", "department", "upc"]
HISTORY_HOURS = 12
SHARE_WINDOW = 6
NEVER = 2**62  # an hour after all others


def item_hourly_takings(tx: DataFrame, toward_zero: bool = False) -> DataFrame:
    """Exact sum of amount per (store_number, department, upc, epoch_hour)."""
    return (tx.select(*ITEM, epoch_hour("order_time", toward_zero).alias("epoch_hour"), "amount")
              .groupBy(*ITEM, "epoch_hour").agg(F.sum("amount").alias("amount")))


def flatten_item_state(state: DataFrame) -> DataFrame:
    """One row per stored hour entry of saved nested item histories.

    Copies of rows, repeated items and repeated hours are all kept; empty
    lists give no rows.
    """
    items = state.select("store_number", "department", F.inline("sales"))
    return items.select("store_number", "department", "upc", F.inline("hours")) \
                .select(*ITEM, F.col("epoch_hour").cast("bigint").alias("epoch_hour"), "amount")


def nested_item_history(item_hours: DataFrame) -> DataFrame:
    """Item-hour sums in the saved nested layout: (store_number, department, sales).

    ``takings`` is a list of (upc, hours) with hours sorted.  A (store,
    department) pair may span several rows in this layout, so each row holds
    one item; a row is then bounded by the item's hours with takings, however
    many items a hot store or department has.
    """
    per_item = item_hours.groupBy(*ITEM).agg(
        F.sort_array(F.collect_list(F.struct("epoch_hour", "amount"))).alias("hours"))
    return per_item.select("store_number", "department",
                           F.array(F.struct("upc", "hours")).alias("sales"))


def item_state_hourly_takings(state: DataFrame) -> DataFrame:
    """Exact sum per item and hour over every entry of the saved histories;
    entries without an hour or an amount are ignored."""
    return (flatten_item_state(state)
            .where(F.col("epoch_hour").isNotNull() & F.col("amount").isNotNull())
            .groupBy(*ITEM, "epoch_hour").agg(F.sum("amount").alias("amount")))


def last_hours(item_hours: DataFrame, hours: int = HISTORY_HOURS) -> DataFrame:
    """One row per item: its latest hour ``last_hour`` and ``amounts``, the
    amounts of hours last_hour-hours+1 .. last_hour in order, 0 where it had none.

    The hours of an item are sorted from the latest down, and its first row
    looks up the amounts of the hours before it.  A task holds its sorted rows,
    which can spill, and no totals per item.  Item-hours are unique, so each
    lookup sees at most one row.
    """
    newest_first = Window.partitionBy(*ITEM).orderBy(F.col("epoch_hour").desc())
    zero = F.lit(0).cast(item_hours.schema["amount"].dataType)
    back = [F.max("amount").over(newest_first.rangeBetween(k, k)).alias(f"_a{k}") for k in range(hours)]
    latest = (item_hours.where(F.col("epoch_hour").isNotNull())
              .select(*ITEM, F.col("epoch_hour").alias("last_hour"), F.row_number().over(newest_first).alias("_n"), *back)
              .where(F.col("_n") == 1))
    amounts = F.array(*[F.coalesce(F.col(f"_a{k}"), zero) for k in reversed(range(hours))])
    return latest.select(*ITEM, "last_hour", amounts.alias("amounts"))


def filled_hours(per_item: DataFrame, hours: int = HISTORY_HOURS) -> DataFrame:
    """Twelve rows per item: (item..., epoch_hour, amount) for its last twelve hours."""
    return per_item.select(*ITEM, (F.col("last_hour") - (hours - 1)).alias("_first"),
                           F.posexplode_outer("amounts").alias("_j", "amount")) \
                   .select(*ITEM, (F.col("_first") + F.col("_j")).alias("epoch_hour"), "amount")


def _trailing_sum(j: Column, window: int) -> Column:
    amounts = F.col("amounts")
    total = amounts[j]
    for k in range(1, window):
        total = total + amounts[j - k]
    return total


def with_shares(per_item: DataFrame, hours: int = HISTORY_HOURS, window: int = SHARE_WINDOW) -> DataFrame:
    """Add ``shares``: for hours with a full trailing window (the last
    ``hours - window + 1``), amount / trailing sum as a double; 0 for a zero
    amount; null when the amount is not 0 but the trailing sum is."""
    def share(j: Column) -> Column:
        a = F.col("amounts")[j]
        total = _trailing_sum(j, window)
        return (F.when(a == 0, F.lit(0.0))
                 .when(total == 0, F.lit(None).cast("double"))
                 .otherwise(a.cast("double") / total.cast("double")))
    return per_item.withColumn("shares", F.transform(F.sequence(F.lit(window - 1), F.lit(hours - 1)), share))


def with_changes(per_item: DataFrame) -> DataFrame:
    """Add ``changes``: each share minus the one before it, null if either is null."""
    s = F.col("shares")
    return per_item.withColumn(
        "changes", F.transform(F.sequence(F.lit(1), F.size(s) - 1), lambda i: s[i] - s[i - 1]))


def shares_rows(per_item: DataFrame) -> DataFrame:
    """One row per item and share hour: (item..., epoch_hour, share)."""
    return _explode_tail(per_item, "shares", "share")


def change_rows(per_item: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per item and change hour: (item..., epoch_hour, share_change)."""
    return _explode_tail(per_item, "changes", "share_change", carry)


def _explode_tail(per_item: DataFrame, array_col: str, name: str, carry: Sequence[str] = ()) -> DataFrame:
    """Explode an array whose last element belongs to ``last_hour``.

    The arrays here are never empty, so the outer explode gives the same rows;
    it is used because an inner explode makes the optimizer add a
    ``size(array) > 0`` filter below the projections, which would inline and
    repeat the whole amounts-to-shares-to-changes computation.
    """
    arr = F.col(array_col)
    return (per_item.select(*ITEM, *carry, (F.col("last_hour") - F.size(arr) + 1).alias("_first"),
                            F.posexplode_outer(arr).alias("_j", name))
                    .select(*ITEM, *carry, (F.col("_first") + F.col("_j")).alias("epoch_hour"), name))


def fastest_rising(changes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per (scope..., store_number, department, epoch_hour), the item with the
    greatest non-null change; equal changes go to the smaller upc (null last).
    Zero and negative winners count.

    A ``row_number() == 1`` filter is planned as a window group limit, which
    keeps only the leading row per group inside each task before the shuffle.
    """
    groups = [*scope, "store_number", "department", "epoch_hour"]
    w = Window.partitionBy(*groups).orderBy(F.col("share_change").desc(), F.col("upc").asc_nulls_last())
    return (changes.where(F.col("share_change").isNotNull())
                   .withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
                   .select(*groups, "upc", "share_change"))


def competing_changes(item_hours: DataFrame) -> DataFrame:
    """(item..., epoch_hour, share_change, enters, leaves): every hour an item ever competes in, with its change and the
    report hours ``enters`` up to, but not including, ``leaves`` in which it does; ``NEVER`` if it still does.

    Later takings do not alter an hour's share.  They only end the item's part in it, once its latest hour is more than
    ``HISTORY_HOURS - SHARE_WINDOW - 1`` hours on.  So each own hour gives a row for itself and for the empty hours
    before it that it brings into the report.
    """
    competes = HISTORY_HOURS - SHARE_WINDOW
    by_item = Window.partitionBy(*ITEM).orderBy("own")
    amount, total = F.col("amount"), F.sum("amount").over(by_item.rangeBetween(-(SHARE_WINDOW - 1), 0))
    own = (item_hours.where(F.col("epoch_hour").isNotNull())
           .select(*ITEM, F.col("epoch_hour").alias("own"), F.coalesce("amount", F.lit(0)).alias("amount"))
           .withColumn("share", F.when(amount == 0, F.lit(0.0)).when(total == 0, F.lit(None).cast("double"))
                       .otherwise(amount.cast("double") / total.cast("double")))
           .select(*ITEM, "own", "share", F.lag("own").over(by_item).alias("before"), F.lag("share").over(by_item).alias("share_before"),
                   *[F.lead("own", k).over(by_item).alias(f"after{k}") for k in range(1, competes + 1)]))
    first = F.greatest(F.col("own") - (competes - 1), F.col("before") + 1)
    hour, follows = F.col("epoch_hour"), F.col("epoch_hour") == F.col("before") + 1
    last_share = F.when(follows, F.col("share_before")).otherwise(F.lit(0.0))
    later = [F.when(F.col(f"after{k}") >= hour + competes, F.col(f"after{k}")) for k in range(1, competes + 1)]
    return (own.withColumn("epoch_hour", F.explode(F.sequence(first, "own")))
            .select(*ITEM, "epoch_hour", (F.when(hour == F.col("own"), F.col("share")).otherwise(F.lit(0.0)) - last_share).alias("share_change"),
                    F.col("own").alias("enters"), F.coalesce(*later, F.lit(NEVER)).alias("leaves")))


def shooting_stars_from_item_hours(item_hours: DataFrame) -> DataFrame:
    per_item = with_changes(with_shares(last_hours(item_hours)))
    return fastest_rising(change_rows(per_item))
