"""Market baskets: which items are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.session import shared_dir
from tillstream.sources import tables

LEAST_PER_THOUSAND = 1  # orders of a thousand that must hold a pair
BLOCK = 64  # items of an order whose pairs one row makes


def items_bought_together(tx: DataFrame, per_thousand: int = LEAST_PER_THOUSAND) -> DataFrame:
    """Pairs of items that at least ``per_thousand`` of a thousand orders hold together.

    ``lift`` tells how many times more often than by chance.  An order holds each item once; rows without an order or
    item make no pairs, but an order without any item counts as one.

    A frequent pair is made of frequent items, so all others are dropped first.  At most 1000 times the mean number of items in
    an order can be frequent, which bounds the list of an order, too.  Items are numbered in the order of their
    codes, so a pair travels as one number.  A large order is dealt out in blocks of items before its pairs are made.
    """
    shared_dir(tx.sparkSession)
    orders = tx.agg(F.count_distinct("order_id")).first()[0]
    held = tx.where(F.col("order_id").isNotNull() & F.col("upc").isNotNull()).select("order_id", "upc").distinct()
    frequent = held.groupBy("upc").agg(F.count("*").alias("orders")).where(F.col("orders") * 1000 >= orders * per_thousand)
    numbered = frequent.withColumn("item", F.row_number().over(Window.orderBy("upc")).cast("long")).checkpoint()
    lists = (held.join(numbered, "upc").groupBy("order_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
             .where(F.size("items") > 1))
    blocks = F.explode(F.sequence(F.lit(0), F.floor((F.size("items") - 1) / BLOCK).cast("int")))
    dealt = lists.withColumn("block", blocks).repartition("order_id", "block")
    firsts = dealt.select("items", "block", F.posexplode(F.slice("items", F.col("block") * BLOCK + 1, BLOCK)).alias("place", "one"))
    later = F.slice("items", F.col("block") * BLOCK + F.col("place") + 2, F.size("items"))
    pairs = firsts.select("one", F.explode(later).alias("other")).select((F.shiftleft("one", 32) + F.col("other")).alias("pair"))
    together = (pairs.groupBy("pair").agg(F.count("*").alias("orders_together"))
                .where(F.col("orders_together") * 1000 >= orders * per_thousand)
                .select(F.shiftright("pair", 32).alias("one"), F.col("pair").bitwiseAND((1 << 32) - 1).alias("other"), "orders_together"))
    one = numbered.select(F.col("item").alias("one"), "upc", F.col("orders").alias("upc_orders"))
    other = numbered.select(F.col("item").alias("other"), F.col("upc").alias("other_upc"), F.col("orders").alias("other_upc_orders"))
    lift = F.lit(float(orders)) * F.col("orders_together") / (F.col("upc_orders").cast("double") * F.col("other_upc_orders"))
    return (together.join(one, "one").join(other, "other")
            .select("upc", "other_upc", "orders_together", "upc_orders", "other_upc_orders", lift.alias("lift")))


def run_items_bought_together(spark: SparkSession, warehouse: str) -> DataFrame:
    return items_bought_together(tables.transactions(spark, warehouse))
