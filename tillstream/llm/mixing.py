"""Mix sources to target weights with hash thresholds.

A source's share of the mix is a budget of words.  Documents are drawn by a hash of their id: words are summed by
source and hash bucket, whole buckets are taken while they fit the budget, and only the bucket at the border is
summed again by finer buckets.  The mix is then a filter on the hash, without any sort of the documents.  What the
first threshold leaves unspent, less than one document, is offered to shorter documents by two further thresholds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.storage import stored, without
from tillstream.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS, LEVELS, THRESHOLDS = 12, 2, 3


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``sources`` (source, source_size) with ``target``: words that the source gives to the mix.

    Sources in code point order, null last, weigh ``weights``, repeating.  The targets share the size of all
    sources by weight, none above ``most`` times its source's size; what such a source can't use goes to the
    others by weight.  One row per source: the windows span sources, not documents.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    level = F.col("source_size") * most / F.col("weight")
    fullest_first = Window.orderBy("level", F.asc_nulls_last("source"))
    before = fullest_first.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Sources fill up in order of size per weight.  A source is full if the level that all later ones would
    # reach together lies at or above its own; of the others, the first in that order has the level that holds.
    left = F.sum("source_size").over(every) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    ranked = (sources.withColumn("weight", weight).withColumn("level", level)
              .withColumn("shared", left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0)))))
    common = F.max(F.when(F.col("shared") < F.col("level"), F.col("shared"))).over(every)
    return (ranked.withColumn("common", common)
            .select("source", "source_size",
                    F.when(F.col("shared") >= F.col("level"), F.col("source_size") * F.lit(float(most)))
                    .otherwise(F.col("common") * F.col("weight")).alias("target")))


def word_count(text_col: str = "text") -> Column:
    """Words of a text, that is runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(f"`{text_col}`"), F.lit(WORD)), F.lit(0)).cast("long")


def _draw(id_col: str, turn: int) -> Column:
    """The document's place between 0 and 2 ** (BUCKET_BITS * LEVELS), another one for each threshold."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(turn), F.col(f"`{id_col}`")), 64 - BUCKET_BITS * LEVELS)


def _threshold(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """(mix_source, cut, unspent): documents of ``sizes`` with a draw below ``cut`` fit the source's budget."""
    state = budgets.withColumn("cut", F.lit(0).cast("long"))
    for level in range(1, LEVELS + 1):
        step = BUCKET_BITS * (LEVELS - level)
        sums = (sizes.join(state, F.col("source").eqNullSafe(F.col("mix_source")))
                .where(F.shiftright("draw", step + BUCKET_BITS) == F.col("cut"))
                .groupBy("source", "budget", F.shiftright("draw", step).alias("bucket")).agg(F.sum("size").alias("size")))
        fits = F.col("running") <= F.col("budget")
        found = (sums.withColumn("running", F.sum("size").over(Window.partitionBy("source").orderBy("bucket")))
                 .groupBy("source").agg(F.min(F.when(~fits, F.col("bucket"))).alias("border"),
                                        F.max(F.when(fits, F.col("running"))).alias("spent")))
        state = stored(
            state.join(found, F.col("source").eqNullSafe(F.col("mix_source")), "left")
            .select("mix_source", (F.col("budget") - F.coalesce("spent", F.lit(0))).alias("budget"),
                    F.coalesce("border", (F.col("cut") + 1) * (1 << BUCKET_BITS)).alias("cut")), "mixing")
    return state.withColumnRenamed("budget", "unspent")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", size: Column | None = None,
                weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``taken`` and ``times``, which replace columns so named.

    ``size`` is by default the number of words in column ``text``.  The mix has a document ``times`` times, 0 to
    ``most``; ``taken`` is its size times that number.  Null is a source of its own.  Rows that share an id are drawn
    together.  Column names that begin with ``mix_`` are reserved.
    """
    size = word_count() if size is None else size
    id_, source = F.col(f"`{id_col}`"), F.col(f"`{source_col}`")
    sizes = stored(docs.select(id_.alias("id"), source.alias("source"), size.alias("size")), "mixing")
    plan = stored(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most), "mixing")
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    plan = plan.select(F.col("source").alias("mix_source"), F.col("source_size").alias("mix_source_size"),
                       F.col("target").alias("mix_target"), repeats.alias("mix_repeats"),
                       F.greatest(F.col("target") - repeats * F.col("source_size"), F.lit(0.0)).alias("mix_unspent0"))

    def once_more(id_name: str, size: Column, thresholds: int) -> Column:
        """Whether one of the first thresholds takes the document."""
        out = F.lit(False)
        for k in range(thresholds):
            out = out | ((size <= F.col(f"mix_unspent{k}")) & (_draw(id_name, k) < F.col(f"mix_cut{k}")))
        return out

    for k in range(THRESHOLDS):
        rest = (sizes.join(plan, F.col("source").eqNullSafe(F.col("mix_source")))
                .where(~once_more("id", F.col("size"), k) & (F.col("size") <= F.col(f"mix_unspent{k}")))
                .select("source", "size", _draw("id", k).alias("draw")))
        found = (_threshold(rest, plan.select("mix_source", F.col(f"mix_unspent{k}").alias("budget")))
                 .select(F.col("mix_source").alias("found"), F.col("cut").alias(f"mix_cut{k}"),
                         F.col("unspent").alias(f"mix_unspent{k + 1}")))
        plan = stored(plan.join(found, F.col("mix_source").eqNullSafe(F.col("found"))).drop("found"), "mixing")
    mixed = (docs.withColumns({"mix_size": size, "mix_id": id_, "mix_from": source})
             .join(plan, F.col("mix_from").eqNullSafe(F.col("mix_source"))))
    # Documents of size 0 fit any budget, also the spent one of a source at its cap.
    times = F.least(F.col("mix_repeats") + once_more("mix_id", F.col("mix_size"), THRESHOLDS).cast("int"), F.lit(most))
    kept = without(docs, ["size", "source_size", "target", "taken", "times"]).columns
    return mixed.select(*[f"`{name}`" for name in kept], F.col("mix_size").alias("size"),
                        F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
                        (F.col("mix_size") * times).alias("taken"), times.cast("int").alias("times"))


def run_source_mix(spark, warehouse: str) -> DataFrame:
    """Mix of all ``documents``: doc_id, size, source_size, target, taken."""
    docs = stored(read_table(spark, warehouse, "documents").select("doc_id", "source", word_count().alias("words")), "mixing")
    return mix_sources(docs, size=F.col("words")).select("doc_id", "size", "source_size", "target", "taken")
