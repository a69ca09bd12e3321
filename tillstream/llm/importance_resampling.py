"""Documents drawn so that the draw resembles a target text collection.

Features are hashed into a fixed number of buckets.  A bucket's gain is the logarithm of how much more often the target
has it than the pool; a document's weight is the mean gain of its features, looked up in an array.  Noise made from the
document's id turns the weights into scores whose greatest values are a random draw by weight.  The score at which the
draw ends is found by halving the range of scores, each step an exact count over the stored scores; ties end at an id
found the same way.  Nothing is sorted but the rows drawn, which are dealt by range and numbered in place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.storage import stored
from tillstream.sources.tables import read_table

BUCKETS = 10_000
SEED = 7
LEAST_WORDS = 20
DRAWN_PERCENT = 25
HALVINGS = 4  # halvings of a range that one count job does
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")


def feature_buckets(text: bytes | None) -> tuple[int, np.ndarray]:
    """Number of words of a UTF-8 text, and the buckets of its words and pairs of neighbouring words.

    Words are runs of digits, letters a to z in either case and characters beyond ASCII.
    """
    words = _WORDS.findall((text or b"").lower())  # changes A to Z only
    single = list(map(crc32, words))
    pairs = map(crc32, words[1:], map(crc32, repeat(b" "), single))
    return len(words), np.fromiter([*single, *pairs], np.int64) % BUCKETS


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_buckets(text.as_py())[1], minlength=BUCKETS)
        found = total.nonzero()[0]
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    found = texts.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket long, n long")
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most BUCKETS rows
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(pool: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the pool, rounded down."""
    ratio = (target + 1.0) * (pool.sum() + float(BUCKETS)) / ((pool + 1.0) * (target.sum() + float(BUCKETS)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weighted(docs: DataFrame, gains: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, n_words, n_features, weight) per document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words, buckets = feature_buckets(text.as_py())
                rows.append((words, len(buckets), int(gains[buckets].sum()) // max(len(buckets), 1)))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.record_batch([batch.column(0), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary"))
            .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long"))


def _noise(seed: int) -> Column:
    """Thousandths of a Gumbel variable made from the id, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    return F.floor(-1000 * F.log(-F.log((F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0)))


def least_reaching(values: DataFrame, wanted: int) -> int:
    """The least value of the only column of ``values`` that at least ``wanted`` (1 or more) rows do not exceed."""
    value = F.col(values.columns[0])
    low, high = values.agg(F.min(value), F.max(value)).first()
    while low < high:
        steps = 1 << HALVINGS
        tried = sorted({low + (high - low) * k // steps for k in range(steps)})
        counts = values.agg(*[F.count_if(value <= F.lit(at).cast("long")) for at in tried]).first()
        reached = next((i for i, n in enumerate(counts) if n >= wanted), len(tried))
        low, high = tried[reached - 1] + 1 if reached else low, tried[reached] if reached < len(tried) else high
    return low


def _ranked(drawn: DataFrame) -> DataFrame:
    """``drawn`` with ``rank`` from 1, by falling score, then rising id: dealt by range, sorted and numbered in place."""
    order = [F.col("score").desc(), F.col("doc_id").asc()]
    placed = stored(drawn.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()), "resampling_drawn")
    part = F.shiftright("place", 33).alias("part")  # the id holds the partition above 33 bits for the row
    before, offsets = 0, []
    for row in placed.groupBy(part).agg(F.count("*").alias("n")).orderBy("part").collect():  # one row per partition
        offsets.append((row["part"], before))
        before += row["n"]
    starts = drawn.sparkSession.createDataFrame(offsets, "part long, before long")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.withColumn("part", part).join(F.broadcast(starts), "part").select(*drawn.columns, rank.alias("rank"))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
             percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank, n_words) of every document; ``rank`` is null if it isn't drawn.

    Of the documents with at least ``least_words`` words, ``percent`` per cent are drawn.  A null text has no features
    and weight 0.  Ids are whole numbers; rows without one have no score and are never drawn.  Rows with the same id and
    score are drawn together, so repeated ids can draw a few rows more.  Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_text_col))
    scores = stored(_weighted(docs, gains, id_col, text_col).withColumn("score", F.col("weight") + _noise(seed)), "resampling_scores")
    able = scores.where((F.col("n_words") >= least_words) & F.col("score").isNotNull())
    wanted = able.count() * percent // 100
    if wanted:
        lowest = -least_reaching(able.select(-F.col("score")), wanted)
        ties = able.where(F.col("score") == lowest).select("doc_id")
        last = least_reaching(ties, wanted - able.where(F.col("score") > lowest).count())
        drawn = (F.col("n_words") >= least_words) & ((F.col("score") > lowest) | (F.col("score") == lowest) & (F.col("doc_id") <= last))
    else:
        drawn = F.lit(False)
    drawn = F.coalesce(drawn, F.lit(False))
    rest = scores.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return _ranked(scores.where(drawn)).unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def run_importance_resampling(spark: SparkSession, warehouse: str) -> DataFrame:
    """A quarter of all ``documents`` with at least 20 words, drawn to resemble the texts of ``benchmark``."""
    return resample(read_table(spark, warehouse, "documents"), read_table(spark, warehouse, "benchmark"))
