"""Hard negatives: for an anchor and a positive, rows of other labels that score almost as high as the positive.

Vectors are rounded to whole numbers, so scores are exact and ties are real.  Scores come from matrix products in single
precision: the components are taken modulo several small primes, the residues multiplied, and the exact signed score is
put together again from its residues by the Chinese remainder theorem.  Anchors and rows meet in blocks of bounded size;
a block passes on only its best rows, and windows pick the best of all blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.storage import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
LEAST_PERCENT, MOST_PERCENT = 50, 95  # a negative's score in per cent of the positive's
ANCHOR_BLOCK, ROW_BLOCK = 1024, 4096
MODULI = [251, 241, 239, 233, 229, 227, 223, 211]  # primes whose product still fits 63 bits
INNER_BLOCK = 256  # so many products of two residues add up to less than 2 ** 22, exact in single precision
NONE = np.iinfo(np.int64).min


def _modulo(values: np.ndarray, prime: int) -> np.ndarray:
    """Whole numbers below 2 ** 22 in single precision, reduced to 0 to ``prime`` - 1."""
    return values - np.float32(prime) * np.floor(values / np.float32(prime))


def _residues(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Residues next to zero, which keep sums of products small."""
    return ((matrix + prime // 2) % prime - prime // 2).astype(np.float32)


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two matrices of whole numbers, exact up to 4e18 in size."""
    longest = [float(np.sqrt((m.astype(np.float64) ** 2).sum(1)).max(initial=0)) for m in (left, right)]
    bound = math.ceil(longest[0] * longest[1] * 1.000001) + 1  # no product is larger
    count = next((k for k in range(1, len(MODULI) + 1) if math.prod(MODULI[:k]) > 2 * bound), None)
    if count is None:
        raise ValueError(f"scores of up to {bound} are too large to be exact")
    digits: list[np.ndarray] = []  # of the score in the mixed base of the primes
    for k, prime in enumerate(MODULI[:count]):
        a, b = _residues(left, prime), _residues(right, prime)
        rest = np.zeros((len(a), len(b)), np.float32)
        for at in range(0, a.shape[1], INNER_BLOCK):
            rest = _modulo(rest + a[:, at:at + INNER_BLOCK] @ b[:, at:at + INNER_BLOCK].T, prime)
        for digit, base in zip(digits, MODULI[:k], strict=True):
            rest = _modulo((rest - digit) * np.float32(pow(base, -1, prime)), prime)
        digits.append(rest)
    total, unit = np.zeros((len(left), len(right)), np.int64), 1
    for digit, prime in zip(digits, MODULI, strict=False):
        total += digit.astype(np.int64) * unit
        unit *= prime
    return np.where(total > unit // 2, total - unit, total)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors times ``SCALE``, rounded down; shorter ones are filled up with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(SCALE * flat)
    return out


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


def _best(scores: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, columns and scores of each row's greatest scores, one rank at a time; earlier columns win ties."""
    rows = np.arange(len(scores))
    for _ in range(min(count, scores.shape[1])):
        at = scores.argmax(1)
        value = scores[rows, at]
        found = value != NONE
        yield rows[found], at[found], value[found]
        scores[rows, at] = NONE


def _block(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a block."""
    vectors = table["vector"].combine_chunks()
    return table["id"].to_numpy(), table["label"].to_numpy(), _matrix(vectors if isinstance(vectors, pa.Array) else vectors.chunk(0))


def _best_positives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """The best rows of each anchor's label in one block."""
    rows = rows.sort_by("id")
    (ids, labels, a), (row_ids, row_labels, b) = _block(anchors), _block(rows)
    a, b = _same_width(a, b)
    places, out = anchors["place"].to_numpy(), []
    for label in np.unique(labels):
        mine, theirs = (labels == label).nonzero()[0], (row_labels == label).nonzero()[0]
        if len(theirs):
            scores = exact_products(a[mine], b[theirs])
            scores[ids[mine][:, None] == row_ids[theirs]] = NONE
            out += [(places[mine[i]], row_ids[theirs[j]], value) for i, j, value in _best(scores, POSITIVES)]
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] or [np.zeros(0, np.int64)] * 3
    return pa.table(columns, ["place", "positive_id", "positive_score"])


def _best_negatives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """The best rows of other labels in one block, for each positive of each anchor."""
    rows = rows.sort_by("id")
    (ids, labels, a), (row_ids, row_labels, b) = _block(anchors), _block(rows)
    scores = exact_products(*_same_width(a, b))
    scores[labels[:, None] == row_labels] = NONE
    places, positives, out = anchors["place"].to_numpy(), anchors["positives"].to_pylist(), []
    for nth in range(POSITIVES):
        having = np.array([i for i, found in enumerate(positives) if len(found) > nth], np.int64)
        positive_id = np.array([positives[i][nth]["positive_id"] for i in having], np.int64)
        goal = np.array([positives[i][nth]["positive_score"] for i in having], np.int64)
        whole, part = goal // 100, goal % 100  # so that no product leaves 64 bits
        least = LEAST_PERCENT * whole - -LEAST_PERCENT * part // 100
        most = MOST_PERCENT * whole + MOST_PERCENT * part // 100
        able = scores[having]
        able[(able < least[:, None]) | (able > most[:, None])] = NONE
        for i, j, value in _best(able, NEGATIVES):
            out.append((places[having[i]], np.full(len(i), nth), ids[having[i]], positive_id[i], goal[i], row_ids[j], value))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] or [np.zeros(0, np.int64)] * 7
    return pa.table(columns, ["place", "nth", "anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), all exact.

    An anchor's positives are its ``POSITIVES`` best rows of the same label.  For each, the ``NEGATIVES`` best rows of
    other labels are returned whose score is 50 to 95 per cent of the positive's.  Higher scores come first, then smaller
    ids.  Ids and labels are whole numbers.  Rows with a null id, label, vector or component, or a component that isn't
    finite, take no part; shorter vectors are filled up with zeros.  Repeated rows each count, but no row is a positive of
    an anchor with its own id.  Vectors so large that scores pass 4e18 raise an error.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    valid = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite
    rows = stored(vectors.where(valid).select(
        F.monotonically_increasing_id().alias("place"), F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")), "hard_negatives")
    anchors = rows.where("is_anchor").drop("is_anchor")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    row_blocks, anchor_blocks = -(-n_rows // ROW_BLOCK) or 1, -(-n_anchors // ANCHOR_BLOCK) or 1
    in_block = lambda n: F.pmod(F.xxhash64("place"), F.lit(n))
    each_block = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    pair = ["anchor_block", "row_block"]
    candidates = (rows.drop("is_anchor").withColumn("row_block", in_block(row_blocks))
                  .withColumn("anchor_block", each_block(anchor_blocks)).groupBy(*pair))

    def meet(asking: DataFrame, best, schema: str) -> DataFrame:
        blocks = asking.withColumn("anchor_block", in_block(anchor_blocks)).withColumn("row_block", each_block(row_blocks))
        return blocks.groupBy(*pair).cogroup(candidates).applyInArrow(best, schema)

    def first(found: DataFrame, keys: list[str], kind: str, count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.col(f"{kind}_score").desc(), f"{kind}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    positives = first(meet(anchors, _best_positives, "place long, positive_id long, positive_score long"), ["place"], "positive", POSITIVES)
    listed = positives.groupBy("place").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("positives"))
    asking = stored(anchors.join(listed, "place"), "hard_negatives_positives")
    negatives = meet(asking, _best_negatives, "place long, nth long, anchor_id long, positive_id long, positive_score long, "
                                              "negative_id long, negative_score long")
    return first(negatives, ["place", "nth"], "negative", NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
