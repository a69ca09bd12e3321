"""Near-duplicate documents by improved consistent weighted sampling over TF-IDF shingles.

A text is the weighted set of its five-word shingles.  The chance that two texts draw the same sample equals their
weighted Jaccard similarity; samples are banded, texts that share a band are candidates, and every link is
verified with the exact weighted similarity.

* Weights.  ``tf * (1 + IDF_SHARE * idf)``, idf scaled to 0..1.  Boilerplate counts a little less, and the threshold
  keeps nearly its unweighted meaning even where thousands of copies share most of their shingles.
* Document frequencies cover all documents.  They are kept in a fixed number of counters, so that a shingle may
  count up to (words per document / counters) of all documents too many, whatever the size of the corpus.
* Groups of any size.  Exact copies collapse first.  Members of a band's bucket are compared with the bucket's
  leader, which joins most of a group of copies at the cost of one comparison each.
* No link is lost in buckets that then still hold several groups.  Their texts list their rarest shingles, up to
  the point where the rest weighs less than the similarity asks for.  Two texts as similar as that share a listed
  shingle, so those of different groups that share one are compared, and no others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.components import connected_components
from tillstream.llm.storage import split_by_ids, stored
from tillstream.llm.words import mix, shingles, text_bytes, text_groups
from tillstream.sources.tables import read_table

SIMILARITY = 0.8
BANDS, BAND_ROWS = 10, 4  # two texts of similarity 0.8 share a band with probability 0.995
IDF_SHARE = 0.1
COUNTER_BITS = 18
# Candidates that agree in fewer samples than this share of all are not verified: at similarity 0.8, a chance of 1e-6.
LEAST_AGREEMENT = 0.5

ROUNDING = 1e-6  # by which sums of weights may be off

_ID_BITS = 44  # of a shingle's hash; the bits above hold the text's number within its group
_SAMPLES = BANDS * BAND_ROWS
_DRAWS = np.random.default_rng(7_919)
_R = _DRAWS.gamma(2, 1, 1 << 16).astype(np.float32) + np.float32(1e-4)
_PER_R = 1 / _R
_LOG_C = np.log(_DRAWS.gamma(2, 1, 1 << 16) + 1e-12).astype(np.float32)
_SHIFT = _DRAWS.random(1 << 16).astype(np.float32)
_FACTORS = _DRAWS.integers(1, 2**63, _SAMPLES, dtype=np.uint64) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct (text number, shingle) keys of some texts, and how often each text has the shingle."""
    hashes, owners = shingles(data, offsets)
    keys = np.sort((owners.astype(np.uint64) << np.uint64(_ID_BITS)) | (hashes >> np.uint64(64 - _ID_BITS)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=int)
    return keys[first], np.diff(np.append(first, len(keys)))


def _counters(keys: np.ndarray) -> np.ndarray:
    return ((keys & np.uint64((1 << _ID_BITS) - 1)) >> np.uint64(_ID_BITS - COUNTER_BITS)).astype(np.int64)


def shingle_weights(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The weight factor of each counter's shingles, from the document frequencies over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(1 << COUNTER_BITS, dtype=np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for _, _, data, offsets in text_groups(batch.column(0)):
                total += np.bincount(_counters(shingle_sets(data, offsets)[0]), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.record_batch({"counter": np.append(used, -1), "n": np.append(total[used], n)})

    rows = (docs.select(text_col).mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
            .toArrow())
    frequency = np.zeros((1 << COUNTER_BITS) + 1)  # the last one, at -1, counts the documents
    frequency[rows["counter"].to_numpy()] = rows["n"].to_numpy()
    frequency, n = frequency[:-1], frequency[-1]
    idf = np.log((n + 1) / (np.minimum(frequency, n) + 1)) / np.log(n + 2)
    return (1 + IDF_SHARE * idf).astype(np.float32)


def draw_samples(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers that have shingles, and per such text the samples' ids (one column per sample)."""
    owners = (keys >> np.uint64(_ID_BITS)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], owners[1:] != owners[:-1]]))
    ids = mix(keys & np.uint64((1 << _ID_BITS) - 1))
    log_weight = np.log(weights).astype(np.float32)
    out = np.empty((len(first), _SAMPLES), dtype=np.uint32)
    for j, factor in enumerate(_FACTORS):
        own = ids * factor
        at = (own >> np.uint64(48)).view(np.int64)
        shift = _SHIFT.take(at)
        level = np.floor(log_weight * _PER_R.take(at) + shift)
        # The logarithm of the method's a = c / (y e^r), made positive so that its bits sort like its value.
        rank = np.maximum(_LOG_C.take(at) - _R.take(at) * (level - shift + 1) + np.float32(128), np.float32(0))
        sample = (own ^ (level.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B1))) & np.uint64(0xFFFFFFFF)
        packed = (rank.view(np.uint32).astype(np.uint64) << np.uint64(32)) | sample
        out[:, j] = np.minimum.reduceat(packed, first) & np.uint64(0xFFFFFFFF)
    return owners[first], out


def _signer(weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_groups(batch.column("text")):
                keys, counts = shingle_sets(data, offsets)
                samples, bands = [None] * (end - begin), [None] * (end - begin)
                if len(keys):
                    own, drawn = draw_samples(keys, counts * weights[_counters(keys)])
                    rows = drawn.reshape(len(own), BANDS, BAND_ROWS).astype(np.uint64)
                    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(own), BANDS)).copy()
                    for k in range(BAND_ROWS):
                        key = mix(key * _FACTORS[k] + rows[:, :, k])
                    for i, s, b in zip(own, drawn.view(np.int32), key.view(np.int64), strict=True):
                        samples[i], bands[i] = s, b
                kept = batch.slice(begin, end - begin)
                yield pa.record_batch({
                    "id": kept.column("id"), "h1": kept.column("h1"), "h2": kept.column("h2"),
                    "bands": pa.array(bands, pa.list_(pa.int64())), "samples": pa.array(samples, pa.list_(pa.int32()))})

    return sign


def _verifier(weights: np.ndarray, similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_groups(batch.column("text_a")):
                n, part = end - begin, batch.slice(begin, end - begin)
                a, times_a = shingle_sets(data, offsets)
                b, times_b = shingle_sets(*text_bytes(part.column("text_b")))
                sides = [(k, t * weights[_counters(k)].astype(float)) for k, t in ((a, times_a), (b, times_b))]
                total = sum(np.bincount((k >> np.uint64(_ID_BITS)).astype(np.int64), w, n) for k, w in sides)
                common, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
                least = np.minimum(sides[0][1][at_a], sides[1][1][at_b])
                shared = np.bincount((common >> np.uint64(_ID_BITS)).astype(np.int64), least, n)
                keep = np.flatnonzero(shared >= similarity * (total - shared) - 1e-9)
                yield pa.record_batch({"a": part.column("a").take(pa.array(keep)), "b": part.column("b").take(pa.array(keep)),
                                       "similarity": shared[keep] / np.maximum(total - shared, 1e-12)[keep]})

    return verify


def _rare_shingles(weights: np.ndarray, similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (id, root, weight, shingle, rest): ``rest`` is the weight of this shingle and all more frequent ones.

    What two texts share weighs at least ``similarity`` of either, and no more than ``rest`` of their rarest common
    shingle.  So only shingles with that much rest are listed.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_groups(batch.column("text")):
                keys, counts = shingle_sets(data, offsets)
                rarity = weights[_counters(keys)].astype(float)
                owners = (keys >> np.uint64(_ID_BITS)).astype(np.int64)
                order = np.lexsort((keys, -rarity, owners))
                own = (counts * rarity)[order]
                total = np.bincount(owners, own, end - begin)
                rest = np.cumsum(total)[owners] - np.cumsum(own) + own
                listed = np.flatnonzero(rest >= similarity * total[owners] - ROUNDING)
                kept, at = batch.slice(begin, end - begin), pa.array(owners[listed])
                yield pa.record_batch({
                    "id": kept.column("id").take(at), "root": kept.column("root").take(at), "weight": total[owners[listed]],
                    "shingle": (keys[order][listed] & np.uint64((1 << _ID_BITS) - 1)).view(np.int64), "rest": rest[listed]})

    return find


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """(id, class_id, group_id, links) per document that has an id.

    ``class_id`` is the smallest id among equal texts and ``group_id`` the smallest among texts linked, directly or
    over others, by a weighted Jaccard similarity of ``similarity`` or more.  ``links`` counts the verified links of
    the document's text to other texts; members of a large group are linked to leaders, not to each other.

    A null text equals no other and stands alone.  Texts without words (empty, white space) are linked only to equal
    texts.  Texts of fewer than five words are one shingle.  Rows that share an id and a text give one row; rows
    without an id are left out.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    kind = docs.schema["id"].dataType.simpleString()
    weights = shingle_weights(docs)
    no_text = F.when(F.col("text").isNull(), F.col("id"))
    signed = stored(docs.select("id", F.xxhash64("text", no_text).alias("h1"), F.xxhash64(F.lit(1), "text", no_text).alias("h2"),
                                "text")
                    .mapInArrow(_signer(weights), f"id {kind}, h1 long, h2 long, bands array<long>, samples array<int>"),
                    "near_duplicates")
    classes = signed.groupBy("h1", "h2").agg(F.min("id").alias("class_id"))
    members = stored(signed.select("id", "h1", "h2").distinct().join(classes, ["h1", "h2"]).select("id", "class_id"),
                     "near_duplicates")
    texts = signed.join(classes, ["h1", "h2"]).where("id = class_id and bands is not null").dropDuplicates(["id"])
    banded = texts.select("id", "samples", F.explode("bands").alias("bucket"))
    sizes = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    # Only texts that share a bucket with another go on.
    banded = stored(banded.join(sizes, "bucket"), "near_duplicates")
    # Of a family of copies, the one with most neighbours is the closest to their common original.
    banded = stored(banded.join(banded.groupBy("id").agg(F.sum("n").alias("crowd")), "id"), "near_duplicates")
    samples = banded.groupBy("id").agg(F.first("samples").alias("samples"))
    in_bands = banded.select("id").distinct()
    wanted = stored(split_by_ids(docs, in_bands)[0].join(in_bands, "id").dropDuplicates(["id"]), "near_duplicates")

    def verified(pairs: DataFrame) -> DataFrame:
        agreeing = F.size(F.filter(F.zip_with("samples_a", "samples_b", lambda x, y: x == y), lambda same: same))
        side = lambda frame, value, end: frame.select(F.col("id").alias(end), F.col(value).alias(f"{value}_{end}"))
        near = (pairs.join(side(samples, "samples", "a"), "a").join(side(samples, "samples", "b"), "b")
                .where(agreeing >= LEAST_AGREEMENT * _SAMPLES).select("a", "b"))
        return stored(near.join(side(wanted, "text", "a"), "a").join(side(wanted, "text", "b"), "b")
                      .mapInArrow(_verifier(weights, similarity), f"a {kind}, b {kind}, similarity double"), "near_duplicates")

    def led(keyed: DataFrame) -> DataFrame:
        """Pairs of each member of a key with the key's leader."""
        leaders = (keyed.groupBy("key").agg(F.max(F.struct("crowd", "id"))["id"].alias("other"), F.count("*").alias("members"))
                   .where("members > 1"))
        return keyed.join(leaders, "key").where("id != other").select(*pair)

    pair = [F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")]
    tried = stored(led(banded.select("id", "crowd", F.col("bucket").alias("key"))).distinct(), "near_duplicates")
    links = verified(tried)
    roots = connected_components(links)
    placed = (banded.join(roots, banded["id"] == roots["node"], "left").select("bucket", "id", F.coalesce("root", "id").alias("root")))
    several = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    mixed = placed.join(several, "bucket").select("id", "root").distinct()
    listed = stored(wanted.join(mixed, "id").select("id", "root", "text")
                    .mapInArrow(_rare_shingles(weights, similarity), f"id {kind}, root {kind}, weight double, shingle long, rest double"),
                    "near_duplicates")
    # Texts of a shingle's largest group are not compared with each other, so they stand on one side of the join only.
    main = (listed.groupBy("shingle", "root").agg(F.count("*").alias("members")).groupBy("shingle")
            .agg(F.count("*").alias("groups"), F.max_by("root", F.struct("members", "root")).alias("main")).where("groups > 1"))
    shared = listed.join(main, "shingle")
    others = shared.select("shingle", *[F.col(name).alias(f"other_{name}") for name in ("root", "weight", "rest")], F.col("id").alias("other"))
    enough = (F.col("weight") + F.col("other_weight")) * (similarity / (1 + similarity)) - ROUNDING
    compared = (shared.where("root != main").join(others, "shingle")
                .where((F.col("root") != F.col("other_root")) & (F.least("rest", "other_rest") >= enough)).select(*pair))
    rest = stored(compared.distinct().join(tried, ["a", "b"], "left_anti"), "near_duplicates")
    more = verified(rest)
    links = links.union(more)
    # The components found so far stand for their links.
    roots = connected_components(more.select("a", "b").union(roots.select("node", "root")))
    degrees = (links.select(F.col("a").alias("node")).union(links.select(F.col("b").alias("node")))
               .groupBy("node").agg(F.count("*").alias("links")))
    found = roots.join(degrees, "node").withColumnRenamed("node", "class_id")
    return (members.join(found, "class_id", "left")
            .select(F.col("id").alias(id_col), "class_id", F.coalesce("root", "class_id").alias("group_id"),
                    F.coalesce("links", F.lit(0)).alias("links")))


def run_near_duplicates(spark, warehouse: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: doc_id, class_id, group_id, links."""
    return near_duplicates(read_table(spark, warehouse, "documents"))
