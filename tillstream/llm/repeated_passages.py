"""Removal of long repeated passages, by grouping hashes of suffixes around positions chosen by content.

A passage is repeated if the ``LENGTH`` bytes from some suffix on also start another suffix.  No suffix is sorted,
as that would move many times the corpus; equal suffixes are found by equal hashes.  To hash few of them, a cover of
the positions is chosen first: in each stretch of ``COVER`` positions, the one whose next ``GRAM`` bytes have the
smallest hash.  The choice depends on the content alone, so equal passages contain the same cover positions, and every
passage contains at least one.

* All suffixes with the same next cover position make up a run.  Runs are put into buckets by the string at that
  position.  A bucket with one run has nothing that is repeated.
* Runs of equal content are repeated as a whole; this settles long passages, of any number of copies, without
  a look at single suffixes.
* In buckets that hold different runs, the edges of repeated passages, one run of each content is cut into blocks of
  ``BLOCK`` suffixes.  A block of equal content is repeated as a whole.  A block whose common core, the bytes shared
  by all of its suffixes, occurs once has no repeated suffix.  Only what remains is compared suffix by suffix.

Strings are compared by 96-bit hashes.  No step holds more than one text or one run's suffixes together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.storage import split_by_ids, stored
from tillstream.llm.words import mix, text_bytes, text_groups
from tillstream.sources.tables import read_table

LENGTH = 400
COVER = 320
GRAM = LENGTH - COVER + 1
BLOCK = 16
_STEP = (1 << 20) - 1024  # positions handled at once; a position fits into 20 bits

_DRAWS = np.random.default_rng(65_537)
_VALUES = _DRAWS.integers(1, 2**63, (2, 256), dtype=np.uint64)
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _powers(base: int) -> np.ndarray:
    out = np.full(_STEP + LENGTH, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = [_powers(base) for base in _BASES]
_INVERSES = [_powers(pow(base, -1, 2**64)) for base in _BASES]


class _Piece:
    """Hashes of any span of up to _STEP + LENGTH bytes of a text."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = []
        for values, powers in zip(_VALUES, _POWERS, strict=True):
            sums = np.zeros(len(data) + 1, dtype=np.uint64)
            np.cumsum(values[data] * powers[:len(data)], out=sums[1:])
            self.sums.append(sums)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
        sums = self.sums[which]
        return mix((sums[ends] - sums[starts]) * _INVERSES[which][starts])

    def both(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.hashes(starts, ends).view(np.int64), (self.hashes(starts, ends, 1) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _cover(grams: np.ndarray) -> np.ndarray:
    """For each suffix, the position of the smallest gram hash among the next COVER; the first of equals."""
    low = np.uint64((1 << 20) - 1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= COVER:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < COVER:
        least = np.minimum(least[:len(least) - (COVER - width)], least[COVER - width:])
    return (least & low).astype(np.int64)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, begin, suffixes, ahead, gram, h1, h2) per run of suffixes; its cover position lies ``ahead`` of its begin."""
    for batch in batches:
        for row, _, data, offsets in text_groups(batch.column("text")):
            for lo in range(0, len(data) - LENGTH + 1, _STEP):
                part = data[lo:lo + _STEP + LENGTH - 1]
                piece = _Piece(part)
                every = np.arange(len(part) - GRAM + 1)
                grams = piece.hashes(every, every + GRAM)
                cover = _cover(grams)
                owners = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[lo:lo + len(cover)]
                within = np.flatnonzero(offsets[1:][owners] - np.arange(lo, lo + len(cover)) >= LENGTH)
                if not len(within):
                    continue
                first = np.flatnonzero(np.concatenate(
                    [[True], (np.diff(within) > 1) | (np.diff(cover[within]) != 0)]))
                begins, ends = within[first], within[np.append(first[1:], len(within)) - 1]
                h1, h2 = piece.both(begins, ends + LENGTH)
                yield pa.record_batch({
                    "id": batch.column("id").take(pa.array(owners[begins] + row)),
                    "begin": begins + lo - offsets[:-1][owners[begins]], "suffixes": (ends - begins + 1).astype(np.int32),
                    "ahead": (cover[begins] - begins).astype(np.int32),
                    "gram": grams[cover[begins]].view(np.int64), "h1": h1, "h2": h2})


def _listed(batch: pa.RecordBatch, row: int, column: str) -> Iterator[tuple[int, _Piece, list[np.ndarray]]]:
    """First byte, hashes and fields of the spans listed with a text, some neighbouring spans at a time.

    The first field is a span's begin and the second its number of suffixes.
    """
    data, _ = text_bytes(batch.column("text").slice(row, 1))
    fields = [field.to_numpy(zero_copy_only=False).astype(np.int64) for field in batch.column(column)[row].values.flatten()]
    order = np.argsort(fields[0], kind="stable")
    fields = [field[order] for field in fields]
    ends, done = fields[0] + fields[1], 0
    while done < len(ends):
        base = int(fields[0][done])
        upto = int(np.searchsorted(ends, base + _STEP - 2 * BLOCK, side="right"))
        base = max(base - BLOCK, 0)
        yield base, _Piece(data[base:ends[upto - 1] + LENGTH + BLOCK]), [field[done:upto] for field in fields]
        done = upto


def _counted(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each unit of ``counts``: the place of its count, and its number within it."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, begin, suffixes, c1, c2, h1, h2) per block of the runs listed with each text.

    Blocks are aligned to the cover position, so equal suffixes lie in blocks with equal cores.
    """
    for batch in batches:
        for row in range(batch.num_rows):
            for base, piece, (begins, suffixes, ahead) in _listed(batch, row, "runs"):
                cover = begins + ahead
                nearest = ahead - suffixes + 1  # distance of the last suffix to the cover position
                owner, number = _counted(ahead // BLOCK - nearest // BLOCK + 1)
                block = (nearest // BLOCK)[owner] + number
                last = np.minimum(cover[owner] - block * BLOCK, (begins + suffixes - 1)[owner])
                first = np.maximum(cover[owner] - block * BLOCK - BLOCK + 1, begins[owner])
                core = cover[owner] - block * BLOCK - base
                c1, c2 = piece.both(core, core + LENGTH - BLOCK + 1)
                h1, h2 = piece.both(first - base, last - base + LENGTH)
                ids = batch.column("id").slice(row, 1).take(pa.array(np.zeros(len(first), dtype=int)))
                yield pa.record_batch({"id": ids, "begin": first, "suffixes": (last - first + 1).astype(np.int32),
                                       "c1": c1, "c2": c2, "h1": h1, "h2": h2})


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, begin, h1, h2) per suffix of the blocks listed with each text."""
    for batch in batches:
        for row in range(batch.num_rows):
            for base, piece, (begins, suffixes) in _listed(batch, row, "blocks"):
                owner, number = _counted(suffixes)
                at = begins[owner] + number
                h1, h2 = piece.both(at - base, at - base + LENGTH)
                ids = batch.column("id").slice(row, 1).take(pa.array(np.zeros(len(at), dtype=int)))
                yield pa.record_batch({"id": ids, "begin": at, "h1": h1, "h2": h2})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The kept bytes of each text and figures on what was removed."""
    for batch in batches:
        out = []
        for row in range(batch.num_rows):
            data, _ = text_bytes(batch.column("text").slice(row, 1))
            spans = batch.column("spans")[row]
            removed, n_spans = np.zeros(len(data), dtype=bool), 0
            if spans.is_valid and len(spans.values):
                begins, ends = (column.to_numpy(zero_copy_only=False).astype(np.int64) for column in spans.values.flatten())
                depth = np.zeros(len(data) + 1, dtype=np.int32)
                np.add.at(depth, begins, 1)
                np.add.at(depth, ends, -1)
                removed = np.cumsum(depth[:-1]) > 0
                n_spans = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
            kept = data[~removed].tobytes()
            out.append((len(data), int(removed.sum()), n_spans, kept, hashlib.sha256(kept).hexdigest()))
        columns = zip(*out, strict=True) if out else [[]] * 5
        yield pa.record_batch([batch.column("id"), *map(pa.array, columns)] if out else [batch.column("id")] + [
            pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())],
            ["id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])


def _compared(spans: DataFrame, bucket: list[str], fields: list[str], name: str) -> tuple[DataFrame, DataFrame]:
    """Spans whose content occurs again; and per text, as list ``name``, those to look into.

    The latter are one span of each content in the buckets that hold different contents.  The sizes of the buckets are
    stored before they are joined, as Spark splits a large bucket among tasks only if the join does not count it too.
    """
    several = stored(spans.groupBy(*bucket).agg(F.count("*").alias("spans")).where("spans > 1"), "repeated_passages")
    spans = stored(spans.join(several, bucket), "repeated_passages")
    contents = stored(spans.groupBy(*bucket, "h1", "h2", "spans").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", *fields)).alias("one")), "repeated_passages")
    repeated = spans.join(contents.where("copies > 1").select(*bucket, "h1", "h2"), [*bucket, "h1", "h2"], "left_semi")
    edges = (contents.where("spans > copies").select("one.*").groupBy("id")
             .agg(F.collect_list(F.struct(*fields)).alias(name)))
    return repeated, stored(edges, "repeated_passages")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(id, begin, end): byte spans of ``docs`` (id, text) whose passages are repeated; spans may overlap."""
    kind = docs.schema["id"].dataType.simpleString()
    runs = stored(docs.where(F.octet_length("text") >= LENGTH)
                  .mapInArrow(_runs, f"id {kind}, begin long, suffixes int, ahead int, gram long, h1 long, h2 int"),
                  "repeated_passages")
    repeated, edges = _compared(runs, ["gram"], ["begin", "suffixes", "ahead"], "runs")
    texts = stored(split_by_ids(docs, edges)[0].join(edges, "id").select("id", "text", "runs"), "repeated_passages")
    blocks = stored(texts.mapInArrow(_blocks, f"id {kind}, begin long, suffixes int, c1 long, c2 int, h1 long, h2 int"),
                    "repeated_passages")
    repeated_blocks, edges = _compared(blocks, ["c1", "c2"], ["begin", "suffixes"], "blocks")
    suffixes = stored(texts.select("id", "text").join(edges, "id").select("id", "text", "blocks")
                      .mapInArrow(_suffixes, f"id {kind}, begin long, h1 long, h2 int"), "repeated_passages")
    equal = stored(suffixes.groupBy("h1", "h2").agg(F.count("*").alias("n")).where("n > 1").select("h1", "h2"),
                   "repeated_passages")
    whole = [repeated, repeated_blocks, suffixes.join(equal, ["h1", "h2"], "left_semi").withColumn("suffixes", F.lit(1))]
    spans = [part.select("id", "begin", (F.col("begin") + F.col("suffixes") - 1 + LENGTH).alias("end")) for part in whole]
    return spans[0].union(spans[1]).union(spans[2])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept, kept_sha256) per document.

    Each byte is removed that lies in a ``LENGTH``-byte string which also starts elsewhere, in this or another text;
    ``kept`` has the other bytes.  All copies are judged on the input, so none of them stays.  A null text counts as
    empty.  Ids must be unique and not null.
    """
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    spans = stored(repeated_spans(docs).groupBy("id").agg(F.collect_list(F.struct("begin", "end")).alias("spans")),
                   "repeated_passages")
    kind = docs.schema["id"].dataType.simpleString()
    touched, untouched = split_by_ids(docs, spans)
    return (touched.join(spans, "id", "left").select("id", "text", "spans")
            .union(untouched.select("id", "text", F.lit(None).alias("spans")))
            .mapInArrow(_cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
            .withColumnRenamed("id", id_col))


def run_repeated_passages(spark, warehouse: str) -> DataFrame:
    """Repeated passages of all ``documents``: doc_id, n_bytes, n_removed, n_spans, kept_sha256, text.

    ``text`` is what remains; a character cut in two becomes U+FFFD.
    """
    found = remove_repeated_passages(read_table(spark, warehouse, "documents"))
    return found.select(*[name for name in found.columns if name != "kept"], F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
