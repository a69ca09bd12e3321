"""Benchmark items in documents, also with other numbers, names and units.

Words are canonicalised to a template: numbers, names and units become typed placeholders, other words lose case and
surrounding punctuation.  Windows of five template words of the documents are joined by hash with those of the
benchmark.  A document has an item if it has 80% of the item's windows and fills the item's slots consistently: each
value of the item is replaced by one value throughout.  This is judged on the whole document, which finds items that
are taken apart, and on each stretch of about the item's length, which finds an item among variants of itself.

Windows of the plain words, without placeholders, are joined too.  They find copies of items that are short or consist
mostly of numbers and names; an item of fewer than five words is one window.

Before the join, documents' windows pass a Bloom filter of the benchmark's windows.  Its size is fixed, so it can be
sent to all executors; a larger benchmark only lets more windows through to the join, which is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.storage import stored
from tillstream.llm.words import SHINGLE_WORDS, mix, span_hashes, text_groups, windows, word_bounds
from tillstream.sources.tables import read_table

CONTAINMENT = 0.8
CONSISTENCY = 0.8
LITERAL_WORDS = 3  # that a window must have beside its placeholders
FILTER_BITS = 23

# Words that count as a unit after a number.
UNITS = """
mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers
mg g kg t oz lb lbs gram grams kilogram kilograms ounce ounces pound pounds ton tons
ml cl l liter liters litre litres gallon gallons
s sec min h hr hrs second seconds minute minutes hour hours day days week weeks month months year years
% percent $ € £ usd eur gbp dollar dollars euro euros cent cents
mph km/h m/s degrees °c °f watt watts w kw volt volts v
""".split()

# Words that are no names, though a sentence may begin with them.
ORDINARY = """
a about after all also an and any are as at be because before both but by can could did do does each every few find for from
had has have he her here his how i if in into is it its let many may more most much my no not now of on one or other our out
over she should since so some such than that the their then there these they this those to two under until was we were what
when where which while who whom whose why will with would yes you your
aber alle als am auch auf aus bei da das dem den der des die dies diese ein eine er es für im ist mit nach sie sind und von
wann war warum was wenn wer wie wir wo zu
al como con cual cuando de del donde el ella en es esta este la las lo los no para pero por que quien se si sin su un una y
au avec ce ces cette comment dans des du elle est et il ils je le les mais nous où par pour quand quel quelle qui sur une vous
""".split()

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_UPPER = np.zeros(256, dtype=bool)
_IS_UPPER[65:91] = True
_IS_DIGIT = np.zeros(256, dtype=bool)
_IS_DIGIT[48:58] = True
_IS_PUNCTUATION = np.zeros(256, dtype=bool)
_IS_PUNCTUATION[np.frombuffer(b"!\"#&'()*,-./:;<=>?@[]^_`{|}~", dtype=np.uint8)] = True
_IS_STOP = np.zeros(256, dtype=bool)
_IS_STOP[np.frombuffer(b".!?:\"", dtype=np.uint8)] = True
_NUMBER, _NAME, _UNIT, _PLAIN = (np.uint64(k) for k in (11, 13, 17, 19))


def _hash_words(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), dtype=np.uint8)
    ends = np.cumsum([len(word.encode()) for word in words])
    return span_hashes(data, np.concatenate([[0], ends[:-1]]), ends)


@cache
def _known_words() -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the units and of the ordinary words."""
    return np.sort(_hash_words(UNITS)), np.sort(_hash_words(ORDINARY))


def _is_among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def template_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per word: template (hash or placeholder), value if it fills a slot (else 0), plain hash, text's number, is literal.

    A number has a digit as its first or second character.  A name is capitalised, not all in capitals, and no ordinary
    word; what stands before it does not matter, so a copy has the same template in any surroundings.  Literal words
    are those without a placeholder, and names that start a sentence or line, as these may be other words.
    """
    starts, ends = word_bounds(data, offsets)
    owners = np.searchsorted(offsets, starts, side="right") - 1
    if not len(starts):
        none = np.zeros(0, dtype=np.uint64)
        return none, none, none, owners, none.astype(bool)
    raw_start, last = starts, data[ends - 1]
    for _ in range(3):
        starts = starts + (_IS_PUNCTUATION[data[starts]] & (ends - starts > 1))
        ends = ends - (_IS_PUNCTUATION[data[ends - 1]] & (ends - starts > 1))
    values = span_hashes(_LOWER[data], starts, ends)
    second = data[np.minimum(starts + 1, ends - 1)]
    number = _IS_DIGIT[data[starts]] | _IS_DIGIT[second]
    begins = np.ones(len(starts), dtype=bool)
    begins[1:] = _IS_STOP[last[:-1]] | (owners[1:] != owners[:-1]) | (data[raw_start[1:] - 1] == 10)
    units, ordinary = _known_words()
    name = _IS_UPPER[data[starts]] & ~_IS_UPPER[second] & ~number & ~_is_among(values, ordinary)
    unit = np.zeros(len(starts), dtype=bool)
    unit[1:] = _is_among(values[1:], units) & number[:-1] & (owners[1:] == owners[:-1])
    template = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, values)))
    slots = np.where(number | unit | name, values | np.uint64(1), np.uint64(0))
    return template, slots, values, owners, (slots == 0) | (name & begins & ~unit)


def _runs(words: np.ndarray, owners: np.ndarray, chosen: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words in the chosen texts, which have at least so many."""
    at = np.flatnonzero(chosen[owners])
    hashes, _ = windows(words[at], owners[at], len(chosen), size)
    own = owners[at]
    return at[:len(at) - size + 1][own[:len(at) - size + 1] == own[size - 1:]] if len(at) else at, hashes


def _text_windows(data: np.ndarray, offsets: np.ndarray, widths: list[int] | None) -> tuple[np.ndarray, ...]:
    """Width, first word, hash and text number of windows, and the slot values of all words.

    Template windows have width 0.  Windows of plain words have one of ``widths``.  Without ``widths`` the texts are
    items: plain windows have five words or the whole item, and templates need enough literal words.
    """
    template, slots, plain, owners, literal = template_words(data, offsets)
    counts = np.bincount(owners, minlength=len(offsets) - 1)
    first, hashes = _runs(template, owners, counts >= SHINGLE_WORDS, SHINGLE_WORDS)
    if widths is None:
        before = np.concatenate([[0], np.cumsum(literal)])
        enough = before[first + SHINGLE_WORDS] - before[first] >= LITERAL_WORDS
        first, hashes = first[enough], hashes[enough]
    found = [(0, first, hashes)]
    for width in range(1, SHINGLE_WORDS + 1) if widths is None else widths:
        chosen = counts == width if widths is None and width < SHINGLE_WORDS else counts >= width
        first, hashes = _runs(plain, owners, chosen, width)
        found.append((width, first, mix(hashes + _PLAIN)))
    first = np.concatenate([at for _, at, _ in found])
    return (np.repeat([width for width, _, _ in found], [len(at) for _, at, _ in found]), first,
            np.concatenate([hashes for _, _, hashes in found]), owners[first], slots)


def _bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shift = np.uint64(64 - FILTER_BITS)
    return (hashes >> shift).astype(np.int64), (mix(hashes) >> shift).astype(np.int64)


def _find_windows(wanted: np.ndarray | None, widths: list[int] | None):
    """Arrow step from (id, row, text) to (id, row, width, place, hash, slots), one row per window that ``wanted`` lets through.

    Windows of plain words have no slots.  The difference of two places in a text is their distance in words.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, _, data, offsets in text_groups(batch.column("text")):
                width, places, hashes, owners, words = _text_windows(data, offsets, widths)
                at = np.arange(len(hashes))
                if wanted is not None:
                    one, two = _bits(hashes)
                    at = np.flatnonzero(wanted[one] & wanted[two])
                templates = np.flatnonzero(width[at] == 0)
                slots = words[places[at[templates]][:, None] + np.arange(SHINGLE_WORDS)]
                ends = np.concatenate([[0], np.cumsum(width[at] == 0)]).astype(np.int32) * SHINGLE_WORDS
                texts = pa.array(owners[at] + begin)
                yield pa.record_batch({
                    "id": batch.column("id").take(texts), "row": batch.column("row").take(texts), "width": width[at],
                    "place": places[at], "hash": hashes[at].view(np.int64),
                    "slots": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(slots.view(np.int64).ravel()))})

    return find


def _agreement(values: np.ndarray, slots: np.ndarray) -> tuple[float, bool]:
    """Share of readings that agree with their value's most frequent replacement, and whether one differs from its value."""
    filled = values != 0
    if not filled.any():
        return 1.0, False
    (value, slot), n = np.unique(np.stack([values[filled], slots[filled]]), axis=1, return_counts=True)
    first = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]]))
    most, same = np.maximum.reduceat(n, first), np.maximum.reduceat(np.where(value == slot, n, 0), first)
    return float(most.sum() / n.sum()), bool((same < most).any())


def _judge_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, item, containment, consistency, changed) of the stretches that contain their item.

    An item's window may match at several places of a stretch, if sentences of the item are alike.  So the item is laid
    at each place where it could begin, and each of its windows is read where it matches nearest to that.
    """
    for batch in batches:
        kept, out = [], []
        for i in range(batch.num_rows):
            place, at, hashes, slots, values = batch.column("hits")[i].values.flatten()
            containment = len(hashes.unique()) / batch.column("windows")[i].as_py()
            if containment < CONTAINMENT:
                continue
            at, begins = at.to_numpy(), place.to_numpy() - at.to_numpy()
            slots, values = (x.flatten().to_numpy().reshape(-1, SHINGLE_WORDS) for x in (slots, values))
            best = (False, 0.0)
            for begin in np.unique(begins):
                order = np.lexsort((np.abs(begins - begin), at))
                read = order[np.concatenate([[True], np.diff(at[order]) != 0])]
                consistency, changed = _agreement(values[read], slots[read])
                if consistency >= CONSISTENCY:
                    best = max(best, (not changed, consistency))
            if best[1]:
                kept.append(i)
                out.append((containment, best[1], not best[0]))
        columns = [pa.array([row[k] for row in out], kind) for k, kind in enumerate((pa.float64(), pa.float64(), pa.bool_()))]
        rows = pa.array(kept, pa.int64())
        yield pa.record_batch([batch.column("id").take(rows), batch.column("item").take(rows), *columns],
                              ["id", "item", "containment", "consistency", "changed"])


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id",
                 text_col: str = "text") -> DataFrame:
    """(id, item, containment, consistency, changed) for each benchmark item that a document contains.

    ``containment`` is the share of the item's windows that the document has, ``consistency`` the share of slot
    readings that agree with the most frequent replacement of the same value, and ``changed`` tells whether numbers,
    names or units differ from the item's.  If the document as a whole is not consistent, 
    An item matched by its plain words alone is consistent, and ``changed`` if any of its windows is missing.  Null texts
    and ids match nothing; nor do items without words.  An item of one word is in every document with that word.
    """
    def found_windows(frame: DataFrame, key: str, wanted: np.ndarray | None = None, widths: list[int] | None = None) -> DataFrame:
        rows = frame.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text_col}`").alias("text")).where("id is not null")
        return (rows.withColumn("row", F.monotonically_increasing_id())
                .mapInArrow(_find_windows(wanted, widths), f"id {rows.schema['id'].dataType.simpleString()}, row long, width long, "
                                                           "place long, hash long, slots array<long>"))

    items = stored(found_windows(benchmark, item_col)
                   .select(F.col("id").alias("item"), "width", F.col("place").alias("at"), "hash", F.col("slots").alias("values")), "decontamination")

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"bit": np.unique(np.concatenate(_bits(batch.column(0).to_numpy().view(np.uint64))))})

    wanted = np.zeros(1 << FILTER_BITS, dtype=bool)
    wanted[items.select("hash").mapInArrow(set_bits, "bit long").distinct().toArrow()["bit"].to_numpy()] = True
    widths = sorted(row["width"] for row in items.where("width > 0").select("width").distinct().collect())
    plain = F.col("width") > 0
    sizes = items.groupBy("item", plain.alias("plain")).agg(F.countDistinct("hash").alias("windows"),
                                       (F.max("at") - F.min("at") + SHINGLE_WORDS).alias("words"))
    hits = stored(found_windows(docs, id_col, wanted, widths).drop("width").join(items, "hash")
                  .select("id", "row", "item", plain.alias("plain"), "place", "at", "hash", "slots", "values"), "decontamination")
    held = stored(hits.groupBy("id", "item", "plain").agg(F.countDistinct("hash").alias("n")).join(sizes, ["item", "plain"])
                  .withColumn("containment", F.col("n") / F.col("windows")).where(F.col("containment") >= CONTAINMENT)
                  .select("id", "item", "plain", "containment", "windows", "words"), "decontamination")
    worded = held.where("plain").select("id", "item", "containment", F.lit(1.0).alias("consistency"), (F.col("containment") < 1).alias("changed"))
    hits, held = hits.where("not plain").drop("plain"), held.where("not plain").drop("plain")
    readings = (hits.join(held, ["id", "item"]).select("id", "item", "containment", F.explode(F.arrays_zip("slots", "values")).alias("slot"))
                .groupBy("id", "item", "containment", "slot.values", "slot.slots").agg(F.count("*").alias("n"))
                .groupBy("id", "item", "containment", "values")
                .agg(F.sum("n").alias("n"), F.max("n").alias("most"), F.max_by("slots", "n").alias("filled")))
    slot = F.col("values") != 0
    whole = stored(readings.groupBy("id", "item", "containment")
                   .agg((F.sum(F.when(slot, F.col("most"))) / F.sum(F.when(slot, F.col("n")))).alias("agreeing"),
                        F.coalesce(F.bool_or(F.when(slot, F.col("filled") != F.col("values"))), F.lit(False)).alias("changed"))
                   .select("id", "item", "containment", F.coalesce("agreeing", F.lit(1.0)).alias("consistency"), "changed")
                   .where(F.col("consistency") >= CONSISTENCY), "decontamination")
    # Stretches overlap by half, so a copy lies whole in one of them, also with up to half as many words added.
    stretch = F.floor((F.col("place") - F.col("at")) / F.ceil(F.col("words") / 2))
    stretches = (hits.join(held.join(whole, ["id", "item"], "left_anti"), ["id", "item"])
                 .withColumn("stretch", F.explode(F.array(stretch, stretch - 1))).groupBy("id", "row", "item", "stretch", "windows")
                 .agg(F.collect_list(F.struct("place", "at", "hash", "slots", "values")).alias("hits")))
    kinds = ", ".join(f"{name} {held.schema[name].dataType.simpleString()}" for name in ("id", "item"))
    best = F.max(F.struct((~F.col("changed")).alias("same"), "containment", "consistency"))
    parts = stretches.mapInArrow(_judge_stretches, f"{kinds}, containment double, consistency double, changed boolean")
    return (whole.union(parts).union(worded).groupBy("id", "item").agg(best.alias("best"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.containment", "best.consistency",
                    (~F.col("best.same")).alias("changed")))


def run_decontamination(spark, warehouse: str) -> DataFrame:
    """Documents that contain an item of ``benchmark``: doc_id, item_id, containment, consistency, changed."""
    return contaminated(read_table(spark, warehouse, "documents"), read_table(spark, warehouse, "benchmark"))
