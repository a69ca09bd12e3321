"""Shards of equal size by sampled splitters.

Documents are ordered by the hash of their text, then by the hash of their id.  A sample drawn by load, half size
and half number of rows, gives the borders of many small ranges of that order; ranges that turn out overfull are
subdivided; runs of ranges make up the shards.  So a mass of empty texts does not end up in one range either.  Equal texts stand together, so a group of copies stays in one shard unless that would unbalance the shards,
and a group larger than a shard is spread over several.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.storage import stored, without
from tillstream.sources.tables import read_table

SHARDS = 16
RANGES_PER_SHARD = 128
SAMPLES_PER_RANGE = 16
OVERFULL = 2  # times the mean load of a range
UNBALANCE = 0.01  # share of a shard by which a border may move to keep equal texts together
_DIGITS = 16  # hexadecimal digits of each half of a key


def _key(id_col: str, text_col: str) -> Column:
    """Place of a document in the order: hash of the text (null like empty), then of the id."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    return F.concat(*[F.lpad(F.hex(h), _DIGITS, "0") for h in (F.xxhash64(text), F.xxhash64(F.col(f"`{id_col}`")))])


def range_number(key: Column, borders: Column, n: int) -> Column:
    """How many of the ``n`` sorted values in the array ``borders`` lie at or below ``key``, by binary search."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(max(n, 1).bit_length()))])
    reached = lambda at: F.coalesce(F.get(borders, at - 1) <= key, F.lit(False))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(reached(at + step), at + step).otherwise(at))


def _range_of(key: Column, borders: list[str]) -> Column:
    return range_number(key, F.split(F.lit(" ".join(borders)), " "), len(borders)) if borders else F.lit(0)


def _splitters(keys: DataFrame, row_size: float, mean: float, ranges: int) -> list[str]:
    """Borders between ``ranges`` ranges with a load of about ``mean``, from a sample weighted by load."""
    step = max(mean / SAMPLES_PER_RANGE, 1.0)
    chance = F.pmod(F.xxhash64(F.lit("draw"), "key"), F.lit(1 << 30)) / float(1 << 30)
    drawn = keys.select("key", F.floor((F.col("size") + row_size) / step + chance).alias("times")).where("times > 0")
    sample = sorted((row["key"], row["times"]) for row in drawn.collect())  # at most a few times ranges * SAMPLES_PER_RANGE
    quantiles, seen, all_times = [], 0, sum(times for _, times in sample)
    for key, times in sample:
        if seen * ranges // all_times != (seen + times) * ranges // all_times:
            quantiles.append(key)
        seen += times
    texts = [key[:_DIGITS] for key in quantiles]
    times = Counter(texts)
    # A border moves before all copies of its text, unless they fill more than one range.
    return sorted({key if times[text] > 1 and i and texts[i - 1] == text else text + "0" * _DIGITS
                   for i, (key, text) in enumerate(zip(quantiles, texts, strict=True))})


def _subdivided(borders: list[str], sizes: dict[int, tuple[int, int]], row_size: float, mean: float) -> list[str]:
    """``borders`` and new ones that cut overfull ranges into even parts of the order."""
    out = list(borders)
    for i, (size, rows) in sizes.items():
        load = size + rows * row_size
        parts = min(int(load / mean), rows)
        if load > OVERFULL * mean and parts > 1:
            low = int(borders[i - 1], 16) if i else 0
            high = int(borders[i], 16) if i < len(borders) else 16 ** (2 * _DIGITS)
            out += [f"{low + (high - low) * k // parts:0{2 * _DIGITS}X}" for k in range(1, parts)]
    return sorted(set(out))


def shard_by_size(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``size``, ``shard`` and ``slot``, which replace columns so named.

    ``size`` is the text's length in UTF-8 bytes plus 1; a null text has length 0 and is placed with empty ones.
    Shards have nearly equal sizes.  ``slot`` numbers a shard's rows from 0 without gaps.  Rows that agree in id and
    text stand next to each other.  A single text larger than a shard makes its shard larger.
    """
    size = (F.coalesce(F.octet_length(f"`{text_col}`"), F.lit(0)) + 1).cast("long")
    keys = stored(docs.select(_key(id_col, text_col).alias("key"), size.alias("size")), "sharding")
    total, n = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    row_size = total / max(n, 1)  # a row's load is its size and this
    mean = 2 * total / (shards * RANGES_PER_SHARD)
    borders = _splitters(keys, row_size, mean, shards * RANGES_PER_SHARD) if n else []
    for _ in range(2):
        sums = keys.groupBy(_range_of(F.col("key"), borders).alias("range")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        sizes = {row["range"]: (row["size"], row["n"]) for row in sums.collect()}  # one row per range
        finer = _subdivided(borders, sizes, row_size, mean)
        if finer == borders:
            break
        borders = finer
    else:
        sizes = {row["range"]: (row["size"], row["n"]) for row in
                 keys.groupBy(_range_of(F.col("key"), borders).alias("range")).agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    before = [0]
    for i in range(len(borders) + 1):
        before.append(before[-1] + sizes.get(i, (0, 0))[0])
    cuts = [0]  # first range of each shard
    for shard in range(1, shards):
        goal = total * shard / shards
        near = range(cuts[-1], len(before) - 1)
        best = min(near, key=lambda i: abs(before[i] - goal), default=cuts[-1])
        whole = [i for i in near if i and borders[i - 1].endswith("0" * _DIGITS)
                 and abs(before[i] - goal) <= abs(before[best] - goal) + UNBALANCE * total / shards]
        cuts.append(min(whole, key=lambda i: abs(before[i] - goal), default=best))
    shard_of, first_slot, slot = [], [], 0
    for i in range(len(borders) + 1):
        shard = max(s for s in range(shards) if cuts[s] <= i)
        slot = slot if i and shard_of[-1] == shard else 0
        shard_of.append(shard)
        first_slot.append(slot)
        slot += sizes.get(i, (0, 0))[1]
    listed = lambda numbers: F.split(F.lit(" ".join(map(str, numbers))), " ")
    kept = without(docs, ["size", "shard", "slot"]).columns
    within = F.row_number().over(Window.partitionBy("shard_range").orderBy("shard_key")) - 1
    return (docs.withColumns({"shard_size": size, "shard_key": _key(id_col, text_col)})
            .withColumn("shard_range", _range_of(F.col("shard_key"), borders)).withColumn("shard_within", within)
            .select(*[f"`{name}`" for name in kept], F.col("shard_size").alias("size"),
                    F.element_at(listed(shard_of), F.col("shard_range") + 1).cast("int").alias("shard"),
                    (F.element_at(listed(first_slot), F.col("shard_range") + 1).cast("long") + F.col("shard_within")).alias("slot")))


def run_sharding(spark, warehouse: str) -> DataFrame:
    """Shards 0 to 15 of all ``documents``, of nearly equal bytes.

    Columns: doc_id, size, text_crc32, law (always ``bytes``), shard, slot, grown_shard (null under this law).
    """
    docs = read_table(spark, warehouse, "documents")
    checked = docs.select("doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return shard_by_size(checked).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                         F.lit(None).cast("int").alias("grown_shard"))
