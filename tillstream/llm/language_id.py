"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to ``ORDER`` bytes with the bytes that followed them in training
texts.  A byte costs -log2 of its share in the longest context known to the language; a byte not seen there costs
an escape and is looked up in the next shorter context (method C: the escape weighs as much as the context has
different followers).  The counts are frozen after training, so the code length of a text is an exact sum over all
of its bytes.  The language with the shortest code wins.

Texts are lower-cased, and every run of ASCII characters other than letters counts as one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.storage import without
from tillstream.llm.words import text_groups
from tillstream.sources.tables import read_table

ORDER = 3
UNDETERMINED = "und"
# Training reads about so many different texts of each language, chosen by a hash of the text.
TRAINING_TEXTS = 400
# Bytes coded at once.
_STEP = 1 << 18

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[:128] = [b if chr(b).isalpha() else 32 for b in range(128)]


def _coded_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The folded texts, each after ORDER spaces; where their bytes stand, and to which text each belongs."""
    folded = _FOLDED[data]
    space = folded == 32
    repeated = np.zeros(len(data), dtype=bool)
    repeated[1:] = space[1:] & space[:-1]
    repeated[offsets[:-1][offsets[:-1] < len(data)]] = False
    kept = np.flatnonzero(~repeated)
    owners = np.searchsorted(offsets, kept, side="right") - 1
    out = np.full(len(kept) + ORDER * (len(offsets) - 1), 32, dtype=np.uint8)
    at = np.arange(len(kept)) + ORDER * (owners + 1)
    out[at] = folded[kept]
    return out, at, owners


@dataclass(frozen=True)
class LanguageModels:
    """Context trees of all languages, joined into one automaton over the contexts that any of them knows."""

    languages: tuple[str, ...]
    symbols: np.ndarray  # byte to symbol; 0 stands for bytes never seen
    following: np.ndarray  # context, symbol -> the longest known context after it
    bits: np.ndarray  # context, symbol -> code length in each language

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bits of each text (rows) in each language (columns), and how many bytes of each text were coded."""
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        coded, at, owners = _coded_bytes(data, offsets)
        symbols = self.symbols[coded]
        for lo in range(0, len(at), _STEP):
            here, own = at[lo:lo + _STEP], owners[lo:lo + _STEP]
            context = np.zeros(len(here), dtype=np.int64)
            width = self.following.shape[1]
            for back in range(ORDER, 0, -1):
                context = self.following.ravel().take(context * width + symbols[here - back])
            first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            bits = self.bits.reshape(-1, len(self.languages)).take(context * width + symbols[here], axis=0)
            out[own[first]] += np.add.reduceat(bits, first, axis=0, dtype=float)
        return out, np.bincount(owners, minlength=len(out))


def build_models(grams: np.ndarray, languages: np.ndarray, counts: np.ndarray) -> LanguageModels:
    """Models from counts of (ORDER + 1)-byte strings, packed into integers with the first byte on top."""
    names, language = np.unique(languages, return_inverse=True)
    rows = np.stack([(grams >> (8 * k)) & 255 for k in range(ORDER, -1, -1)], axis=1)
    used = np.unique(rows)
    symbols = np.zeros(256, dtype=np.int64)
    symbols[used] = np.arange(1, len(used) + 1)
    rows, width = symbols[rows], len(used) + 1
    levels, of_row, ids, first = [np.zeros(1, dtype=np.int64)], [np.zeros(len(rows), dtype=np.int64)], [0], 1
    for order in range(1, ORDER + 1):
        code = np.zeros(len(rows), dtype=np.int64)
        for k in range(ORDER - order, ORDER):
            code = code * width + rows[:, k]
        known, position = np.unique(code, return_inverse=True)
        levels.append(known)
        of_row.append(position + first)
        ids.append(first)
        first += len(known)
    following = np.zeros((first, width), dtype=np.int64)
    bits = np.full((first, width, len(names)), np.log2(width), dtype=np.float32)
    for order, known in enumerate(levels):
        own = slice(ids[order], ids[order] + len(known))
        if order:
            shorter = ids[order - 1] + np.searchsorted(levels[order - 1], known % width ** (order - 1))
            following[own], bits[own] = following[shorter], bits[shorter]
        if order < ORDER:
            longer = levels[order + 1]
            following[ids[order] + np.searchsorted(known, longer // width), longer % width] = (
                ids[order + 1] + np.arange(len(longer)))
        seen = np.zeros((len(known), width, len(names)), dtype=np.float32)
        np.add.at(seen, (of_row[order] - ids[order], rows[:, ORDER], language), counts)
        total, different = seen.sum(axis=1, keepdims=True), (seen > 0).sum(axis=1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            share = np.log2(total + different) - np.log2(seen)
            escape = np.log2(total + different) - np.log2(different)
        bits[own] = np.where(seen > 0, share, np.where(total > 0, escape, 0) + bits[own])
    return LanguageModels(tuple(map(str, names)), symbols, following, bits)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          texts: int = TRAINING_TEXTS) -> LanguageModels | None:
    """Models of all languages in ``labelled``, from about ``texts`` different texts of each; None if it has none.

    Rows without text or language teach nothing.
    """
    rows = (labelled.select(F.col(lang_col).alias("lang"), F.lower(text_col).alias("text"))
            .where("lang is not null and text rlike '\\\\p{L}'").withColumn("draw", F.xxhash64("text")))
    rates = rows.groupBy("lang").agg((F.lit(texts) / F.approx_count_distinct("draw")).alias("rate"))
    # The rates have one row per language.
    sample = (rows.join(F.broadcast(rates), "lang").where(F.pmod("draw", F.lit(1 << 20)) < F.col("rate") * (1 << 20))
              .select("lang", "text").distinct())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("lang")
            for first, end, data, offsets in text_groups(batch.column("text")):
                coded, at, owners = _coded_bytes(data, offsets)
                grams = np.zeros(len(at), dtype=np.int64)
                for back in range(ORDER, -1, -1):
                    grams = (grams << 8) | coded[at - back]
                number = names.slice(first, end - first).dictionary_encode()
                keys = (number.indices.to_numpy()[owners].astype(np.int64) << 40) | grams
                keys, n = np.unique(keys, return_counts=True)
                yield pa.record_batch({"lang": number.dictionary.take(pa.array(keys >> 40)),
                                       "gram": keys & ((1 << 40) - 1), "n": n.astype(np.int64)})

    grams = (sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
             .toArrow())
    if not grams.num_rows:
        return None
    return build_models(grams["gram"].to_numpy(), grams["lang"].to_numpy().astype(str), grams["n"].to_numpy())


def identify(docs: DataFrame, models: LanguageModels | None, text_col: str = "text",
             keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) with ``lang_pred``, ``score`` and ``byte_bits``, which replace namesakes.

    ``lang_pred`` is a language of ``models``, the first by name among equals, or ``und`` for a null text, a text
    without letters, or without models.  ``score`` is its probability if all languages are equally likely
    beforehand; 0 for ``und``.  ``byte_bits`` is the code length per coded byte in that language, which is high for text in
    no known language; null for ``und``.
    """
    kept = without(docs.select(*[f"`{name}`" for name in keep or docs.columns]), ["lang_pred", "score", "byte_bits"])
    if models is None:
        return kept.select("*", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("byte_bits"))
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        names = pa.array([*models.languages, UNDETERMINED])
        for batch in batches:
            text = batch.column(batch.num_columns - 1)
            for first, end, data, offsets in text_groups(text):
                lengths, coded = models.code_lengths(data, offsets)
                known = np.diff(offsets) > 0
                best = np.where(known, lengths.argmin(axis=1), len(models.languages))
                score = known / np.exp2(lengths.min(axis=1, keepdims=True) - lengths).sum(axis=1)
                part = batch.slice(first, end - first)
                bits = pa.array(lengths.min(axis=1) / np.maximum(coded, 1), mask=~known)
                yield pa.record_batch([*part.columns[:-1], names.take(pa.array(best)), pa.array(score), bits],
                                      [*part.schema.names[:-1], "lang_pred", "score", "byte_bits"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema)
    text = F.when(F.col(f"`{text_col}`").rlike("\\p{L}"), F.lower(f"`{text_col}`")).alias("coded_text")
    return (docs.select(*[f"`{name}`" for name in kept.columns], text)
            .mapInArrow(predict, f"{fields}lang_pred string, score double, byte_bits double"))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training to measure accuracy: about every fourth."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def greatest_byte_bits(labelled: DataFrame, models: LanguageModels | None, lang_col: str = "lang", text_col: str = "text") -> float:
    """Code length per byte beyond which a text is in no language of ``models``.

    It is twice what 99 of 100 texts of known language need; take ``labelled`` texts that the models were not trained on.
    """
    measured = identify(labelled.where(F.col(lang_col).isNotNull()), models, text_col, keep=[lang_col])
    return 2 * (measured.agg(F.percentile_approx("byte_bits", 0.99)).first()[0] or float("inf"))


def run_language_id(spark, warehouse: str) -> DataFrame:
    """Language of every text of ``documents``: doc_id, held_out, lang_pred, score."""
    docs = read_table(spark, warehouse, "documents")
    models = train(docs.where(~held_out()))
    return identify(docs.withColumn("held_out", held_out()), models, keep=["doc_id", "held_out"])
