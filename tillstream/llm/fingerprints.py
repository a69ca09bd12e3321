"""Merkle fingerprints of documents.

A text is cut into paragraphs, runs of paragraphs form sections, and sections form the document.  A paragraph ends with
the line, with a sentence, or after a word with one of some endings.  What is still long then, as in scripts without
these endings or without spaces, is cut between characters whose codes meet a condition.  A section ends after a
paragraph whose hash begins with 0.  All borders depend on the content beside them alone, so an edit, also one that adds
or removes words, moves no border but those next to it.

The fingerprint lists the root, then each section's hash with its paragraphs'
hashes: ``root/section:paragraph,paragraph/...``.  Equal roots mean equal texts; sections with equal hashes need not be
looked into to find edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.sharding import range_number
from tillstream.sources.tables import read_table

# A word that ends a paragraph: the last of a sentence, or one with an ending that is neither rare nor as common as -ed.
LAST_WORD = r"""(?<=[.!?…][)"'”’»\]]?|(?i:[acgikmoqsuwyбгезйлнпстф][adgmpyаийо]))"""
SHORT = 8  # hexadecimal digits of a hash within the fingerprint; the root has all 64
# Covers every character of a text: spaces before the first word, then words up to the line's end or a last word.
PARAGRAPH = rf"\s*+(?=\S)(?:\S++(?!{LAST_WORD})[^\S\n]*+)*+(?:\S++[^\S\n]*+)?+\n?|\s++"
LONG = 400  # bytes of a paragraph that is cut further


def _bytes(which: range) -> str:
    return "[" + "".join(f"\\x{b:02X}" for b in which) + "]"


# Works on the bytes of UTF-8, each read as one character.  A cut lies after a character whose last byte is 1 modulo 8
# and before one whose last byte is 6 modulo 8: one place in 64 on average, and none within a run of one character.
NEXT = rf"{_bytes(range(6, 128, 8))}|[\xC0-\xFF][\x80-\xBF]{{0,2}}{_bytes(range(134, 192, 8))}(?![\x80-\xBF])"
PIECE = rf"(?s).+?(?:(?<={_bytes(range(1, 192, 8))})(?={NEXT})|\z)"
ROWS_PER_RANGE, MOST_RANGES = 1_000, 4_096


def paragraphs(text: Column) -> Column:
    """The paragraphs of a text; joined, they give the text."""
    whole = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    pieces = lambda p: F.transform(F.regexp_extract_all(F.decode(p.cast("binary"), "ISO-8859-1"), F.lit(PIECE), F.lit(0)),
                                   lambda piece: F.decode(F.encode(piece, "ISO-8859-1"), "UTF-8"))
    return F.flatten(F.transform(whole, lambda p: F.when(F.octet_length(p) > LONG, pieces(p)).otherwise(F.array(p))))


def with_fingerprint(df: DataFrame, text: Column, name: str = "fingerprint") -> DataFrame:
    """``df`` with the fingerprint of ``text`` in column ``name``; a null text counts as empty."""
    step = f"{name}_step"
    ended = lambda h: F.concat(h, F.when(h.startswith("0"), F.lit("|")).otherwise(F.lit(",")))
    listed = F.array_join(F.transform(paragraphs(text), lambda p: ended(F.sha2(p, 256))), "")
    df = df.withColumn(step, F.filter(F.split(listed, r"\|"), lambda section: section != ""))
    df = df.withColumn(step, F.transform(step, lambda s: F.struct(F.sha2(s, 256).alias("hash"), s.alias("hashes"))))
    short = lambda s: F.regexp_replace(F.rtrim(s, F.lit(",")), f"([0-9a-f]{{{SHORT}}})[0-9a-f]+", "$1")
    shown = F.transform(step, lambda s: F.concat(F.lit("/"), F.left(s["hash"], F.lit(SHORT)), F.lit(":"), short(s["hashes"])))
    root = F.sha2(F.array_join(F.transform(step, lambda s: s["hash"]), ""), 256)
    return df.withColumn(name, F.concat(root, F.array_join(shown, ""))).drop(step)


def paragraph_hashes(fingerprint: Column) -> Column:
    return F.regexp_extract_all(fingerprint, F.lit(f"[:,]([0-9a-f]{{{SHORT}}})"), F.lit(1))


def likeness(a: Column, b: Column) -> Column:
    """Share of paragraphs that two fingerprints have in common, 0 to 1; 1 for equal texts."""
    one, two = paragraph_hashes(a), paragraph_hashes(b)
    every = F.size(F.array_distinct(one)) + F.size(F.array_distinct(two))
    return F.when(a == b, 1.0).otherwise(2.0 * F.size(F.array_intersect(one, two)) / F.greatest(every, F.lit(1)))


def edited_paragraphs(text: Column, fingerprint: Column, other: Column) -> Column:
    """Paragraphs of ``text`` that the text behind ``other`` lacks; only sections that differ are looked into."""
    differing = F.array_except(F.split(fingerprint, "/"), F.split(other, "/"))
    lacking = F.array_except(paragraph_hashes(F.array_join(differing, "/")), paragraph_hashes(other))
    return F.filter(paragraphs(text), lambda p: F.array_contains(lacking, F.left(F.sha2(p, 256), F.lit(SHORT))))


def ranged_by_id(docs: DataFrame, id_col: str) -> DataFrame:
    """``docs`` dealt into ranges of ids of about equal size, in column ``id_range``, cut at sampled quantiles.

    Each range also gets a copy, marked ``borrowed``, of the row that follows its last one by descending id; after the
    last row of all comes the first.  ``following`` then needs no look outside a range.
    """
    n = max(1, min(MOST_RANGES, docs.count() // ROWS_PER_RANGE))
    quantiles = F.percentile_approx(id_col, [k / n for k in range(1, n)] or [0.5], F.lit(100 * n))
    cuts = sorted(set(docs.agg(quantiles).first()[0] or [0]))
    ranged = docs.withColumn("id_range", range_number(F.col(id_col), F.array(*map(F.lit, cuts)), len(cuts)))
    # One row per range.
    tops = ranged.groupBy("id_range").agg(F.max(id_col).alias("top"))
    order = Window.orderBy("id_range")
    highest = F.max("top").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    after = tops.select(F.coalesce(F.lag("top").over(order), highest).alias("top"), F.col("id_range").alias("borrowed_by"))
    borrowed = (ranged.join(F.broadcast(after), ranged[id_col] == after["top"]).drop("id_range", "top")
                .withColumnRenamed("borrowed_by", "id_range").withColumn("borrowed", F.lit(True)))
    return ranged.withColumn("borrowed", F.lit(False)).unionByName(borrowed)


def following(name: str, id_col: str) -> Column:
    """Column ``name`` of the next row by descending id, in a frame from ``ranged_by_id``."""
    return F.lead(name).over(Window.partitionBy("id_range").orderBy("borrowed", F.desc(id_col)))


def run_fingerprints(spark, warehouse: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of an edited version of each.

    The edit replaces the last half of a text by the beginning of the next document's.  Columns: doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next.
    """
    docs = read_table(spark, warehouse, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_fingerprint(ranged_by_id(docs, "doc_id"), F.col("text"))
    docs = (docs.withColumns({f"next_{name}": following(name, "doc_id") for name in ("text", "fingerprint")})
            .where("not borrowed"))
    docs = docs.withColumn("n_chars", F.char_length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    docs = docs.withColumn("edited", F.concat(F.left("text", F.col("n_chars").cast("int") - half), F.left("next_text", half)))
    docs = with_fingerprint(docs, F.col("edited"), "edited_fingerprint")
    return docs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                       likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                       likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
