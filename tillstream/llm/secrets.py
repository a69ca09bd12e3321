"""Secrets in texts: known patterns, and strings of high Shannon entropy.

Patterns find assigned passwords and tokens, access keys and hexadecimal keys.  Further candidates are long strings of
letters, digits and a few signs.  A window slides over each; the counts of its characters change by one entering and one
leaving character, and with them the window's entropy.  A candidate is reported if some window's entropy reaches the
limit for the characters it is made of, and no allow-list pattern matches it.  Spans are in characters; secrets themselves are not returned.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.sources.tables import read_table

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARACTERS = 12
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_KEY = r"[0-9a-f]{16,}"
WINDOW = 20
# Kind: candidates, and the least entropy of a window in bits per character by what a candidate contains; the first that
# fits holds.  The fewer characters to draw from, the lower the entropy of random strings: 99% of those of 20 characters
# reach the limits below 3.7.  Hexadecimal strings in one case are left to the kinds made for them.
CLASSES = {
    "hex_entropy": (r"[0-9A-Fa-f]{20,}", {r"[A-F]": 3.0}),
    "base64_entropy": (r"[A-Za-z0-9+/_=-]{20,}", {
        r"^(?=.*[0-9])(?=.*[a-z]).*[A-Z]": 3.7,
        r"^([0-9a-f]+|[0-9A-F]+)$": math.inf,
        r"^(?=.*[a-z]).*[A-Z]": 3.55,
        r"^(?=.*[0-9]).*[a-z]": 3.4,
        r"^(?=.*[0-9]).*[A-Z]": 3.3,
        r"[A-Za-z]": 3.2,
    }),
}
# Pairs of letters that hardly occur in words; of random strings of 20 letters, few have none.
_UNUSUAL = (r"(?i:[jq][b-df-hj-np-tv-xz]|v[b-df-hjkmnp-qs-tv-xz]|[b-df-hjkmp-qtv-xz]x|[cfgkmpqtvwxz]j|[bfgjkmpvwxz]q|w[fgjpqvxz]"
            r"|c[bdfgjmpvwx])")
_LETTERS = rf"(?:(?!{_UNUSUAL})[a-z])"
_SIGNS = r"[-_/=+]"
# A short word, a word of any length or several in camel case, or a number; up to a sign or the end.
_PART = (rf"(?>(?:[A-Za-z]?[a-z]{{0,14}}|[A-Z]?{_LETTERS}++(?:[A-Z]{_LETTERS}++)*+|[0-9]{{1,8}})(?={_SIGNS}|$))")
_LOWER_PART = rf"(?>[a-z]{{1,15}}[0-9]{{0,4}}(?={_SIGNS}|$))"
# Identifiers, words, words joined by signs, paths, names of constants, and placeholders are not secrets.  The loops over
# parts are possessive: they need no deep stack, and signs alone tell where a part ends.
ALLOWED = [
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    rf"^{_PART}(?:{_SIGNS}++{_PART})*+$",
    rf"^{_LOWER_PART}?+(?:{_SIGNS}++(?:{_LOWER_PART}|[0-9]{{1,8}}(?={_SIGNS}|$)|$))*+$",
    rf"^[A-Z]{{1,15}}(?:{_SIGNS}++(?:[A-Z]{{1,15}}|[0-9]{{1,4}})(?={_SIGNS}|$))++$",
    rf"^(?:(?!{_UNUSUAL})[A-Z])++$",
    r"(?i)(example|placeholder|changeme|xxxx|abcdefgh|12345678)",
]
KINDS = ["assign", "access", "hex", *CLASSES]
_BLOCK = 256


def _totals(values: Column) -> Column:
    """Sum of all earlier values, for each value.  Blocks keep the copying of lists from growing with its square."""
    def running(items: Column) -> Column:
        start = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("sums"))
        return F.aggregate(items, start, lambda at, x: F.struct((at["sum"] + x).alias("sum"),
                                                                F.array_append(at["sums"], at["sum"]).alias("sums")))["sums"]

    numbers = F.sequence(F.lit(0), F.greatest(F.floor((F.size(values) - 1) / _BLOCK), F.lit(0)).cast("int"))
    blocks = F.transform(numbers, lambda b: F.slice(values, b * _BLOCK + 1, _BLOCK))
    before = running(F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, x: a + x)))
    return F.flatten(F.zip_with(blocks, before, lambda block, base: F.transform(running(block), lambda x: x + base)))


def _add_matches(df: DataFrame, kind: str, pattern: str) -> DataFrame:
    """``df`` with ``kind``: (start, end, match) of all matches from left to right.

    The text between matches and the matches give their places.
    """
    regex = F.lit(pattern)
    found = F.col("text").rlike(pattern)
    df = df.withColumn("found", F.when(found, F.regexp_extract_all("text", regex, F.lit(0))))
    df = df.withColumn("gaps", F.when(F.col("found").isNotNull(), F.transform(F.split("text", pattern), F.char_length)))
    df = df.withColumn("steps", F.zip_with(F.slice("gaps", 1, F.size("found")), "found", lambda gap, m: gap + F.char_length(m)))
    df = df.withColumn("before", F.when(F.col("found").isNotNull(), _totals(F.col("steps"))))
    spans = F.transform(F.arrays_zip("gaps", "found", "before"), lambda x: F.struct(
        (x["before"] + x["gaps"]).alias("start"), (x["before"] + x["gaps"] + F.char_length(x["found"])).alias("end"),
        x["found"].alias("match")))
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    return df.withColumn(kind, F.coalesce(F.filter(spans, lambda x: x["match"].isNotNull()), none)).drop("found", "gaps", "steps", "before")


def _block_entropy(text: Column) -> Column:
    """Largest entropy of a window in a short string."""
    weights = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)])
    first, last = ord("+"), ord("z")
    codes = F.transform(F.split(text, ""), lambda character: F.ascii(character) - first)
    earlier = F.slice(F.concat(F.array_repeat(F.lit(-1), WINDOW), codes), 1, F.char_length(text))
    steps = F.zip_with(codes, earlier, lambda entering, leaving: F.struct(entering.alias("entering"), leaving.alias("leaving")))
    start = F.struct(F.array_repeat(F.lit(0), last - first + 1).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(WINDOW * math.log2(WINDOW)).alias("least"), F.lit(1).alias("at"))

    def slide(state: Column, step: Column) -> Column:
        entering, leaving, counts = step["entering"], step["leaving"], state["counts"]
        weight = lambda code, more: F.get(weights, F.get(counts, code) + more) - F.get(weights, F.get(counts, code))
        change = F.when(entering == leaving, 0.0).otherwise(
            weight(entering, 1) + F.when(leaving >= 0, weight(leaving, -1)).otherwise(0.0))
        new = F.transform(counts, lambda c, i: c + (i == entering).cast("int") - (i == leaving).cast("int"))
        total = state["sum"] + change
        return F.struct(new.alias("counts"), total.alias("sum"),
                        F.when(state["at"] >= WINDOW, F.least(state["least"], total)).otherwise(state["least"]).alias("least"),
                        (state["at"] + 1).alias("at"))

    return math.log2(WINDOW) - F.aggregate(steps, start, slide)["least"] / WINDOW


def most_entropy(text: Column) -> Column:
    """Largest Shannon entropy of a window of ``WINDOW`` characters of an ASCII string, in bits per character.

    The string is cut into blocks that overlap by a window, so the time grows with its length and not faster.
    """
    pieces = F.regexp_extract_all(text, F.lit(f".{{1,{_BLOCK}}}"), F.lit(0))
    following = F.slice(pieces, 2, F.greatest(F.size(pieces), F.lit(1)))
    blocks = F.zip_with(pieces, following, lambda piece, more: F.concat(piece, F.coalesce(F.left(more, F.lit(WINDOW - 1)), F.lit(""))))
    return F.array_max(F.transform(blocks, _block_entropy))


def _suspicious(kind: str) -> Callable[[Column], Column]:
    """Test of a candidate of one character class; the entropy comes last, as it costs most."""
    limits = CLASSES[kind][1]
    allowed = "|".join(f"(?:{pattern})" for pattern in ALLOWED)

    def test(x: Column) -> Column:
        limit = F.lit(math.inf)
        for contained, bits in reversed(limits.items()):
            limit = F.when(x["match"].rlike(contained), bits).otherwise(limit)
        return F.when((limit < math.inf) & ~x["match"].rlike(allowed), most_entropy(x["match"]) >= limit)

    return test


def _placed(kind: int) -> Callable[[Column], Column]:
    return lambda x: F.struct(x["start"].alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans): per document the spans (start, kind, end) of all secrets, by start, then by kind in ``KINDS``' order.

    ``kind`` is a place in ``KINDS``.  Matches of one kind do not overlap; those of different kinds may.  A null text
    counts as empty.
    """
    df = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    patterns = [ASSIGNED, ACCESS_KEY, HEX_KEY, *(pattern for pattern, _ in CLASSES.values())]
    for kind, pattern in zip(KINDS, patterns, strict=True):
        df = _add_matches(df, kind, pattern)
    value = lambda match: F.regexp_extract(match, ASSIGNED, 2)
    df = df.withColumn("assign", F.filter("assign", lambda x: F.char_length(value(x["match"])) >= ASSIGNED_CHARACTERS))
    for kind in CLASSES:
        df = df.withColumn(kind, F.filter(kind, _suspicious(kind)))
    placed = [F.transform(kind, _placed(number)) for number, kind in enumerate(KINDS)]
    return df.select(F.col("id").alias(id_col), F.array_sort(F.concat(*placed)).alias("spans"))


def run_secret_scan(spark, warehouse: str) -> DataFrame:
    """Secrets in all ``documents``: doc_id, n_assign, n_access, n_hex, base_sha256, spans (``kind:start:end``, ...).

    ``base_sha256`` is the hash of the spans found by patterns alone.
    """
    found = find_secrets(read_table(spark, warehouse, "documents"))
    names = F.array(*map(F.lit, KINDS))
    shown = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")
    count = lambda k: F.size(F.filter("spans", lambda x: x["kind"] == k)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(shown(F.filter("spans", lambda x: x["kind"] < 3)), 256).alias("base_sha256"), shown("spans").alias("spans"))
