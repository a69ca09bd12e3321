"""Fixity audit of replicated WARC archives with Merkle trees.

Each record is hashed.  Records are grouped by ranges of their offset in the archive file, ranges by larger ranges, up to
one root per file; a range's hash covers its parts in order.  Two replicas are compared at their roots, and only ranges
whose hashes differ are looked into, down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.storage import stored

# Sizes of the ranges, in bits of the offset: 64 KB, 1 MB, 16 MB, 256 MB, then the whole file.
RANGE_BITS = (16, 20, 24, 28, 62)
PAGES_PER_FILE = 1_000


def archive(pages: DataFrame) -> DataFrame:
    """(file, offset, record) of ``pages`` (page_id, url, html) as WARC response records.

    Pages go to files by id.  A null url or page is written as an empty one; rows without an id are left out.
    """
    url, html = F.coalesce("url", F.lit("")), F.coalesce("html", F.lit(""))
    body = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"), html)
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), url,
                    F.lit("\r\nWARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"),
                    F.lit(">\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
                    F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    records = pages.where("page_id is not null").select(
        F.floor(F.col("page_id") / PAGES_PER_FILE).cast("long").alias("file"), "page_id",
        F.concat(head, body, F.lit("\r\n\r\n")).cast("binary").alias("record"))
    before = Window.partitionBy("file").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return records.select("file", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).cast("long").alias("offset"),
                          "record")


def record_hashes(records: DataFrame) -> DataFrame:
    """(file, part, hash) per record; its part is its offset."""
    return records.select("file", F.col("offset").alias("part"), F.sha2("record", 256).alias("hash"))


def _ranges(parts: DataFrame, bits: int, part_bits: int) -> DataFrame:
    """Hashes of the ranges that hold ``parts``; a range has at most a few hundred records or 16 ranges."""
    listed = F.array_sort(F.collect_list(F.struct("part", "hash")))
    return (parts.groupBy("file", F.shiftright("part", bits - part_bits).alias("range")).agg(listed.alias("parts"))
            .select("file", F.col("range").alias("part"),
                    F.sha2(F.array_join(F.transform("parts", lambda p: F.concat_ws(":", p["part"], p["hash"])), ","), 256).alias("hash")))


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """(file, offset, damage) of the records in which two replicas (file, offset, record) differ.

    ``damage`` is ``missing`` (only in the first), ``extra`` (only in the second) or ``changed``.
    """
    trees = []
    for replica in (first, second):
        levels = [stored(record_hashes(replica), "warc_fixity")]
        for bits, below in zip(RANGE_BITS, (0, *RANGE_BITS), strict=False):
            levels.append(stored(_ranges(levels[-1], bits, below), "warc_fixity"))
        trees.append(levels)
    differing, above = None, None
    for level in reversed(range(len(RANGE_BITS) + 1)):
        sides = [tree[level] for tree in trees]
        bits = (0, *RANGE_BITS)[level]
        if differing is not None:
            parent = F.shiftright("part", above - bits)
            sides = [side.withColumn("range", parent).join(differing, ["file", "range"], "left_semi").drop("range") for side in sides]
        pairs = stored(sides[0].withColumnRenamed("hash", "one")
                       .join(sides[1].withColumnRenamed("hash", "two"), ["file", "part"], "full")
                       .where(~F.col("one").eqNullSafe(F.col("two"))), "warc_fixity")
        differing, above = pairs.select("file", F.col("part").alias("range")), bits
    damage = F.when(F.col("two").isNull(), "missing").when(F.col("one").isNull(), "extra").otherwise("changed")
    return pairs.select("file", F.col("part").alias("offset"), damage.alias("damage"))
