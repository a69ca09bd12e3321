"""Training corpus from raw documents: five stages, each a DataFrame job over what the stage before has kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.decontamination import contaminated
from tillstream.llm.language_id import greatest_byte_bits, held_out, identify, train
from tillstream.llm.mixing import mix_sources
from tillstream.llm.near_duplicates import near_duplicates
from tillstream.llm.sharding import shard_by_size
from tillstream.llm.storage import stored
from tillstream.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language; a missing ``lang`` is filled with the language found.

    A document stays if its code is not much longer than those of labelled documents that the models have not seen.
    """
    models = train(docs.where(~held_out()))
    found = identify(docs, models)
    return (found.where(F.col("byte_bits") <= greatest_byte_bits(docs.where(held_out()), models))
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and documents without an id."""
    kept = near_duplicates(docs).where("doc_id = group_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").union(docs.where("doc_id is null"))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of ``benchmark``."""
    found = contaminated(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as many times as the mix of sources has it: 0 to 3."""
    mixed = mix_sources(docs)
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("times")))).select(docs.columns)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with ``size``, ``shard`` and ``slot``."""
    return shard_by_size(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_items),
    ("source_mix", mix_by_source),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to ``documents``; each stage's result is written and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
