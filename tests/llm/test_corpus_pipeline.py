"""The corpus pipeline from end to end."""

import random
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

import corpus_pipeline


def test_pipeline(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert 4 <= len(corpus_pipeline.STAGES) <= 5
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "size", "shard", "slot"]
    rows = result.collect()
    items = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert rows and not any(item in r.text for r in rows for item in items if len(item.split()) > 5)
    assert {r.doc_id for r in rows} <= {r.doc_id for r in docs.collect()}


def test_language_stage_drops_junk_and_keeps_short_clean_texts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    draw = random.Random(1)
    # Made-up letter junk, in Latin letters and in a script that no training text has.
    junk = [" ".join("".join(draw.choices(letters, k=draw.randint(2, 9))) for _ in range(60)) for letters in ("bcdfghjklmnpqrstvwxz", "абвгдежз")]
    short = ["The and of", "de la que"]
    added = [(-1 - i, text, None, None, 0) for i, text in enumerate([*junk, *short, "12 34", None])]
    kept = corpus_pipeline.keep_known_languages(spark, docs.union(spark.createDataFrame(added, docs.schema)), folder)
    assert {r.doc_id for r in kept.where("doc_id < 0").collect()} == {-3, -4}
    assert kept.where("doc_id >= 0").count() == docs.where("text rlike '[a-zA-Z]'").count()


def test_pipeline_with_nulls_and_repeated_rows(spark, data_root):
    folder = f"{data_root}/odd"
    if not Path(folder).exists():
        pytest.skip("no such tables")
    assert corpus_pipeline.run(spark, folder).count() > 0
