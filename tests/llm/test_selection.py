"""Importance resampling, hard negatives and byte-pair coding against brute force on made-up rows, odd ones included."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstream.llm import hard_negatives as hn
from tillstream.llm.byte_pairs import SHORT_WORD, VOCABULARY_FILE, BytePairs, decoded, encoded, read_vocabulary, run_byte_pair_round_trip
from tillstream.llm.importance_resampling import BUCKETS, least_reaching, resample, run_importance_resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def brute_force_draw(docs, target, percent=25, least_words=20, seed=7):
    bucket = lambda feature: zlib.crc32(feature.encode()) % BUCKETS
    pool = Counter(bucket(f) for _, text in docs for f in features(text)[1])
    wanted = Counter(bucket(f) for text in target for f in features(text)[1])
    pool_size, target_size = sum(pool.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (pool_size + BUCKETS) / ((pool[b] + 1) * (target_size + BUCKETS))))
    out, able = {}, []
    for i, text in docs:
        words, found = features(text)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(found), weight, score, None]
        if len(words) >= least_words:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[:len(able) * percent // 100], 1):
        out[i][3] = rank
    return {i: tuple(row) for i, row in out.items()}


def drawn_rows(result):
    return {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in result.collect()}


def test_draw_equals_brute_force(spark):
    draw = random.Random(5)
    vocabulary = ["apple", "Pear", "ÉTÉ", "naïve", "x1", "語", "to-do", "THE", "of"]
    texts = [" ".join(draw.choices(vocabulary, k=draw.choice([3, 19, 20, 21, 60]))) for _ in range(400)]
    texts += [None, "", " .-", "one", "word " * 20_000, texts[0], texts[0]]
    docs = list(enumerate(texts, start=-3))
    target = ["apple pear apple pear", None, "x1 語"]
    frame = spark.createDataFrame([(i, text, i) for i, text in docs], "doc_id long, text string, score long").repartition(7)
    got = resample(frame, spark.createDataFrame([(t,) for t in target], "text string"))
    assert drawn_rows(got) == brute_force_draw(docs, target)


def test_draw_from_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert drawn_rows(run_importance_resampling(spark, folder)) == brute_force_draw(docs, target)


def test_draw_without_rows_or_ids(spark):
    target = spark.createDataFrame([("a b",)], "text string")
    assert resample(spark.createDataFrame([], "doc_id long, text string"), target).collect() == []
    rows = [(None, "w " * 30), (1, "w " * 30), (2, None)]
    ranks = {r.doc_id: r["rank"] for r in resample(spark.createDataFrame(rows, "doc_id long, text string"), target, percent=100).collect()}
    assert ranks == {None: None, 1: 1, 2: None}


@pytest.mark.parametrize("wanted", [1, 2, 50, 99, 100])
def test_least_reaching_ties_and_extremes(spark, wanted):
    values = sorted([-2**63, 2**63 - 1, 0, 0, 0, *random.Random(wanted).choices(range(-40, 40), k=95)])
    frame = spark.createDataFrame([(v,) for v in values], "v long")
    assert least_reaching(frame, wanted) == values[wanted - 1]


@pytest.mark.parametrize("size", [1, 300, 2**15, 2**25])
def test_products_are_exact(size):
    draw = np.random.default_rng(size)
    left, right = draw.integers(-size, size + 1, (50, 700)), draw.integers(-size, size + 1, (60, 700))
    left[0], right[0], right[1] = size, size, -size
    assert (hn.exact_products(left, right) == left @ right.T).all()


def test_products_too_large_to_be_exact():
    with pytest.raises(ValueError):
        hn.exact_products(np.full((1, 2), 2**40), np.full((1, 2), 2**40))


def brute_force_negatives(rows, is_anchor):
    """Every row against every anchor."""
    usable = [(i, label, [math.floor(256 * x) for x in vector]) for i, vector, label in rows
              if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)]
    out = []
    for anchor, label, vector in usable:
        if is_anchor(anchor):
            scored = sorted((-sum(a * b for a, b in zip(vector, other, strict=False)), i, its) for i, its, other in usable)
            for p, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:hn.POSITIVES]:
                able = [(n, i) for n, i, its in scored if its != label and 50 * -p <= 100 * -n <= 95 * -p][:hn.NEGATIVES]
                out += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(able, 1)]
    return Counter(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", 10)
    monkeypatch.setattr(hn, "ROW_BLOCK", 60)
    draw = random.Random(3)
    # Few distinct components make many ties; one label is much more frequent than the others.
    rows = [(i, [draw.choice([-0.5, 0.25, 0.5, 0.013]) for _ in range(6)], draw.choice([0, 0, 0, 1, 2])) for i in range(400)]
    rows += [(400, None, 1), (401, [0.1, None], 1), (402, [float("nan")] * 6, 1), (403, [float("inf")] * 6, 1), (None, [0.5] * 6, 1),
             (405, [0.5] * 6, None), (406, [0.5, 0.5], 1), (407, [], 1), (408, [3.0] * 6, 2), (410, [1.0] * 6, 77)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, place string")
    got = hn.hard_negatives(frame.repartition(5), F.col("vec_id") % 10 == 0)
    assert Counter(tuple(r) for r in got.collect()) == brute_force_negatives(
        [(i, v and [x if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows], lambda i: i % 10 == 0)
    assert hn.hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).collect() == []


@pytest.fixture(scope="module")
def library():
    """The vocabulary's own library."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def odd_texts():
    draw = random.Random(11)
    kinds = ["abcdefghijklmnop '", "éß中文あ한ü—’𝒳😀 \n\t", "019.,;!? ", "\0\x1c\x85　 a", "Ꟑ՘ a1"]
    texts = ["".join(draw.choices(draw.choice(kinds), k=draw.randint(1, 300))) for _ in range(200)]
    return [*texts, "", "<|endoftext|>", "a<|endoftext|> b", "<|endoftext|", "x" * (SHORT_WORD + 1), "ab/" * 30_000, "q" * 100_000,
            *("".join(draw.choices("abcdefghijklmnop", k=SHORT_WORD + 200)) for _ in range(20))]


def test_token_ids_equal_the_library(spark, library):
    texts = odd_texts()
    vocabulary = read_vocabulary()
    rows = spark.createDataFrame([(i, text) for i, text in enumerate([*texts, None])], "id int, text string")
    ids = rows.select("id", "text", encoded(F.col("text"), vocabulary).alias("ids"))
    for row in ids.withColumn("again", decoded(F.col("ids"), vocabulary)).collect():
        if row.text is None:
            assert row.ids is None and row.again is None
        else:
            expected = library.encode(row.text, add_special_tokens=False).ids
            assert np.frombuffer(row.ids, "<u4").tolist() == expected
            assert row.again == row.text


def test_decoding_of_broken_characters(library):
    coder = BytePairs(read_vocabulary())
    for ids in ([200, 201, 50256, 64], [169], [162, 160], [999_999, 64]):
        assert coder.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_round_trip_of_documents(spark, library, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = run_byte_pair_round_trip(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        packed = np.array(ids, "<u4").tobytes()
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(packed).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
