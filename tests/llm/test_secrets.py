"""Entropy of candidate strings against brute force, and very long strings.  All secrets here are made up for the test."""

import base64
import math
import random
import string
from collections import Counter

from pyspark.sql import functions as F

from tillstream.llm.secrets import KINDS, WINDOW, find_secrets, most_entropy


def brute_force(text):
    windows = (Counter(text[i:i + WINDOW]).values() for i in range(len(text) - WINDOW + 1))
    return max((-sum(n / WINDOW * math.log2(n / WINDOW) for n in counts) for counts in windows), default=0.0)


def test_entropy_equals_brute_force_over_all_windows(spark):
    draw = random.Random(9)
    alphabet = string.ascii_letters + string.digits + "+/_=-"
    texts = ["".join(draw.choices(alphabet[:draw.choice([2, 16, len(alphabet)])], k=n))
             for n in (1, 19, 20, 21, 255, 256, 257, 275, 276, 511, 512, 513, 531, 900)]
    texts += ["a" * 250 + "".join(draw.sample(alphabet, 20)) + "a" * 250, "a" * 600]  # the best window crosses two blocks
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", most_entropy(F.col("t")).alias("bits")).collect()
    assert len(rows) == len(texts) and all(abs(r.bits - brute_force(r.t)) < 1e-9 for r in rows)


def test_very_long_strings(spark):
    image = base64.b64encode(random.Random(2).randbytes(750_000)).decode().rstrip("=")
    texts = ["ab/" * 100_000, "word-" * 50_000 + "end", "A" * 200_000, "Ab" * 100_000, "CONST_" * 50_000 + "X", image]
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    spans = {r.doc_id: [(s.start, KINDS[s.kind], s.end) for s in r.spans] for r in found}
    assert all(not spans[i] for i in range(5))
    assert (0, "base64_entropy", len(image)) in spans[5]
