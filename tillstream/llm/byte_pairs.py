"""Byte-pair encoding and decoding by a vocabulary file, with the same token ids as its own library.

A text is split into words as the vocabulary asks.  A word starts as single bytes; an array holds the borders of its parts,
another the merge rank of each two neighbours.  The smallest rank is looked for again and again, the border it
stands for deleted, and the ranks beside it refreshed; one array step does so for many words at once.  In long words, where
scanning would take the square of their length, a heap finds the smallest rank instead.  Words met before come from a table.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from tillstream.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
SHORT_WORD = 128  # bytes, a power of two
KNOWN_WORDS = 1 << 18
CHUNK_CHARACTERS = 1 << 20  # of the texts that are encoded together
NO_MERGE = 1 << 29  # above every rank
# Characters that every version of Unicode puts into the same class: Latin to Cyrillic, punctuation, Japanese, Chinese, Korean.
_SETTLED = r"\0-\u052F\u2010-\u2064\u3000-\u3029\u3041-\u3096\u30A0-\u30FF\u4E00-\u9FA5\uAC00-\uD7A3"
_SPACE = r"\t-\r \x85\xA0\u2028\u2029\u202F\u205F\u3000"


def _word_pattern() -> re.Pattern:
    """The split that the vocabulary's byte-level pre-tokenizer makes, for settled characters."""
    settled = re.findall(f"[{_SETTLED}]", "".join(map(chr, range(0xD800))))
    kinds = {kind: "".join(re.escape(c) for c in settled if unicodedata.category(c)[0] == kind) for kind in "LN"}
    letters, digits = kinds["L"], kinds["N"]
    return re.compile(f" ?[{letters}]+| ?[{digits}]+|'(?:[stmd]|re|ve|ll)| ?[^{_SPACE}{letters}{digits}]+|"
                      f"[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary: printable ones for themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class BytePairs:
    """Encoder and decoder of one vocabulary, given as the text of its JSON file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        if (spec["normalizer"] or model["type"] != "BPE" or split.get("type") != "ByteLevel" or split["add_prefix_space"]
                or not split.get("use_regex", True) or model.get("ignore_merges") or model.get("dropout")
                or any(added["lstrip"] or added["rstrip"] or added["single_word"] for added in spec["added_tokens"])):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        characters = _byte_characters()
        as_bytes = lambda token: bytes(characters[c] for c in token)
        self.ids = {as_bytes(token): number for token, number in model["vocab"].items()}
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        # By the bytes that a merge makes: its rank, and in the last eight bits the length of its left part.
        self.merges = {as_bytes(a + b): rank << 8 | len(as_bytes(a)) for rank, (a, b) in enumerate(merges)}
        # The same by the ids of both parts, as sorted keys and their ranks; and the id that each rank makes.
        vocab = model["vocab"]
        keys = self._key(np.array([vocab[a] for a, _ in merges], np.int64), np.array([vocab[b] for _, b in merges], np.int64))
        self.pair_ranks = np.argsort(keys).astype(np.int32)
        self.pair_keys = keys[self.pair_ranks]
        self.made = np.array([vocab[a + b] for a, b in merges], np.int32)
        self.byte_ids = np.array([self.ids[bytes([byte])] for byte in range(256)], np.int32)
        self.special = {added["content"]: added["id"] for added in spec["added_tokens"]}
        self.tokens = {number: token for token, number in self.ids.items()} | {n: content.encode() for content, n in self.special.items()}
        contents = sorted(self.special, key=len, reverse=True)
        self.split_special = re.compile("(" + "|".join(map(re.escape, contents)) + ")") if contents else None
        self.settled, self.split_settled = re.compile(f"[{_SETTLED}]*"), _word_pattern()
        self.split_exactly = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32) + right + 1  # a right part of -1 matches no pair

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs of token ids."""
        keys = self._key(left, right)
        at = np.searchsorted(self.pair_keys, keys)
        at[at == len(self.pair_keys)] = 0
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_MERGE)

    def _encode_short(self, words: list[bytes]) -> list[bytes]:
        """Packed token ids of words of similar length.

        A row of each array is a word, a column a border; part ``i`` reaches from border ``i`` to border ``after[i]``.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        width, every = int(lengths.max()), np.arange(len(words))
        parts = np.full((len(words), width + 1), -1, np.int32)
        parts[np.arange(width + 1) < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        after = np.tile(np.arange(1, width + 2, dtype=np.int16), (len(words), 1))
        before = after - 2
        ranks = np.full(parts.shape, NO_MERGE, np.int32)
        ranks[:, :-1] = self._ranks(parts[:, :-1].ravel(), parts[:, 1:].ravel()).reshape(-1, width)
        while True:
            i = ranks.argmin(1)
            least = ranks[every, i]
            word = (least < NO_MERGE).nonzero()[0]
            if not len(word):
                break
            i = i[word]
            deleted = after[word, i]
            right, left = after[word, deleted], before[word, i]
            parts[word, i], parts[word, deleted], ranks[word, deleted] = self.made[least[word]], -1, NO_MERGE
            after[word, i], before[word, right] = right, i
            ranks[word, i] = self._ranks(parts[word, i], parts[word, right])
            inner = left >= 0
            word, i, left = word[inner], i[inner], left[inner]
            ranks[word, left] = self._ranks(parts[word, left], parts[word, i])
        packed = parts[parts >= 0].astype("<u4").tobytes()
        ends = (4 * (parts >= 0).sum(1).cumsum()).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _learn(self, words: Iterable[str]) -> list[str]:
        """Encode words and keep their ids; returns the long ones, which aren't worth keeping."""
        by_length: dict[int, tuple[list[str], list[bytes]]] = {}
        for word in words:
            data = word.encode()
            texts, encoded_texts = by_length.setdefault((len(data) - 1).bit_length(), ([], []))
            texts.append(word)
            encoded_texts.append(data)
        for texts, data in by_length.values():
            short = len(data[0]) <= SHORT_WORD
            ids = self._encode_short(data) if short else [self._encode_long(one) for one in data]
            self.known.update(zip(texts, ids, strict=True))
        return [word for texts, data in by_length.values() if len(data[0]) > SHORT_WORD for word in texts]

    def _encode_long(self, word: bytes) -> bytes:
        borders = self._merged_long(word)
        return array("I", [self.ids[word[a:b]] for a, b in zip(borders, borders[1:], strict=False)]).tobytes()

    def _merged_long(self, word: bytes) -> list[int]:
        """Borders of a long word's tokens: the same merges in the same order, from a heap."""
        n = len(word)
        after, before = list(range(1, n + 2)), list(range(-1, n))  # neighbouring borders; ``after`` 0 marks a deleted one

        def candidate(a: int) -> tuple[int, int, int, int] | None:
            if a < 0 or after[a] >= n:
                return None
            b = after[a]
            c = after[b]
            rank = self.merges.get(word[a:c], NO_MERGE)
            return (rank, a, b, c) if rank & 255 == b - a else None

        heap = [found for a in range(n) if (found := candidate(a))]
        heapq.heapify(heap)
        while heap:
            _, a, b, c = heapq.heappop(heap)
            if after[a] != b or after[b] != c:
                continue  # one of the parts has grown since
            after[a], before[c], after[b] = c, a, 0
            for found in (candidate(before[a]), candidate(a)):
                if found:
                    heapq.heappush(heap, found)
        borders = [0]
        while borders[-1] < n:
            borders.append(after[borders[-1]])
        return borders

    def _split(self, text: str) -> list[str]:
        """Words and special tokens of a text."""
        out = []
        for part in self.split_special.split(text) if self.split_special else [text]:
            if part in self.special:
                out.append(part)
            elif self.settled.fullmatch(part):
                out += self.split_settled.findall(part)
            else:
                out += [part[a:b] for _, (a, b) in self.split_exactly.pre_tokenize_str(part)]
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        while len(out) < len(texts):
            chunk, characters = [], 0
            while len(out) + len(chunk) < len(texts) and (not chunk or characters < CHUNK_CHARACTERS):
                text = texts[len(out) + len(chunk)]
                characters += len(text)
                chunk.append(self._split(text))
            if len(self.known) > KNOWN_WORDS:
                self.known = {}
            self.known |= {content: array("I", [number]).tobytes() for content, number in self.special.items()}
            long = self._learn(set().union(*chunk) - self.known.keys())
            out += [b"".join(map(self.known.__getitem__, words)) for words in chunk]
            for word in long:
                del self.known[word]
        return out

    def decode(self, ids: bytes) -> str:
        """The text of packed token ids; bytes that aren't UTF-8 become U+FFFD, unknown ids nothing."""
        return b"".join([self.tokens.get(number, b"") for number in array("I", ids)]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _coder(vocabulary: str) -> BytePairs:
    return BytePairs(vocabulary)


def read_vocabulary(path: str | None = None) -> str:
    """Text of a vocabulary file; by default the one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def encoded(text: Column, vocabulary: str) -> Column:
    """Token ids of a text column, packed as little-endian unsigned 32-bit integers; null for null.

    The strings of special tokens count as those tokens.  ``vocabulary`` is the text of a vocabulary file.
    """

    def encode(texts: pa.Array) -> pa.Array:
        ids = _coder(vocabulary).encode([text or "" for text in texts.to_pylist()])
        return pa.array([one if text.is_valid else None for text, one in zip(texts, ids, strict=True)], pa.binary())

    return F.arrow_udf(encode, "binary")(text)


def decoded(ids: Column, vocabulary: str) -> Column:
    """The text of a column of packed token ids; null for null."""

    def decode(packed: pa.Array) -> pa.Array:
        coder = _coder(vocabulary)
        return pa.array([None if one is None else coder.decode(one) for one in packed.to_pylist()], pa.string())

    return F.arrow_udf(decode, "string")(ids)


def run_byte_pair_round_trip(spark: SparkSession, warehouse: str, vocabulary_path: str | None = None) -> DataFrame:
    """All ``documents`` encoded and decoded again (a null text counts as empty).

    Columns: doc_id, n_tokens, ids_sha256 of the packed ids, decoded_sha256 of the decoded text.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    docs = read_table(spark, warehouse, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ids = docs.select("doc_id", encoded(F.col("text"), vocabulary).alias("ids"))
    return ids.select("doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(decoded(F.col("ids"), vocabulary).cast("binary"), 256).alias("decoded_sha256"))
