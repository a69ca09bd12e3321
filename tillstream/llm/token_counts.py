"""Token counts that follow edits without encoding whole texts again.

A text is cut into segments of about ``SEGMENT_CHARACTERS`` characters, at places where the tokenizer starts a new
pre-token whatever stands around: a single space between two other characters.  The segments' token counts are the leaves of a
tree of sums, stored with the document.  After an edit only the segments that it touches, or whose borders it may
move, are encoded again, and the sums above them updated.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_CHARACTERS = 256
RANKS_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the ranks.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BORDER = re.compile(r"(?<=\S) (?=\S)")


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


@lru_cache(maxsize=2)
def tokenizer(ranks_path: str) -> tiktoken.Encoding:
    """The tokenizer of a file of base64 tokens and ranks; loaded once per process."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})


def segment_ends(text: str) -> list[int]:
    """Ends of the segments of ``text``."""
    ends, at = [], 0
    while found := _BORDER.search(text, at + SEGMENT_CHARACTERS):
        at = found.start()
        ends.append(at)
    return [*ends, len(text)] if text else []


def sum_tree(leaves: list[int]) -> list[int]:
    """Sums in heap order: node ``i`` is the sum of ``2 i`` and ``2 i + 1``, node 1 the total; leaves come last."""
    size = 1 << max(len(leaves) - 1, 0).bit_length()
    tree = [0] * size + leaves + [0] * (size - len(leaves))
    for i in range(size - 1, 0, -1):
        tree[i] = tree[2 * i] + tree[2 * i + 1]
    return tree


def build_tree(text: str, encoding: tiktoken.Encoding) -> tuple[list[int], list[int]]:
    """Segment ends and the tree of token counts of a text."""
    ends = segment_ends(text)
    return ends, sum_tree([len(encoding.encode_ordinary(text[a:b])) for a, b in zip([0, *ends], ends, strict=False)])


def recount(text: str, ends: list[int], tree: list[int], edits: list[tuple[int, int, str]],
            encoding: tiktoken.Encoding) -> tuple[int, int]:
    """Tokens of ``text`` after ``edits``, and how many characters were encoded for it.

    An edit (begin, end, new text) replaces characters of the original text; edits do not overlap.  ``tree`` is
    updated in place.
    """
    if not ends:  # an empty text has no segments to keep
        new = "".join(part for _, _, part in edits)
        tree[1] = len(encoding.encode_ordinary(new))
        return tree[1], len(new)
    size, starts, encoded = len(tree) // 2, [0, *ends[:-1]], 0
    edits = sorted(edits)
    at = leaf = 0
    while at < len(edits):
        # A border stands as long as the characters on both sides of its space do.
        while ends[leaf] - 1 < edits[at][0] and leaf + 1 < len(ends) and edits[at][0] >= starts[leaf + 1] + 2:
            leaf += 1
        first, parts, done = leaf, [], starts[leaf]
        while at < len(edits) and (edits[at][0] < starts[leaf + 1] + 2 if leaf + 1 < len(ends) else True):
            begin, end, new = edits[at]
            parts += [text[done:begin], new]
            done, at = end, at + 1
            while leaf + 1 < len(ends) and end > ends[leaf] - 1:
                leaf += 1
        region = "".join([*parts, text[done:ends[leaf]]])
        encoded += len(region)
        for changed in range(first, leaf + 1):
            node = size + changed
            change = (len(encoding.encode_ordinary(region)) if changed == first else 0) - tree[node]
            while node:
                tree[node] += change
                node //= 2
        leaf = min(leaf + 1, len(ends) - 1)
    return tree[1], encoded


def token_trees(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks_path: str | None = None) -> DataFrame:
    """(id, n_tokens, ends, tree) per document; a null text has no tokens."""
    path = ranks_path or default_ranks()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(path)
        for batch in batches:
            rows = [build_tree(text.as_py() or "", encoding) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([tree[1] for _, tree in rows], pa.int64()),
                                   pa.array([ends for ends, _ in rows], pa.list_(pa.int32())),
                                   pa.array([tree for _, tree in rows], pa.list_(pa.int32()))],
                                  [id_col, "n_tokens", "ends", "tree"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(build, f"`{id_col}` {kind}, n_tokens long, ends array<int>, tree array<int>")


def recount_edited(docs: DataFrame, trees: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   edits_col: str = "edits", ranks_path: str | None = None) -> DataFrame:
    """(id, n_characters, n_tokens, edited_tokens, encoded_characters) of documents with a list of edits.

    An edit has begin, end (characters of the original text, end exclusive) and text.  Documents without a tree are
    left out; ids must be unique.
    """
    path = ranks_path or default_ranks()

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(path)
        for batch in batches:
            out = []
            for row in range(batch.num_rows):
                text, edits, n, ends, tree = (column[row].as_py() for column in batch.columns[1:])
                text = text or ""
                changes = [(e["begin"], e["end"], e["text"] or "") for e in edits or []]
                out.append((len(text), n, *recount(text, ends, tree, changes, encoding)))
            columns = [pa.array(column, pa.int64()) for column in zip(*out, strict=True)] or [pa.array([], pa.int64())] * 4
            yield pa.record_batch([batch.column(0), *columns],
                                  [id_col, "n_characters", "n_tokens", "edited_tokens", "encoded_characters"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(id_col, text_col, F.col(edits_col)).join(trees, id_col)
            .mapInArrow(update, f"`{id_col}` {kind}, n_characters long, n_tokens long, edited_tokens long, encoded_characters long"))
