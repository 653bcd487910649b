"""Byte-level BPE: a fold of ranked merges over the bytes of each word.

Each step of the fold joins the adjacent pair of pieces of the lowest rank,
the leftmost one first, until no pair has a rank.  A heap holds the pairs that
have one, so a long word, such as encoded binary data, takes little more time
a byte than a short one.

Documents are encoded where they are: no text is shuffled and no table of
words is collected.  A task remembers the ids of the chunks it has met, since
most words occur again and again.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Callable
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tidemark.llm.batches import map_batches, texts
from tidemark.llm.chunks import ChunkCache

# What the vocabulary encodes separately.  Java's \s knows ASCII white space only, so it is written out.
SPACE = r"\x09-\x0D\x20\x85\xA0  -     　"
SPLIT = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)


def read_ranks(path: str) -> dict[bytes, int]:
    """The merge ranks of a ``.tiktoken`` file: lines of a base64 piece and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word, by folding the ranked merges over its bytes."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Where the piece that begins at a place ends, and where the one that ends there begins.
    # A place inside a piece points to the word's end, from where no piece goes on.
    ends, starts = [*range(1, size + 1), -1], [*range(-1, size)]
    pairs = [(ranks[pair], i, i + 2) for i in range(size - 1) if (pair := word[i : i + 2]) in ranks]
    heapify(pairs)
    while pairs:
        _, start, end = heappop(pairs)
        middle = ends[start]
        if ends[middle] != end:
            continue  # one of the two has been joined with another piece
        ends[start], starts[end], ends[middle] = end, start, size
        if start and (rank := ranks.get(word[starts[start] : end])) is not None:
            heappush(pairs, (rank, starts[start], end))
        if end < size and (rank := ranks.get(word[start : ends[end]])) is not None:
            heappush(pairs, (rank, start, ends[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start : ends[start]]])
        start = ends[start]
    return ids


def _encoder(ranks: dict[bytes, int], table_size: int) -> Callable[[str], bytes]:
    """Encodes texts, remembering the ids of up to ``table_size`` chunks and as many words."""
    split = regex.compile(SPLIT).findall
    # A chunk is a word with the marks and line breaks around it, so new chunks mostly hold known words.
    words = ChunkCache(lambda word: array("I", encode_word(word.encode(), ranks)).tobytes(), table_size)
    return ChunkCache(lambda chunk: b"".join(map(words.__getitem__, split(chunk))), table_size).text_ids


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], table_size: int = 500_000) -> DataFrame:
    """The ids of every text: ``doc_id`` and ``ids`` (binary, little-endian unsigned 32-bit integers).

    A null text counts as empty and has no ids.  Rows with the same
    ``doc_id`` are encoded one by one; other columns are left out.  A task
    remembers up to ``table_size`` chunks, which changes the time only.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode():
        text_ids = _encoder(shared.value, table_size)
        return lambda batch: {"doc_id": batch.column("doc_id"), "ids": list(map(text_ids, texts(batch.column("text"))))}

    return map_batches(docs.select("doc_id", "text"), "doc_id long, ids binary", encode)


def digest_documents(docs: DataFrame, ranks: dict[bytes, int], table_size: int = 500_000) -> DataFrame:
    """Encode every text, decode its ids by putting their binary pieces together, and digest both.

    The ids are as :func:`encode_documents` gives them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def digest():
        text_ids = _encoder(shared.value, table_size)
        piece = {rank: piece for piece, rank in shared.value.items()}.__getitem__

        def of_batch(batch: pa.RecordBatch) -> dict:
            ids = list(map(text_ids, texts(batch.column("text"))))
            decoded = (b"".join(map(piece, np.frombuffer(x, "<u4").tolist())) for x in ids)
            return {
                "doc_id": batch.column("doc_id"),
                "n_tokens": [len(x) // 4 for x in ids],
                "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(x).hexdigest() for x in decoded],
            }

        return of_batch

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_batches(docs.select("doc_id", "text"), schema, digest)
