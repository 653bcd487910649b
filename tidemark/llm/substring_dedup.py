"""Removal of passages that an earlier document holds, by hashes of word windows.

The reference of a document is all documents with a smaller id.  It is indexed
in blocks: every run of ``window`` words that begins anywhere in the corpus
goes, as a hash, to the block of its hash range, where the smallest document
id with that hash is found.  A factor is a run of windows that the
reference has, each in any earlier document, so matches that change from one
earlier document to another are not missed.  Shorter matches stay.

Windows travel packed by batch and block.  Repeats within a batch are settled
there, so a passage in a third of all documents adds one entry for each batch.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_batches, utf8

WINDOW = 13
BLOCK_BYTES = 16_000_000  # text bytes for each reference block
LEAST_BLOCKS = 64
PART_BYTES = 12_000_000
_WORD = re.compile(rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(words: list[bytes], window: int) -> np.ndarray:
    """A 64-bit hash for each run of ``window`` words."""
    n = len(words) - window + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(0)), np.uint64, len(words))
    total = np.zeros(n, np.uint64)
    for i in range(window):
        total = total * _FACTOR + each[i : i + n]
    total ^= total >> np.uint64(32)
    return total * _FACTOR


def factors(known: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Greedy factors as word ranges, from whether the reference has each window."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], known.astype(np.int8), [0]])))
    return [(int(a), int(b) + window - 1) for a, b in zip(edges[::2], edges[1::2])]


def _pack(hashes: np.ndarray, ids: np.ndarray) -> list[bytes]:
    """Hashes ordered by document, the documents, and how many hashes each has."""
    order = np.argsort(ids, kind="stable")
    documents, counts = np.unique(ids[order], return_counts=True)
    return [hashes[order].tobytes(), np.diff(documents, prepend=0).tobytes(), counts.astype(np.int32).tobytes()]


def _unpack(hashes: list[bytes], documents: list[bytes], counts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    ids = [np.repeat(np.cumsum(np.frombuffer(d, np.int64)), np.frombuffer(c, np.int32)) for d, c in zip(documents, counts)]
    return np.frombuffer(b"".join(hashes), np.uint64), np.concatenate(ids)


def _split_repeats(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by hash and id, and which entries have a smaller id at the same hash."""
    order = np.lexsort((ids, hashes))
    h, d = hashes[order], ids[order]
    starts = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]])) if len(h) else np.zeros(0, int)
    first = np.repeat(d[starts], np.diff(np.append(starts, len(h))))
    return order, d > first


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """For documents with repeats: ``doc_id`` and ``windows``, arrays of hashes that a smaller id has too."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(LEAST_BLOCKS, -(-size // BLOCK_BYTES))

    def index():
        def of_batch(batch):
            # Batches of long texts are indexed in parts, to bound the memory for windows.
            ids, texts = batch.column("doc_id").to_numpy(), utf8(batch.column("text"))
            part = np.cumsum([len(text) for text in texts]) // PART_BYTES
            for p in np.unique(part):
                rows = np.flatnonzero(part == p)
                yield of_part(ids[rows], texts[rows[0] : rows[-1] + 1])

        def of_part(doc_ids, texts):
            each = [np.unique(window_hashes(text.split(), window)) for text in texts]
            ids = np.repeat(doc_ids, [len(h) for h in each])
            hashes = np.concatenate([np.zeros(0, np.uint64), *each])
            order, known = _split_repeats(hashes, ids)
            hashes, ids = hashes[order], ids[order]
            block = ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
            bounds = np.searchsorted(block, np.arange(blocks + 1))
            rows = []
            for b in range(blocks):
                part = slice(bounds[b], bounds[b + 1])
                if bounds[b] < bounds[b + 1]:
                    h, d, k = hashes[part], ids[part], known[part]
                    rows.append((b, *_pack(h[~k], d[~k]), *_pack(h[k], d[k])))
            names = ("block", "new", "new_ids", "new_counts", "known", "known_ids", "known_counts")
            return dict(zip(names, map(list, zip(*rows)) if rows else [[]] * 7))

        return of_batch

    def find(table: pa.Table) -> pa.Table:
        columns = table.to_pydict()
        hashes, ids = _unpack(columns["new"], columns["new_ids"], columns["new_counts"])
        order, known = _split_repeats(hashes, ids)
        settled = _unpack(columns["known"], columns["known_ids"], columns["known_counts"])
        hashes = np.concatenate([hashes[order][known], settled[0]])
        ids = np.concatenate([ids[order][known], settled[1]])
        by_document = np.argsort(ids, kind="stable")
        documents, counts = np.unique(ids, return_counts=True)
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
        values = pa.array(hashes[by_document].view(np.int64))
        return pa.table({"doc_id": pa.array(documents, pa.int64()), "windows": pa.ListArray.from_arrays(offsets, values)})

    packed = map_batches(
        docs.where("doc_id IS NOT NULL").select("doc_id", "text"),
        "block int, new binary, new_ids binary, new_counts binary, known binary, known_ids binary, known_counts binary",
        index,
    )
    return packed.groupBy("block").applyInArrow(find, "doc_id long, windows array<long>")


def remove_repeats(docs: DataFrame, window: int = WINDOW, keep: Sequence[str] = ()) -> DataFrame:
    """Every document without the words of factors of at least ``window`` words.

    Returns ``doc_id``, ``text`` (what is left, with its white space),
    ``n_words``, ``n_removed`` and the columns named in ``keep``.  Windows are
    judged on the texts as given.  A null text stays null and has no words;
    rows with a null id neither lose words nor serve as reference; rows that
    share an id do not repeat each other.
    """
    found = repeated_windows(docs, window).groupBy("doc_id").agg(F.flatten(F.collect_list("windows")).alias("_windows"))
    rows = docs.select("doc_id", "text", *keep).join(found, "doc_id", "left")

    def cut():
        def of_text(text: bytes | None, known: np.ndarray) -> tuple[bytes | None, int, int]:
            words = (text or b"").split()
            if not len(known):
                return text, len(words), 0
            spans = factors(np.isin(window_hashes(words, window).view(np.int64), known), window)
            pieces, kept, at = _WORD.findall(text), [], 0
            for start, end in spans:
                kept += pieces[at:start]
                at = max(at, end)
            kept += pieces[at:]
            return b"".join(kept).strip() if spans else text, len(words), len(words) - len(kept)

        def of_batch(batch):
            windows = batch.column("_windows")
            known = [w.values.to_numpy() if w.is_valid else np.zeros(0, np.int64) for w in windows]
            rows = list(map(of_text, batch.column("text").cast(pa.binary()).to_pylist(), known))
            texts, n_words, n_removed = map(list, zip(*rows)) if rows else ([], [], [])
            return {c: batch.column(c) for c in ("doc_id", *keep)} | {
                "text": pa.array(texts, pa.binary()).cast(pa.string()),
                "n_words": n_words,
                "n_removed": n_removed,
            }

        return of_batch

    kinds = dict(docs.dtypes)
    kept = "".join(f", `{c}` {kinds[c]}" for c in keep)
    return map_batches(rows, f"doc_id long, text string, n_words long, n_removed long{kept}", cut)
