"""Near-duplicate documents by SimHash, with links found through a vantage-point tree.

A tree node has a vantage fingerprint and a radius: fingerprints within the
radius go left, the others right.  By the triangle inequality, a fingerprint
can only have a neighbour on the other side if its own distance is close to
the radius.  The upper levels, built from a sample, deal all fingerprints out
to shards; those near a boundary also visit the shards beyond it.  Inside a
shard, distances to one more vantage point narrow each search.

Documents with equal fingerprints are one point of the tree, and a shard
returns links to one fingerprint of each of its groups, not all pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_batches, materialize, utf8
from tidemark.llm.components import connected_components

SHARD = 2048
SAMPLE = 65_536
_HASHES = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Majority of the bits of all shingles' hashes; ASCII letters count as lower case."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(len(words) - shingle_words + 1, 1)
    shingles = map(b" ".join, zip(*(words[i : i + n] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _HASHES):
        part = hashes[start : start + _HASHES].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``fingerprint`` (the 64 bits as a long); a text without words has all bits 0."""

    def compute():
        def of_batch(batch):
            found = [fingerprint(text, shingle_words) for text in utf8(batch.column("text"))]
            return {c: batch.column(c) for c in keep} | {"fingerprint": np.array(found, np.uint64).view(np.int64)}

        return of_batch

    kinds = dict(docs.dtypes)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), "fingerprint long"])
    return map_batches(docs.select(*(f"`{c}`" for c in dict.fromkeys([*keep, "text"]))), schema, compute)


class VantageTree:
    """The upper levels of the tree: shards are the leaves, numbered from the left."""

    def __init__(self, sample: np.ndarray, levels: int, seed: int = 7):
        self.levels = levels
        self.nodes: dict[tuple[int, int], tuple[np.uint64, int]] = {}
        self._build(sample, 0, 0, np.random.default_rng(seed))

    def _build(self, codes: np.ndarray, level: int, at: int, rng: np.random.Generator) -> None:
        if level == self.levels:
            return
        best = None
        for vantage in rng.choice(codes, min(16, len(codes)), replace=False) if len(codes) else [np.uint64(0)]:
            distance = np.bitwise_count(codes ^ vantage)
            radius = int(np.median(distance)) if len(codes) else 32
            # Few fingerprints near the boundary, and halves of a like size.
            near = np.abs(distance.astype(int) - radius - 0.5) < 2
            cost = near.mean() + 2 * abs((distance <= radius).mean() - 0.5) if len(codes) else 0.0
            if best is None or cost < best[0]:
                best = (cost, vantage, radius, distance <= radius)
        _, vantage, radius, left = best
        self.nodes[level, at] = (vantage, radius)
        self._build(codes[left], level + 1, 2 * at, rng)
        self._build(codes[~left], level + 1, 2 * at + 1, rng)

    def route(self, codes: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of codes and the shards they go to: their own, and later ones within reach."""
        positions, shards = [], []

        def descend(index: np.ndarray, home: np.ndarray, level: int, at: int) -> None:
            if not len(index):
                return
            if level == self.levels:
                positions.append(index)
                shards.append(np.full(len(index), at))
                return
            vantage, radius = self.nodes[level, at]
            distance = np.bitwise_count(codes[index] ^ vantage).astype(int)
            left = distance <= radius
            # Of two linked shards only the later one is visited.
            go_left = left | (~home & (distance - reach <= radius))
            go_right = ~left | (distance + reach > radius)
            descend(index[go_left], (home & left)[go_left], level + 1, 2 * at)
            descend(index[go_right], (home & ~left)[go_right], level + 1, 2 * at + 1)

        descend(np.arange(len(codes)), np.ones(len(codes), bool), 0, 0)
        return np.concatenate([np.zeros(0, int), *positions]), np.concatenate([np.zeros(0, int), *shards])


def link_shard(codes: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of a shard that have neighbours within reach, each with one code of its group."""
    codes = np.unique(codes)
    if not len(codes):
        return codes, codes
    distance = np.bitwise_count(codes ^ codes[0])
    order = np.argsort(distance, kind="stable")
    codes, distance = codes[order], distance[order].astype(int)
    low = np.searchsorted(distance, distance - reach)
    high = np.searchsorted(distance, distance + reach, side="right")
    group = np.full(len(codes), -1)
    for first in range(len(codes)):
        if group[first] >= 0:
            continue
        group[first], left = first, [first]
        while left:
            i = left.pop()
            part = slice(low[i], high[i])
            near = np.flatnonzero((np.bitwise_count(codes[part] ^ codes[i]) <= reach) & (group[part] < 0)) + low[i]
            group[near] = first
            left += near.tolist()
    linked = np.flatnonzero(group != np.arange(len(codes)))
    return codes[linked], codes[group[linked]]


def near_links(codes: DataFrame, reach: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``reach`` bits."""
    spark = codes.sparkSession
    n = codes.count()
    sample = codes.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).toPandas()["fingerprint"].to_numpy(np.int64)
    tree = spark.sparkContext.broadcast(VantageTree(sample.view(np.uint64), max(0, int(np.ceil(np.log2(max(n, 1) / SHARD))))))

    def deal():
        def of_batch(batch):
            values = batch.column("fingerprint").to_numpy()
            positions, shards = tree.value.route(values.view(np.uint64), reach)
            return {"shard": shards.astype(np.int32), "fingerprint": values[positions]}

        return of_batch

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = link_shard(rows["fingerprint"].to_numpy(np.int64).view(np.uint64), reach)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = map_batches(codes.select("fingerprint"), "shard int, fingerprint long", deal)
    return dealt.groupBy("shard").applyInPandas(link, "a long, b long")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``fingerprint``, ``component`` (a fingerprint) and ``component_id`` of every row."""
    coded = materialize(fingerprints(docs, shingle_words))
    codes = materialize(coded.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = connected_components(near_links(codes, max_bits)).withColumnRenamed("node", "fingerprint")
    placed = codes.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    return coded.join(placed.join(smallest, "component").select("fingerprint", "component", "component_id"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Documents are linked where their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest ``doc_id`` that links
    reach, the document's own included.  A null text counts as empty; empty
    texts have the fingerprint zero.  Rows with equal ids are all returned.  A
    null id is never the smallest.
    """
    return _grouped(docs, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of each group of near-duplicates, with the group's smallest ``doc_id``.

    Unrelated texts that share an id are in different groups, so a row is
    chosen by its id and its fingerprint.
    """
    rows = _grouped(docs, shingle_words, max_bits)
    first = rows.groupBy("component").agg(F.min(F.struct("doc_id", "fingerprint")).alias("first")).select("first.*")
    first = materialize(first)
    candidates = docs.join(first.select("doc_id").distinct(), "doc_id", "left_semi")
    chosen = fingerprints(candidates, shingle_words, docs.columns).join(first, ["doc_id", "fingerprint"], "left_semi")
    return chosen.dropDuplicates(["doc_id", "fingerprint"]).select(docs.columns)
