"""Near-duplicate vectors: all pairs of a label whose cosine reaches a threshold.

The cosine of two unit vectors fixes their squared distance.  Rotated vectors
are split into blocks of dimensions.  Each block may use up its share of the
distance; in at least one block a pair of duplicates must stay within it.  So
each block is joined on its own, by ranges along its widest axis, and pairs
that fit are checked in full.  A pair is counted in the first block that finds
it, where both vectors are at hand, so pairs themselves are never moved.

One vector may have copies without number.  A sample shows where many vectors
lie close around one centre.  All within half the threshold's angle are linked
with each other; if nothing else comes near, such a ball is settled by its
size.  The sample decides about speed alone, never about links.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_batches, materialize
from tidemark.llm.components import connected_components
from tidemark.llm.vectors import as_matrix, is_finite

BLOCKS = 4
PACK = 1024
SAMPLE = 4096
CROWD = 8
PAIRS = 1 << 16
_SLACK = 1e-9


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors scaled to length one; a zero vector stays zero."""
    rows = as_matrix(column, width)
    for size in (lambda r: np.abs(r).max(axis=1, initial=0), lambda r: np.linalg.norm(r, axis=1)):
        length = size(rows)[:, None]
        rows = np.divide(rows, length, out=np.zeros_like(rows), where=length > 0)
    return rows


@dataclass
class Layout:
    """How vectors are rotated and split, and the centres of crowded balls."""

    least: float
    rotation: np.ndarray
    starts: np.ndarray
    centres: np.ndarray
    labels: list[str]

    @classmethod
    def fit(cls, vectors: np.ndarray, labels: np.ndarray, least: float) -> Layout:
        width = vectors.shape[1]
        _, axes = np.linalg.eigh(vectors.T @ vectors)
        blocks = min(BLOCKS, width)
        # The widest axes are dealt out, so that each block begins with one.
        dealt = [np.arange(width)[::-1][b::blocks] for b in range(blocks)]
        starts = np.cumsum([0, *map(len, dealt)])
        centres, names = [], []
        for label in np.unique(labels):
            rows = vectors[labels == label]
            near = rows @ rows.T >= least
            while len(rows) and (crowd := near.sum(axis=1)).max() >= CROWD:
                members = near[crowd.argmax()]
                centre = rows[members].mean(axis=0)
                centres.append(centre / np.linalg.norm(centre))
                names.append(label)
                rows, near = rows[~members], near[~members][:, ~members]
        return cls(least, axes[:, np.concatenate(dealt)], starts, np.array(centres).reshape(-1, width), names)

    def budget(self, block: int) -> float:
        """The squared distance that one block may use."""
        return (2 - 2 * self.least) * (self.starts[block + 1] - self.starts[block]) / self.starts[-1] + _SLACK

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        # Sums in a fixed order, so that all tasks agree in which block a pair is found first.
        return np.einsum("nd,dk->nk", vectors, self.rotation)

    def balls(self, vectors: np.ndarray, labels: list[str]) -> tuple[np.ndarray, list[list[int]]]:
        """The ball that each vector lies in (or -1), and the other balls that it could have links into."""
        angle = np.arccos(self.least)
        codes = {label: i for i, label in enumerate(dict.fromkeys(self.labels))}
        same = np.array([codes.get(label, -1) for label in labels])[:, None] == np.array([codes[label] for label in self.labels])
        cosines = np.where(same, vectors @ self.centres.T, -2)
        home = cosines.argmax(axis=1)
        home[cosines.max(axis=1) < np.cos(angle / 2) + _SLACK] = -1
        reach = np.cos(min(1.5 * angle, np.pi)) - _SLACK
        near = (cosines >= reach) & (np.arange(len(self.labels)) != home[:, None])
        return home, [np.flatnonzero(row).tolist() for row in near]

    def visits(self, vectors: np.ndarray) -> list[list[dict]]:
        """The ranges of each block that a vector belongs to, and those before it that it may have links into."""
        found = [[] for _ in vectors]
        rotated = self.rotated(vectors)
        for block, start in enumerate(self.starts[:-1]):
            reach = np.sqrt(self.budget(block))
            place = rotated[:, start] / (2 * reach)
            for row, at, low in zip(found, np.floor(place).astype(int), np.floor(place - 0.5 - _SLACK).astype(int)):
                row.append({"block": block, "range": at, "guest": False})
                if low < at:
                    row.append({"block": block, "range": at - 1, "guest": True})
        return found

    def links(self, vectors: np.ndarray, block: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Linked pairs between two sets of rows that no earlier block finds."""
        rotated = self.rotated(vectors)
        part = rotated[:, self.starts[block] : self.starts[block + 1]]
        size = (part**2).sum(axis=1)
        close = size[left][:, None] + size[right] - 2 * part[left] @ part[right].T <= self.budget(block) + _SLACK
        found = np.nonzero(close)
        a, b = left[found[0]], right[found[1]]
        kept = []
        for start in range(0, len(a), PAIRS):
            i, j = a[start : start + PAIRS], b[start : start + PAIRS]
            apart = np.add.reduceat((rotated[i] - rotated[j]) ** 2, self.starts[:-1], axis=1)
            fits = apart <= [self.budget(k) for k in range(len(self.starts) - 1)]
            first = fits.any(axis=1) & (fits.argmax(axis=1) == block)
            i, j = i[first], j[first]
            kept.append(np.stack([i, j])[:, np.einsum("nd,nd->n", vectors[i], vectors[j]) >= self.least])
        return tuple(np.concatenate([np.zeros((2, 0), int), *kept], axis=1))


def _groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first row that links reach from each row."""
    first = np.arange(n)
    while True:
        low = np.minimum(first[a], first[b])
        new = first.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == first).all():
            return first
        first = new


def near_duplicate_vectors(table: DataFrame, vector: str, label: str, least: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Two vectors are linked if their labels are equal and their cosine is
    ``least`` or more.  ``component_id`` is the smallest ``vec_id`` that links
    reach, and ``kept`` marks the vector that has it.  Null and zero vectors,
    vectors with null, NaN or infinite components and vectors without a label
    have no links.  Shorter vectors end in zeros.  Rows that share a
    ``vec_id`` are vectors of their own.
    """
    spark = table.sparkSession
    rows = table.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col(f"`{label}`").cast("string").alias("label"),
        F.when(is_finite(f"`{vector}`") & F.col(f"`{label}`").isNotNull(), F.col(f"`{vector}`")).alias("vector"),
    )
    n, width = rows.agg(F.count("vector"), F.max(F.size("vector"))).first()
    if not n or width < 1:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = rows.where("vector IS NOT NULL").sample(min(1.0, SAMPLE / n), seed=1).toArrow()
    layout = spark.sparkContext.broadcast(
        Layout.fit(unit_rows(sample["vector"].combine_chunks(), width), np.array(sample["label"].to_pylist(), object).astype(str), least)
    )

    def place():
        def of_batch(batch: pa.RecordBatch) -> dict:
            there = np.flatnonzero(batch.column("vector").is_valid())
            vectors = unit_rows(batch.column("vector").take(pa.array(there)), width)
            labels = batch.column("label").take(pa.array(there)).to_pylist()
            some = vectors.any(axis=1)
            balls, near, visits = np.full(len(batch), -1), [[]] * len(batch), [[]] * len(batch)
            if len(layout.value.labels):
                home, others = layout.value.balls(vectors, labels)
                balls[there[some]] = home[some]
                for i in np.flatnonzero(some):
                    near[there[i]] = others[i]
            for i, visit in zip(there[some], layout.value.visits(vectors[some])):
                visits[i] = visit
            kept = {c: batch.column(c) for c in ("vec_id", "row", "label", "vector")}
            return kept | {"ball": balls.astype(np.int32), "near": near, "visits": visits}

        return of_batch

    kind = dict(rows.dtypes)["vector"]
    schema = f"vec_id long, row long, label string, vector {kind}, ball int, near array<int>, visits array<struct<block:int,range:int,guest:boolean>>"
    placed = materialize(map_batches(rows.withColumn("row", F.monotonically_increasing_id()), schema, place))

    # At most SAMPLE / CROWD balls.
    open_balls = [r[0] for r in placed.select(F.explode("near")).distinct().collect()]
    balls = placed.where(F.col("ball") >= 0).groupBy("ball").agg((F.count("*") - 1).alias("ball_links"), F.min("vec_id").alias("ball_id"))
    settled = balls.where(~F.col("ball").isin(open_balls))
    unsettled = placed.where((F.col("ball") < 0) | F.col("ball").isin(open_balls))

    met = unsettled.select("vec_id", "row", "label", "vector", F.inline("visits"))
    keys = ["label", "block", "range"]
    packs = met.groupBy(*keys).agg(F.ceil(F.count("*") / PACK).cast("int").alias("packs"))
    slot = F.pmod(F.xxhash64("row"), F.col("packs")).cast("int")
    dealt = (
        met.join(packs, keys).withColumn("pack", slot)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("packs") - 1)))
        .select("vec_id", "row", "vector", "guest", "pack", *keys, F.least("pack", "other").alias("low"), F.greatest("pack", "other").alias("high"))
    )

    def link(group: pa.Table) -> pa.Table:
        block, low, high = (group[c][0].as_py() for c in ("block", "low", "high"))
        pack, guest = (group[c].to_numpy() for c in ("pack", "guest"))
        vectors = unit_rows(group["vector"].combine_chunks(), width)
        homes, guests = ([np.flatnonzero((pack == p) & (guest == g)) for p in (low, high)] for g in (False, True))
        meetings = [(homes[0], homes[1]), (homes[0], guests[1])] + ([(homes[1], guests[0])] if low < high else [])
        found = [layout.value.links(vectors, block, *sides) for sides in meetings]
        if low == high:  # every pair of one pack was met twice
            a, b = found[0]
            found[0] = (a[a < b], b[a < b])
        a, b = (np.concatenate(side) for side in zip(*found))
        links = np.bincount(np.concatenate([a, b]), minlength=len(vectors))
        first, some = _groups(len(vectors), a, b), np.flatnonzero(links)
        ids, numbers = group["vec_id"].to_numpy(), group["row"].to_numpy()
        return pa.table(
            {"vec_id": ids[some], "row": numbers[some], "links": links[some], "to_id": ids[first[some]], "to_row": numbers[first[some]]}
        )

    linked = materialize(
        dealt.groupBy(*keys, "low", "high").applyInArrow(link, "vec_id long, row long, links long, to_id long, to_row long")
    )
    # Nodes begin with the id, so the smallest node of a component has its smallest id.
    node = lambda vec_id, row: F.struct(F.col(vec_id).alias("vec_id"), F.col(row).alias("row"))
    components = connected_components(linked.select(node("vec_id", "row").alias("from"), node("to_id", "to_row").alias("to")))
    counts = linked.groupBy("row").agg(F.sum("links").alias("links"))
    of_row = components.select(F.col("node.row").alias("row"), F.col("component.vec_id").alias("first_id"))
    component = F.coalesce("ball_id", "first_id", "vec_id")
    return (
        placed.select("vec_id", "row", "ball")
        .join(F.broadcast(settled), "ball", "left")
        .join(counts.join(of_row, "row"), "row", "left")
        .select(
            "vec_id",
            F.coalesce("ball_links", "links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
        )
    )
