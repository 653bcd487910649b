"""Exact top-k search by inner product, pruned with segment statistics.

Vectors of integers are cut into segments.  From the means and deviations of
two vectors' segments follows a lower bound of their distance, and with their
lengths an upper bound of their inner product.  Coarse segments rule out
candidates first, fine segments more of the rest, and the survivors get exact
scores.  Bounds are loosened by more than rounding can amount to, so that the
result is exact.

Queries and candidates are stored once, in blocks of rows, and every candidate
block is read against every query block.  So no vector is shuffled for a
meeting.  A task keeps the best k of each of its queries from block to block,
which are also what the next block's bounds have to reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import materialize
from tidemark.llm.vectors import as_matrix, is_finite

QUERIES, CANDIDATES = 8192, 16384
COARSE, FINE = 4, 16
# Queries and candidates compared at a time, so that their scores fit in a processor's cache.
TILE = 256, 2048
NONE = np.iinfo(np.int64).min


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of the segments, scaled so that products bound inner products."""
    parts = np.array_split(vectors, min(segments, max(1, vectors.shape[1])), axis=1)
    columns = []
    for part in parts:
        scale = np.sqrt(part.shape[1])
        columns += [part.mean(axis=1) * scale, part.std(axis=1) * scale]
    return np.stack(columns, axis=1).astype(np.float32)


class Best:
    """The k best candidates so far of each query of a block; ``NONE`` is the score of a free place."""

    def __init__(self, query_ids: np.ndarray, k: int):
        self.query_ids = query_ids
        self.scores = np.full((len(query_ids), k), NONE)
        self.ids = np.full((len(query_ids), k), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates, given with the row of their query, into the best."""
        k = self.ids.shape[1]
        changed = np.unique(rows)
        rows = np.concatenate([np.repeat(changed, k), rows])
        ids = np.concatenate([self.ids[changed].ravel(), ids])
        scores = np.concatenate([self.scores[changed].ravel(), scores])
        order = np.lexsort((ids, ~scores, rows))  # ~ turns the order of integers round without overflow
        firsts = np.searchsorted(rows[order], changed)
        kept = order[firsts[:, None] + np.arange(k)]
        self.ids[changed], self.scores[changed] = ids[kept], scores[kept]

    def search(self, q: np.ndarray, x: np.ndarray, x_ids: np.ndarray) -> None:
        """Compare all queries ``q`` with the candidates ``x``."""
        largest = float(np.abs(q).max(initial=0)) * float(np.abs(x).max(initial=0)) * max(q.shape[1], 1)
        # Integer sums under 2**24 are exact in floats and under 2**53 in doubles; larger ones are summed as Python integers.
        number = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else object
        slack = 1e-5 * np.linalg.norm(q, axis=1) * np.linalg.norm(x, axis=1).max(initial=0) + 1e-3
        levels = [(_statistics(q, n), _statistics(x, n)) for n in (COARSE, FINE)]
        if number is object:
            q, x = (np.array([[int(c) for c in row] for row in m.tolist()], dtype=object).reshape(m.shape) for m in (q, x))
        else:
            q, x = q.astype(number), x.astype(number)
        start, width = 0, 64  # few candidates at first, which give later ones a score to reach
        while start < len(x):
            for top in range(0, len(q), TILE[0]):
                rows = slice(top, top + TILE[0])
                least = self.scores[rows, -1]
                reach = np.float32(least - slack[rows])[:, None]
                left = np.arange(start, min(start + width, len(x)))
                for of_q, of_x in levels:
                    left = left[(of_q[rows] @ of_x[left].T >= reach).any(axis=0)]
                if not left.size:
                    continue
                scores = q[rows] @ x[left].T
                row, column = np.divmod(np.flatnonzero(scores >= least.astype(number)[:, None]), len(left))
                found, ids = scores[row, column].astype(np.int64), x_ids[left[column]]
                better = (found > least[row]) | (ids < self.ids[rows, -1][row])
                better &= ids != self.query_ids[rows][row]
                if better.any():
                    self.add(top + row[better], ids[better], found[better])
            start, width = start + width, min(4 * width, TILE[1])

    def columns(self) -> dict[str, np.ndarray]:
        row, place = np.nonzero(self.scores != NONE)
        return {"query_id": self.query_ids[row], "vec_id": self.ids[row, place], "score": self.scores[row, place]}


def _blocks(vectors: DataFrame, count: int, number: str, name: str) -> DataFrame:
    """The vectors in ``count`` rows of some thousand each, stored; of rows with one id the greatest vector."""
    dealt = vectors.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(name),
        "vec_id",
        F.col("vector").cast(f"array<{number}>").alias("vector"),
    )
    single = dealt.repartition(count, name).groupBy(name, "vec_id").agg(F.max("vector").alias("vector"))
    rows = single.groupBy(name).agg(F.sort_array(F.collect_list(F.struct("vec_id", "vector"))).alias("rows"))
    return materialize(rows.select(name, F.col("rows.vec_id").alias(f"{name}_ids"), F.col("rows.vector").alias(f"{name}_vectors")))


def top_k(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """The k best other vectors of every query vector.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers as
    doubles; ``is_query`` is a SQL condition on ``vec_id``.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.  Rows with a null
    ``vec_id``, a null vector or a null, NaN or infinite component take no
    part.  A shorter vector counts as ending in zeros.  Rows that share a
    ``vec_id`` are one vector, the greatest of them.  Ties go to smaller ids.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & is_finite("vector"))
    n, queries, width, largest = usable.agg(
        F.count("*"),
        F.count_if(F.expr(is_query)),
        F.coalesce(F.max(F.size("vector")), F.lit(0)),
        F.coalesce(F.max(F.array_max(F.transform("vector", F.abs))), F.lit(0.0)),
    ).first()
    number = "smallint" if largest < 2**15 else "double"
    # Small tables are dealt to all cores.
    count = max(-(-n // CANDIDATES), min(-(-n // 1024), vectors.sparkSession.sparkContext.defaultParallelism), 1)
    candidates = _blocks(usable, count, number, "candidates")
    asked = _blocks(usable.where(is_query), -(-queries // QUERIES) or 1, number, "queries")
    # Each task reads some blocks of either side from storage.
    meetings = candidates.join(asked.hint("shuffle_replicate_nl"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, Best] = {}
        for batch in batches:
            for i, block in enumerate(batch.column("queries").to_pylist()):
                q_ids, q, x_ids, x = (
                    batch.column(name)[i].values for name in ("queries_ids", "queries_vectors", "candidates_ids", "candidates_vectors")
                )
                if block not in best:
                    best[block] = Best(q_ids.to_numpy().copy(), k)
                best[block].search(as_matrix(q, width), as_matrix(x, width), x_ids.to_numpy())
        for found in best.values():
            yield pa.RecordBatch.from_pydict(found.columns())

    found = meetings.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def scaled_components(embeddings: DataFrame, factor: int = 256) -> DataFrame:
    """Embeddings with each component multiplied and rounded down to a whole number.

    The result stays a double, as a component may be null or not finite.
    """
    return embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.expr(f"transform(embedding, x -> CASE WHEN abs(double(x)) < 9e15 THEN double(floor({factor} * double(x))) ELSE {factor} * double(x) END)").alias("vector"),
    )
