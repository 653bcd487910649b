"""Whitening of vectors: projections on their principal components, each with variance one.

Sums and covariance are gathered over all distinct vectors by Spark; only
they, whose size depends on the number of dimensions and not of vectors, reach
one machine, where the leading components are found.  These are then
broadcast, and every vector is projected where it lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_batches, materialize
from tidemark.llm.eigen import EPS, leading_eigenvectors
from tidemark.llm.vectors import as_matrix, is_finite

LARGEST = 2.0**53


def whole_components(vectors: DataFrame, column: str, factor: int, offset: int) -> DataFrame:
    """Add ``x``: each component times ``factor``, rounded down, plus ``offset``.

    Rows whose vector is null, holds null, NaN or infinite components, or
    components beyond exact whole numbers (2**53), are left out.
    """
    small = F.expr(f"forall(`{column}`, c -> abs(double(c)) < {LARGEST / factor!r}D)")
    return vectors.where(is_finite(f"`{column}`")).where(small).withColumn(
        "x", F.expr(f"transform(`{column}`, c -> floor({factor} * double(c)) + {offset}L)")
    )


def _covariance(fit: DataFrame, n: int, width: int, centred: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """Covariance with divisor ``n`` of what ``centred`` makes of the vectors."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = centred(batch.column("x"))
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"i": np.arange(width, dtype=np.int32), "sums": list(total)})

    parts = fit.select("x").mapInArrow(gather, "i int, sums array<double>")
    cells = parts.select("i", F.posexplode("sums").alias("j", "value")).groupBy("i", "j").agg(F.sum("value").alias("value"))
    out = np.zeros((width, width))
    for i, j, value in cells.toPandas().itertuples(index=False):
        out[i, j] = value / n
    return (out + out.T) / 2


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """``vec_id``, ``component`` (from 1), ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    ``vectors`` has ``vec_id`` and ``x``, an array of whole numbers.  Mean and
    covariance count every distinct ``x`` once; there are ``n``.
    ``deviation`` is the sum of (n x - sums)**2 over the dimensions, null if
    beyond a long.  ``explained`` is the component's share of the variance.
    ``identity_error`` is how far the covariance of all projections is from
    the identity, measured over the same vectors.

    Shorter vectors end in the offset-free value zero.  Components without
    variance cannot be whitened and are left out, so vectors that are all
    alike, or no vectors, give no rows.  Repeated rows are all returned.
    """
    spark = vectors.sparkSession
    vectors = materialize(vectors.select("vec_id", "x"))
    fit = materialize(vectors.groupBy("x").agg(F.count("*").alias("copies")).select("x"))
    sums = dict(
        fit.select(F.posexplode("x").alias("i", "value")).groupBy("i").agg(F.sum(F.col("value").cast("decimal(38,0)"))).toPandas().itertuples(index=False)
    )
    n, width = fit.count(), len(sums)
    total = [int(sums[i]) for i in range(width)]
    centre = np.array([s // n for s in total], np.int64)
    rest = np.array([s - n * (s // n) for s in total], np.int64)

    def centred(column: pa.Array) -> np.ndarray:
        # Whole numbers are subtracted first, so that large means cost no digits.
        return (as_matrix(column, width, np.int64) - centre) - rest / max(n, 1)

    covariance = _covariance(fit, n, width, centred)
    variance = float(np.trace(covariance))
    values, axes = leading_eigenvectors(covariance, min(components, width)) if width else (np.zeros(0), np.zeros((0, 0)))
    real = values > max(width, 1) * 8 * EPS * variance
    values, projection = values[real], axes[:, real] / np.sqrt(values[real])
    count = len(values)
    shared = spark.sparkContext.broadcast(projection)
    error = float(np.abs(_covariance(fit, n, count, lambda column: centred(column) @ shared.value) - np.eye(count)).max()) if count else 0.0

    def deviations(column: pa.Array) -> list[int | None]:
        apart = as_matrix(column, width, np.int64) - centre
        if n * (float(np.abs(apart).max(initial=0)) + 1) * np.sqrt(width) < 2.0**31:
            return ((n * apart - rest) ** 2).sum(axis=1).tolist()
        exact = ((n * apart.astype(object) - rest.astype(object)) ** 2).sum(axis=1)
        return [int(d) if d < 2**63 else None for d in exact]

    def project():
        share = values / variance

        def of_batch(batch: pa.RecordBatch) -> dict:
            rows = len(batch)
            each = np.repeat(np.arange(rows), count)
            return {
                "vec_id": batch.column("vec_id").take(pa.array(each)),
                "component": np.tile(np.arange(1, count + 1, dtype=np.int32), rows),
                "n": np.full(rows * count, n),
                "deviation": pa.array(deviations(batch.column("x")), pa.int64()).take(pa.array(each)),
                "whitened": (centred(batch.column("x")) @ shared.value).ravel(),
                "explained": np.tile(share, rows),
                "identity_error": np.full(rows * count, error),
            }

        return of_batch

    kind = dict(vectors.dtypes)["vec_id"]
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return map_batches(vectors, schema, project)
