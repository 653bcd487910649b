"""Labels for training classifiers, bounded samples of them, and tables of scores."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_batches

FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for tests: one id of five, by checksum; a null id always is."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(True))


def sample_ids(rows: DataFrame, size: int) -> DataFrame:
    """Up to ``size`` rows with a ``doc_id``, spread evenly over the ids and the same on every run."""
    return rows.where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def training_labels(labels: DataFrame, column: str, size: int | None = None) -> DataFrame:
    """All or up to ``size`` labelled ids (``doc_id``, ``label``) outside the held-out fold; the greater of two labels counts."""
    usable = labels.where(F.col(column).isin(0, 1) & ~held_out())
    found = usable.groupBy("doc_id").agg(F.max(column).cast("int").alias("label"))
    return found if size is None else sample_ids(found, size)


def score_columns(rows: DataFrame, threshold: float, kept: Sequence[str]) -> DataFrame:
    """The columns ``kept`` with ``held_out``, ``score`` and ``predicted``."""
    return rows.select(
        *(f"`{c}`" for c in kept), held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def with_scores(
    docs: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], np.ndarray]], threshold: float, keep: Sequence[str]
) -> DataFrame:
    """The columns ``keep`` with ``held_out``, ``score`` and ``predicted``; ``make`` gives the scoring function of a task.

    A column of ``docs`` with one of these three names is left out.
    """
    kept = [c for c in keep if c not in ("held_out", "score", "predicted")]
    kinds = dict(docs.dtypes)

    def score():
        of_texts = make()
        return lambda batch: {c: batch.column(c) for c in kept} | {"score": of_texts(batch)}

    columns = list(dict.fromkeys([*kept, "doc_id", "text"]))
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in kept), "score double"])
    return score_columns(map_batches(docs.select(*(f"`{c}`" for c in columns)), schema, score), threshold, kept)
