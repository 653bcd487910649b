"""Helpers for work on Arrow batches of a DataFrame."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.plans.storage import checkpoint_root


def texts(column: pa.Array) -> list[str]:
    """A text column as strings, null read as empty."""
    return ["" if text is None else text for text in column.to_pylist()]


def utf8(column: pa.Array) -> list[bytes]:
    """A text column as UTF-8 bytes, null read as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def map_batches(df: DataFrame, schema: str, make: Callable[[], Callable[[pa.RecordBatch], Iterable[dict] | dict]]) -> DataFrame:
    """Apply a function to every Arrow batch.

    ``make`` runs once for each task and returns the function, so models and
    caches are set up once.  The function returns the columns of its result
    by name, or yields several such results.
    """
    fields = df.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(fields)
        apply = make()
        for batch in batches:
            found = apply(batch)
            for columns in [found] if isinstance(found, dict) else found:
                arrays = [
                    columns[f.name] if isinstance(columns[f.name], pa.Array) else pa.array(columns[f.name], f.type)
                    for f in target
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema=target)

    return df.mapInArrow(run, schema)


def materialize(df: DataFrame) -> DataFrame:
    """Write rows once to the session's shared checkpoint folder and read them back.

    Executors that are lost later cost no recomputation, and branches that
    read the result do not compute it again.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
