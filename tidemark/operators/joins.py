"""Joins: dimension enrichment, date alignment, latest-date rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in bytes of its string payload, that is shipped to every
# executor.  Beyond it the join falls back to a shuffle join.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def measured_broadcast(dim: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``dim`` only when its measured size is below ``max_bytes``.

    The size is measured with one aggregate over the (small) dimension: the
    row count times a fixed per-row overhead plus the byte length of every
    string column.  Larger dimensions are returned unhinted, and Catalyst
    plans a sort-merge join (or adaptive execution re-plans at run time).
    """
    strings = [f.name for f in dim.schema.fields if f.dataType.simpleString() == "string"]
    width = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in strings), F.lit(0))
    measured = dim.agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(width), F.lit(0)).alias("b")
    ).first()
    size = measured["n"] * (16 + 8 * len(dim.columns)) + measured["b"]
    return F.broadcast(dim) if size <= max_bytes else dim


def one_row_per_key(dim: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Collapse a dimension to one row per key, taking all attributes from one row.

    The smallest attribute tuple wins, so the choice is reproducible and
    attributes are never mixed across rows.
    """
    picked = F.min(F.struct(*attributes)).alias("_row")
    return dim.groupBy(key).agg(picked).select(key, *[F.col(f"_row.{a}").alias(a) for a in attributes])


def enrich_with_dimension(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    attributes: Sequence[str],
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Left join that adds ``attributes``; unknown keys keep nulls, rows never repeat.

    The dimension is reduced to one row per key first (a duplicated key
    would otherwise multiply fact rows), then broadcast if its measured size
    allows.
    """
    unique_dim = one_row_per_key(dim, key, attributes)
    return facts.join(measured_broadcast(unique_dim, max_broadcast_bytes), key, "left")


def align_on_key(left: DataFrame, right: DataFrame, key: str = "date") -> DataFrame:
    """Inner equi-join on the exact key value (timestamps must match exactly)."""
    return left.join(right, key, "inner")


def rows_at_latest(df: DataFrame, order: str = "date") -> DataFrame:
    """Rows whose ``order`` equals the table-wide greatest value.

    The right side is the one-row global maximum, so broadcasting it is
    bounded by construction.
    """
    latest = df.agg(F.max(order).alias(order))
    return df.join(F.broadcast(latest), order, "left_semi")

