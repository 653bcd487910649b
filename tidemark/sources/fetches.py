"""Choosing the latest landed fetch of each source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_fetch_per_key(fetches: DataFrame, keys: list[str], order: str = "landed_at") -> DataFrame:
    """One fetch per key: the one with the greatest ``order`` value.

    Fetches tied on ``order`` are settled by a hash of the payload, so the
    pick is reproducible and every job that asks gets the same fetch.

    The large payloads are never shuffled to find the winner: the winner is
    chosen on the narrow ``(keys, order, hash)`` projection with partial
    aggregation, then the payload rows are kept by a semi join.  Only the
    winning fetches (one per key) reach the final de-duplication.
    """
    tagged = fetches.withColumn("_tie", F.xxhash64("payload"))
    best = (
        tagged.select(*keys, order, "_tie")
        .groupBy(*keys)
        .agg(F.max(F.struct(order, "_tie")).alias("_best"))
        .select(*keys, F.col(f"_best.{order}").alias(order), F.col("_best._tie").alias("_tie"))
    )
    picked = tagged.join(best, [*keys, order, "_tie"], "left_semi")
    # Identical (key, time, payload) fetches are interchangeable.
    return picked.dropDuplicates([*keys, order, "_tie"]).drop("_tie")
