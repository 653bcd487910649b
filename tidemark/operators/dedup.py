"""Key-based de-duplication.

Two flavours:

* :func:`keep_one_per_key` keeps exactly one whole row per key.  The winner
  is fixed by an explicit tie-break order (ascending, nulls last), so the
  result does not depend on input order or partitioning.  ``dropDuplicates``
  is not used because its survivor is not reproducible.
* :func:`keep_latest_rows` keeps *every* row carrying the greatest value of
  an ordering column within its key (repeats included), as landing-time
  selection needs.  It is a rank limited to 1, which Spark applies to each
  task's rows before the shuffle: a key with very many rows (intraday
  snapshots of one index fund, say) sends only its newest on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    tie_break: Sequence[str],
    cluster_by: Sequence[str] | None = None,
) -> DataFrame:
    """One whole row per ``keys``, the first by ``tie_break`` ascending, nulls last.

    ``cluster_by`` (a subset of ``keys``) hash-partitions the input on those
    columns first.  A following window partitioned by the same columns then
    reuses that shuffle, which is how the price models get by with one
    exchange for de-duplication and the per-ticker windows together.
    """
    keys = list(keys)
    if cluster_by:
        df = df.repartition(*cluster_by)
        keys = list(cluster_by) + [k for k in keys if k not in cluster_by]
    order = [F.col(c).asc_nulls_last() for c in tie_break]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def keep_latest_rows(df: DataFrame, keys: Sequence[str], order: str = "landed_at") -> DataFrame:
    """All rows whose ``order`` equals the greatest ``order`` of their key; rows without one are left out."""
    newest = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    ranked = df.where(F.col(order).isNotNull()).withColumn("_rank", F.rank().over(newest))
    return ranked.where(F.col("_rank") == 1).drop("_rank")
