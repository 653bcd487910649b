"""Declarative data-quality rules compiled to DataFrame aggregates.

A rule selects violating rows (or values) and passes when there are none.
Checks only report; they never fail the job.  Row-level rules on one
relation (``not_null``, ``between``) are fused into a single aggregate
scan; key rules (``unique``, ``unique_combination``, ``accepted_values``)
each need one grouping.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT_SCHEMA = "rule_id string, relation string, status string, failures bigint"


@dataclass(frozen=True)
class Rule:
    """One data-quality assertion on one relation.

    ``check`` is ``not_null``, ``unique``, ``unique_combination``,
    ``accepted_values`` or ``between``.
    """

    check: str
    relation: str
    columns: tuple[str, ...]
    values: tuple[str, ...] = field(default=())
    min_value: float | None = None
    max_value: float | None = None
    strictly: bool = False

    @property
    def rule_id(self) -> str:
        return f"{self.check}:{self.relation}:{','.join(self.columns)}"


# ----------------------------------------------------------- detail checks


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, failures``: rows where each column is null, in one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in columns])
    return counts.select(F.inline(pairs))


def duplicate_keys(df: DataFrame, columns: Sequence[str], count_alias: str = "row_count") -> DataFrame:
    """Key combinations on two or more rows; nulls group together."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_alias)).where(F.col(count_alias) > 1)


def repeated_values(df: DataFrame, column: str, count_alias: str = "row_count") -> DataFrame:
    """Non-null values of one column found on two or more rows."""
    return duplicate_keys(df.where(F.col(column).isNotNull()), [column], count_alias)


def values_outside(df: DataFrame, column: str, accepted: Sequence[str], count_alias: str = "row_count") -> DataFrame:
    """Distinct non-null values outside ``accepted`` (exact match), with row counts."""
    outside = df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
    return outside.groupBy(column).agg(F.count(F.lit(1)).alias(count_alias))


def out_of_bounds(
    value: Column, min_value: float | None = None, max_value: float | None = None, strictly: bool = False
) -> Column:
    """Predicate for a non-null value outside the optional bounds (nulls pass)."""
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ~((value > min_value) if strictly else (value >= min_value))
    if max_value is not None:
        bad = bad | ~((value < max_value) if strictly else (value <= max_value))
    return value.isNotNull() & bad


def bounds_summary(
    df: DataFrame, column: str, min_value: float | None = 0.0, max_value: float | None = None, strictly: bool = True
) -> DataFrame:
    """One row: ``failures`` (values outside bounds) and ``checked`` (non-null values)."""
    value = F.col(column)
    return df.agg(
        F.count_if(out_of_bounds(value, min_value, max_value, strictly)).alias("failures"),
        F.count(value).alias("checked"),
    )


# ------------------------------------------------------------- rule suite


def _row_level(relation: str, df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    exprs = []
    for i, rule in enumerate(rules):
        col = F.col(rule.columns[0])
        if rule.check == "not_null":
            bad = col.isNull()
        else:
            bad = out_of_bounds(col, rule.min_value, rule.max_value, rule.strictly)
        exprs.append(F.count_if(bad).alias(f"r{i}"))
    counts = df.agg(*exprs)
    rows = F.array(
        *[F.struct(F.lit(r.rule_id).alias("rule_id"), F.col(f"r{i}").alias("failures")) for i, r in enumerate(rules)]
    )
    return counts.select(F.inline(rows)).withColumn("relation", F.lit(relation))


def _key_level(relation: str, df: DataFrame, rule: Rule) -> DataFrame:
    if rule.check == "unique":
        bad = repeated_values(df, rule.columns[0])
    elif rule.check == "unique_combination":
        bad = duplicate_keys(df, rule.columns)
    elif rule.check == "accepted_values":
        bad = values_outside(df, rule.columns[0], rule.values)
    else:
        raise ValueError(f"unknown check {rule.check!r}")
    return bad.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(rule.rule_id).alias("rule_id"), "failures", F.lit(relation).alias("relation")
    )


def evaluate_rules(relations: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """``rule_id, relation, status, failures`` for every rule, in rule order."""
    parts = []
    order = {r.rule_id: i for i, r in enumerate(rules)}
    for relation in dict.fromkeys(r.relation for r in rules):
        df = relations[relation]
        mine = [r for r in rules if r.relation == relation]
        row_rules = [r for r in mine if r.check in ("not_null", "between")]
        if row_rules:
            parts.append(_row_level(relation, df, row_rules))
        parts.extend(_key_level(relation, df, r) for r in mine if r.check not in ("not_null", "between"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rank = F.create_map(*[x for rid, i in order.items() for x in (F.lit(rid), F.lit(i))])
    return (
        out.select(
            "rule_id",
            "relation",
            F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
            F.col("failures").cast("bigint").alias("failures"),
            rank[F.col("rule_id")].alias("_rank"),
        )
        .orderBy("_rank")
        .drop("_rank")
    )
