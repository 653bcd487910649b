"""Publishing jobs: bronze refresh, dimension load, layer publication, full refresh, report.

The full refresh runs the layers in a fixed order and evaluates the quality
rules of each relation right after it is written.  With
``on_failure="stop"`` a relation is skipped when a rule failed on any
relation it depends on; with ``"continue"`` everything is built.  Rule
outcomes are tiny (one row per rule), so they are brought to the driver to
steer the run; data never is.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.quality import evaluate_rules, repeated_values
from tidemark.operators import reporting
from tidemark.plans import models
from tidemark.plans.bronze import REJECTED_COLUMNS
from tidemark.plans.models import Pipeline
from tidemark.plans.rules import RULES, rules_for
from tidemark.plans.silver_views import STG_MACRO_INDICATORS, STG_MARKET_PRICES
from tidemark.plans.storage import Warehouse
from tidemark.schemas import (
    CORRELATION_COLUMNS,
    GOLD_MACRO_COLUMNS,
    GOLD_MARKET_COLUMNS,
    MACRO_COLUMNS,
    PRICE_COLUMNS,
    RUN_RESULTS,
)

BRONZE = ("macro_indicators", "market_prices")


class EmptyBronzeError(RuntimeError):
    """Raised when a bronze input would replace a table with nothing."""


# ------------------------------------------------------------------ bronze


def write_bronze_prices(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    out = rows.withColumn("year", F.year("date"))
    return warehouse.write_table(out, "bronze", "market_prices", partition_by=["year"]).select(*PRICE_COLUMNS)


def write_bronze_macro(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    return warehouse.write_table(rows, "bronze", "macro_indicators").select(*MACRO_COLUMNS)


def bronze_refresh(pipeline: Pipeline, warehouse: Warehouse) -> DataFrame:
    """Rebuild both bronze tables, validating both inputs before replacing either.

    Rejected fetches are recorded first, whatever happens next.  An empty
    input then raises and leaves both tables as they were.  Each table is
    written once.  Returns ``table_name, row_count`` of what was written, read
    back.
    """
    loads = {"macro_indicators": pipeline.bronze_macro_load, "market_prices": pipeline.bronze_prices_load}
    rejected = pipeline.bronze_macro_load.rejected.unionByName(pipeline.bronze_prices_load.rejected)
    warehouse.write_table(rejected.select(*REJECTED_COLUMNS), "ops", "quarantine")
    empty = [name for name, load in loads.items() if load.is_empty()]
    if empty:
        raise EmptyBronzeError(f"refusing to replace bronze: no rows for {', '.join(empty)}")
    written_macro = write_bronze_macro(warehouse, pipeline.bronze_macro)
    written_prices = write_bronze_prices(warehouse, pipeline.bronze_prices)
    return reporting.row_counts({"macro_indicators": written_macro, "market_prices": written_prices})


def ticker_seed_load(pipeline: Pipeline, warehouse: Warehouse) -> DataFrame:
    """Write the company dimension as given, and the tickers found on several rows."""
    dim = pipeline.ticker_metadata
    warehouse.write_table(repeated_values(dim, "ticker"), "ops", "ticker_metadata_duplicates")
    return warehouse.write_table(dim, "bronze", "ticker_metadata")


# ----------------------------------------------------------------- publish


def publish_silver(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Silver views over the bronze tables."""
    return {
        "stg_macro_indicators": warehouse.publish_view("silver", "stg_macro_indicators", STG_MACRO_INDICATORS),
        "stg_market_prices": warehouse.publish_view("silver", "stg_market_prices", STG_MARKET_PRICES),
    }


def build_gold_macro_wide(warehouse: Warehouse, stg_macro: DataFrame) -> DataFrame:
    wide = models.gold_macro_wide(stg_macro)
    return warehouse.write_table(wide, "gold", "gold_macro_wide", sort_within=["date"]).select(*GOLD_MACRO_COLUMNS)


def build_gold_market_daily(warehouse: Warehouse, stg_prices: DataFrame, ticker_metadata: DataFrame) -> DataFrame:
    daily = models.gold_market_daily(stg_prices, ticker_metadata)
    return warehouse.write_table(daily, "gold", "gold_market_daily", sort_within=["ticker", "date"]).select(
        *GOLD_MARKET_COLUMNS
    )


def build_correlation(warehouse: Warehouse, daily: DataFrame, wide: DataFrame) -> DataFrame:
    corr = models.gold_macro_market_correlation(daily, wide)
    return warehouse.write_table(corr, "gold", "gold_macro_market_correlation").select(*CORRELATION_COLUMNS)


def layer_publish(pipeline: Pipeline, warehouse: Warehouse) -> DataFrame:
    """Refresh bronze, publish silver as views and gold as tables, report row counts."""
    bronze_refresh(pipeline, warehouse)
    dim = ticker_seed_load(pipeline, warehouse)
    silver = publish_silver(warehouse)
    wide = build_gold_macro_wide(warehouse, silver["stg_macro_indicators"])
    daily = build_gold_market_daily(warehouse, _clustered(silver["stg_market_prices"]), dim)
    corr = build_correlation(warehouse, daily, wide)
    published = [
        ("silver", "stg_macro_indicators", "view", warehouse.spark.table("silver.stg_macro_indicators")),
        ("silver", "stg_market_prices", "view", warehouse.spark.table("silver.stg_market_prices")),
        ("gold", "gold_macro_wide", "table", wide),
        ("gold", "gold_market_daily", "table", daily),
        ("gold", "gold_macro_market_correlation", "table", corr),
    ]
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(rel).alias("relation"), F.lit(kind).alias("kind"), "row_count"
        )
        for layer, rel, kind, df in published
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _clustered(stg_prices: DataFrame) -> DataFrame:
    # Co-partition silver bars by ticker so gold's windows add no exchange.
    return stg_prices.repartition("ticker")


# ------------------------------------------------------------ full refresh

# Upstream relations of each relation, transitively.
DEPENDS_ON = {
    "macro_indicators": [],
    "market_prices": [],
    "ticker_metadata": [],
    "stg_macro_indicators": ["macro_indicators"],
    "stg_market_prices": ["market_prices"],
    "gold_macro_wide": ["stg_macro_indicators", "macro_indicators"],
    "gold_market_daily": ["stg_market_prices", "market_prices", "ticker_metadata"],
    "gold_macro_market_correlation": [
        "gold_macro_wide",
        "gold_market_daily",
        "stg_macro_indicators",
        "stg_market_prices",
        "macro_indicators",
        "market_prices",
        "ticker_metadata",
    ],
}

REFRESH_SCHEMA = T.StructType(
    [
        T.StructField("relation", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


@dataclass
class RefreshRun:
    """What one full refresh did: its id, the relations and the first error of a build."""

    run_id: int
    relations: DataFrame
    error: Exception | None


def full_refresh(pipeline: Pipeline, warehouse: Warehouse, on_failure: str = "stop") -> DataFrame:
    """Rebuild bronze, the dimension, silver and gold in order, checking each relation.

    Rerunning after a stop rebuilds every relation from the landing zone, so
    the final state never depends on the stopped run.  A build that fails
    raises once the run is recorded.
    """
    run = _refresh(pipeline, warehouse, on_failure)
    if run.error is not None:
        raise run.error
    return run.relations


def build_run_results(pipeline: Pipeline, warehouse: Warehouse, on_failure: str = "continue") -> DataFrame:
    """Run a full refresh and return the recorded outcome of its seed, models and tests."""
    run = _refresh(pipeline, warehouse, on_failure)
    return warehouse.read("ops", "node_results").where(F.col("run_id") == run.run_id)


def _refresh(pipeline: Pipeline, warehouse: Warehouse, on_failure: str) -> RefreshRun:
    """Build and check every relation, and add the outcomes to ``ops.node_results``.

    That table has the layout that run summaries read, and keeps all runs.
    """
    if on_failure not in ("stop", "continue"):
        raise ValueError("on_failure must be 'stop' or 'continue'")
    spark = warehouse.spark
    run_id = int(time.time() * 1000)
    failed: set[str] = set()
    outcome: list[tuple[str, str, int | None]] = []
    nodes: list[tuple] = []
    built: dict[str, DataFrame] = {}
    errors: list[Exception] = []

    def node(
        kind: str, name: str, status: str, seconds: float, failures: int | None = None, message: str | None = None
    ) -> None:
        if name not in BRONZE:  # the loads that the models start from are no nodes
            nodes.append((run_id, f"{kind}.{name}", status, seconds, datetime.now(timezone.utc), failures, message))

    def leave_out(kind: str, relation: str, status: str, seconds: float = 0.0, message: str | None = None) -> None:
        outcome.append((relation, status, None))
        node(kind, relation, status, seconds, message=message)
        for rule in rules_for(relation):
            node("test", rule.rule_id, "skipped", 0.0)

    def record(relation: str, build: Callable[[], DataFrame]) -> None:
        """Build a relation unless a rule failed on one that it needs, then check it."""
        kind = "seed" if relation == "ticker_metadata" else "model"
        began = time.monotonic()
        missing = any(dep in DEPENDS_ON and dep not in built for dep in DEPENDS_ON[relation])
        if missing or on_failure == "stop" and any(dep in failed for dep in DEPENDS_ON[relation]):
            leave_out(kind, relation, "skipped")
            return
        try:
            table = build()
            rows_built = table.count()
        except Exception as error:  # recorded here, raised by full_refresh at the end of the run
            errors.append(error)
            leave_out(kind, relation, "error", time.monotonic() - began, str(error))
            return
        built[relation] = table
        outcome.append((relation, "built", rows_built))
        node(kind, relation, "success", time.monotonic() - began)
        rules = rules_for(relation)
        if rules:
            began = time.monotonic()
            # Tiny: one row per rule, used to steer the run.
            rows = evaluate_rules({relation: built[relation]}, rules).collect()
            for row in rows:
                node("test", row["rule_id"], row["status"], (time.monotonic() - began) / len(rows), row["failures"])
            if any(row["status"] == "fail" for row in rows):
                failed.add(relation)

    def silver(name: str, statement: str) -> DataFrame:
        # A view's count, its rules and gold all read it, so it is kept while they share it.
        return warehouse.publish_view("silver", name, statement).persist(StorageLevel.MEMORY_AND_DISK)

    try:
        bronze_refresh(pipeline, warehouse)
    except Exception as error:  # recorded like a build that fails
        errors.append(error)
        for relation in BRONZE:
            leave_out("model", relation, "error")
    else:
        record("macro_indicators", lambda: warehouse.read("bronze", "macro_indicators").select(*MACRO_COLUMNS))
        record("market_prices", lambda: warehouse.read("bronze", "market_prices", drop=["year"]).select(*PRICE_COLUMNS))
    record("ticker_metadata", lambda: ticker_seed_load(pipeline, warehouse))
    try:
        record("stg_macro_indicators", lambda: silver("stg_macro_indicators", STG_MACRO_INDICATORS))
        record("stg_market_prices", lambda: silver("stg_market_prices", STG_MARKET_PRICES))
        record("gold_macro_wide", lambda: build_gold_macro_wide(warehouse, built["stg_macro_indicators"]))
        record(
            "gold_market_daily",
            lambda: build_gold_market_daily(
                warehouse, _clustered(built["stg_market_prices"]), built["ticker_metadata"]
            ),
        )
    finally:
        for name in ("stg_macro_indicators", "stg_market_prices"):
            if name in built:
                built[name].unpersist()
    record(
        "gold_macro_market_correlation",
        lambda: build_correlation(warehouse, built["gold_market_daily"], built["gold_macro_wide"]),
    )
    warehouse.append_table(spark.createDataFrame(nodes, schema=RUN_RESULTS).coalesce(1), "ops", "node_results")
    return RefreshRun(run_id, spark.createDataFrame(outcome, schema=REFRESH_SCHEMA), errors[0] if errors else None)


# ------------------------------------------------------------------ report


def report_build(pipeline: Pipeline, warehouse: Warehouse, ticker: str | None = None) -> DataFrame:
    """Derive every report dataset from the gold tables and write them for the report.

    Gold is built and written first; the datasets are then read from the
    written gold tables.  Returns ``dataset, row_count, location``.
    """
    layer_publish(pipeline, warehouse)
    daily = warehouse.read("gold", "gold_market_daily")
    wide = warehouse.read("gold", "gold_macro_wide")
    corr = warehouse.read("gold", "gold_macro_market_correlation")
    hero = ticker or _largest_ticker(daily)
    datasets = {
        "price_series": reporting.ticker_price_series(daily, hero),
        "policy_rate_series": reporting.macro_series_select(wide, "selic_daily"),
        "exchange_rate_series": reporting.macro_series_select(wide, "usd_brl"),
        "latest_returns": reporting.latest_returns_ranked(daily),
        "correlation_tiles": reporting.correlation_tiles(corr),
        "basket_vs_fx": models.complete_basket_pairs(daily, wide),
    }
    rows = []
    for name, df in datasets.items():
        written = warehouse.write_table(df, "report", name)
        rows.append((name, written.count(), warehouse.location("report", name)))
    schema = "dataset string, row_count bigint, location string"
    return warehouse.spark.createDataFrame(rows, schema=schema)


def _largest_ticker(daily: DataFrame) -> str:
    """The ticker with the most gold rows (ties: smallest ticker), for the price chart."""
    best = daily.groupBy("ticker").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "ticker").limit(1).collect()
    return best[0]["ticker"] if best else ""


__all__ = [
    "EmptyBronzeError",
    "bronze_refresh",
    "ticker_seed_load",
    "layer_publish",
    "full_refresh",
    "report_build",
    "RULES",
]
