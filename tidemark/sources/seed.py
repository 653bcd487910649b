"""Dimension seeds shipped as CSV files with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas


def load_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a company-dimension seed: header row, declared schema, strings untouched.

    Values are not trimmed or case-folded; an empty field reads as null.
    Quoted fields may hold commas and line breaks.
    """
    return (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .schema(schemas.TICKER_CATALOG)
        .csv(path)
    )
