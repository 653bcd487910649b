"""Column expressions shared by the sources, operators and models.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from tidemark.functions.dates import (
    day_first_date,
    epoch_seconds_to_utc_clock,
    offset_minutes,
    utc_clock_from_offset_text,
    wall_clock_from_offset_text,
    seconds_since_epoch,
    utc_text,
)
from tidemark.functions.numbers import (
    lenient_number,
    nan_to_null,
    two_decimals,
    thousands,
    ratio_minus_one,
)
from tidemark.functions.strings import listed_symbol, has_listed_suffix
from tidemark.functions.stats import pearson

__all__ = [
    "day_first_date",
    "epoch_seconds_to_utc_clock",
    "offset_minutes",
    "utc_clock_from_offset_text",
    "wall_clock_from_offset_text",
    "seconds_since_epoch",
    "utc_text",
    "lenient_number",
    "nan_to_null",
    "two_decimals",
    "thousands",
    "ratio_minus_one",
    "listed_symbol",
    "has_listed_suffix",
    "pearson",
]
