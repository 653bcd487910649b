"""Ticker text rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exchange suffix carried by listed tickers in the primary feed.
LISTED_SUFFIX = ".SA"


def has_listed_suffix(ticker: Column) -> Column:
    """Whether the ticker ends with exactly ``.SA`` (case-sensitive)."""
    return ticker.endswith(LISTED_SUFFIX)


def listed_symbol(ticker: Column) -> Column:
    """Strip one trailing ``.SA``: ``'ABC4.SA'`` -> ``'ABC4'``.

    ``'abc4.sa'`` and ``'ABC4.SA '`` stay unchanged, and only one suffix is
    removed.  Uses ``endswith`` rather than a ``$`` regex, which would also
    match before a trailing line break.
    """
    stripped = ticker.substr(F.lit(1), F.length(ticker) - F.lit(len(LISTED_SUFFIX)))
    return F.when(has_listed_suffix(ticker), stripped).otherwise(ticker)


def is_one_json_value(text: Column) -> Column:
    """Whether a text is one JSON value and nothing more.

    The parsers ignore what follows a value.  Inside an array and inside an
    object, text after it breaks one or the other.
    """
    items = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    keys = F.size(F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}"))))
    return F.coalesce((items == 1) & (keys == 1), F.lit(False))
