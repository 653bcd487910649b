"""Indicator fetches: JSON arrays of ``{"data": "dd/mm/yyyy", "valor": "<text>"}``.

A fetch is judged as a whole.  It is rejected, with the first reason that
applies, when the payload is

* ``null``      - missing,
* ``malformed`` - not valid JSON or not a JSON array,
* ``empty``     - an empty array,
* ``bad_date``  - an element's ``data`` is not a real day/month/year date.

Accepted fetches become one row per element, repeats included.  The JSON is
parsed once per fetch on the executors (``from_json`` + ``inline``); the
judgement and the explode share that parsed column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.dates import day_first_date
from tidemark.functions.numbers import lenient_number
from tidemark.functions.strings import is_one_json_value

_ARRAY_START = r"^\s*\["


def _observations(payload: Column) -> Column:
    return F.from_json(payload, schemas.INDICATOR_OBSERVATIONS)


def indicator_rejection(payload: Column, observations: Column) -> Column:
    """Rejection reason of one fetch, or null when it is accepted."""
    bad_element = F.exists(observations, lambda e: day_first_date(e["data"]).isNull())
    return (
        F.when(payload.isNull(), F.lit("null"))
        # from_json wraps a bare object into a one-element array, so the
        # array test is made on the text as well.
        .when(~payload.rlike(_ARRAY_START) | ~is_one_json_value(payload) | observations.isNull(), F.lit("malformed"))
        .when(F.size(observations) == 0, F.lit("empty"))
        .when(bad_element, F.lit("bad_date"))
    )


def judge_indicator_fetches(fetches: DataFrame) -> DataFrame:
    """Add ``observations`` (parsed array) and ``reason`` (null = accepted)."""
    parsed = fetches.withColumn("observations", _observations(F.col("payload")))
    return parsed.withColumn("reason", indicator_rejection(F.col("payload"), F.col("observations")))


def parse_indicator_fetches(fetches: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted fetches to one row per observation: ``*keep, date, value``.

    ``keep`` lists the fetch columns carried onto every row (default
    ``code, landed_at``).  Rejected fetches give no rows.
    """
    keep = keep if keep is not None else ["code", "landed_at"]
    judged = judge_indicator_fetches(fetches).where(F.col("reason").isNull())
    exploded = judged.select(*keep, F.inline("observations"))
    return exploded.select(
        *keep,
        day_first_date(F.col("data")).alias("date"),
        lenient_number(F.col("valor")).alias("value"),
    )


def indicator_observation_texts(fetches: DataFrame) -> DataFrame:
    """Every ``valor`` text of fetches that are valid JSON arrays (any dates)."""
    judged = judge_indicator_fetches(fetches).where(
        F.col("reason").isNull() | (F.col("reason") == "bad_date")
    )
    return judged.select(F.inline("observations")).select("valor").where(F.col("valor").isNotNull())
