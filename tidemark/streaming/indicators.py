"""Stream over landed indicator fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.plans.bronze import DEFAULT_START_DATE
from tidemark.plans.incremental import merge_indicator_fetches, read_macro_bronze
from tidemark.plans.storage import Warehouse
from tidemark.sources.landing import Landing
from tidemark.streaming.runner import drain

STREAM_MACRO_TABLE = ("bronze", "macro_by_series_stream")
STREAM_MACRO_QUARANTINE = ("ops", "macro_rejected_fetches_stream")


def run_indicator_payloads_bronze(
    landing: Landing,
    warehouse: Warehouse,
    checkpoint: str,
    start_date: str = DEFAULT_START_DATE,
    table: tuple[str, str] = STREAM_MACRO_TABLE,
    quarantine: tuple[str, str] = STREAM_MACRO_QUARANTINE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain bronze macro from landed fetches; the latest fetch of a series decides.

    A newer fetch replaces its series (a rejected one leaves the series
    empty and is quarantined); a fetch arriving late with an older landing
    time than the applied one changes nothing.
    """
    catalog = landing.indicator_catalog

    def batch(fetches: DataFrame, _epoch: int) -> None:
        merge_indicator_fetches(warehouse, fetches, catalog, rejected_clears=True, table=table, quarantine=quarantine)

    drain(landing.stream("indicator_payloads", max_files_per_trigger), checkpoint, batch)
    return read_macro_bronze(warehouse, start_date, table)
