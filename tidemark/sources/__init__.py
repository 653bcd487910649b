"""Readers and parsers for the landed feeds."""

from tidemark.sources.landing import Landing
from tidemark.sources.indicator_feed import (
    judge_indicator_fetches,
    parse_indicator_fetches,
    indicator_observation_texts,
)
from tidemark.sources.price_feeds import (
    normalize_primary_bars,
    judge_fallback_fetches,
    parse_fallback_fetches,
)
from tidemark.sources.fetches import latest_fetch_per_key

__all__ = [
    "Landing",
    "judge_indicator_fetches",
    "parse_indicator_fetches",
    "indicator_observation_texts",
    "normalize_primary_bars",
    "judge_fallback_fetches",
    "parse_fallback_fetches",
    "latest_fetch_per_key",
]
