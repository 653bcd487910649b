"""The warehouse's 21 declared data-quality rules, by relation."""

from __future__ import annotations

from tidemark.operators.quality import Rule
from tidemark.schemas import CORE_SERIES

# Series names accepted in silver macro.
ACCEPTED_SERIES = ("selic_daily", "ipca_monthly", "usd_brl")

RULES: tuple[Rule, ...] = (
    # bronze
    Rule("not_null", "macro_indicators", ("date",)),
    Rule("not_null", "macro_indicators", ("series",)),
    Rule("not_null", "macro_indicators", ("value",)),
    Rule("not_null", "market_prices", ("date",)),
    Rule("not_null", "market_prices", ("ticker",)),
    Rule("not_null", "market_prices", ("close",)),
    # silver
    Rule("not_null", "stg_macro_indicators", ("date",)),
    Rule("not_null", "stg_macro_indicators", ("series",)),
    Rule("not_null", "stg_macro_indicators", ("value",)),
    Rule("accepted_values", "stg_macro_indicators", ("series",), values=ACCEPTED_SERIES),
    Rule("unique_combination", "stg_macro_indicators", ("date", "series")),
    Rule("not_null", "stg_market_prices", ("date",)),
    Rule("not_null", "stg_market_prices", ("ticker",)),
    Rule("not_null", "stg_market_prices", ("close",)),
    Rule("between", "stg_market_prices", ("close",), min_value=0.0, strictly=True),
    Rule("unique_combination", "stg_market_prices", ("date", "ticker")),
    # gold
    Rule("not_null", "gold_macro_wide", ("date",)),
    Rule("unique", "gold_macro_wide", ("date",)),
    Rule("not_null", "gold_market_daily", ("date",)),
    Rule("not_null", "gold_market_daily", ("ticker",)),
    Rule("unique_combination", "gold_market_daily", ("date", "ticker")),
)

assert len(RULES) == 21 and set(ACCEPTED_SERIES) == set(CORE_SERIES)


def rules_for(relation: str) -> tuple[Rule, ...]:
    return tuple(r for r in RULES if r.relation == relation)
