"""Column expressions shared by the operators."""

from riskweave.functions.exprs import (
    count_if,
    days_between,
    hours_between,
    minutes_between,
    null_text,
    pct,
    round_half,
    round_mean,
    safe_div,
    ts_lit,
    weekday0,
)

__all__ = [
    "count_if",
    "days_between",
    "hours_between",
    "minutes_between",
    "null_text",
    "pct",
    "round_half",
    "round_mean",
    "safe_div",
    "ts_lit",
    "weekday0",
]
