"""Scalar column functions shared by the operators."""

from shoplens.functions.columns import (
    exact_sum,
    fold_text,
    percent_text,
    round_half_even,
    utc_date,
    utc_month,
    utc_year,
)

__all__ = [
    "exact_sum",
    "fold_text",
    "percent_text",
    "round_half_even",
    "utc_date",
    "utc_month",
    "utc_year",
]
