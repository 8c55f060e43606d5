"""Column expressions shared by the operators; all are built-in Spark functions."""

from martguard.functions.columns import (
    all_not_null,
    any_null,
    collapse_blanks,
    company_key,
    div_round_half_away,
    fold_case,
    is_decimal_text,
    month_start,
    parse_yyyymmdd,
    ratio_or_zero,
    strip_whitespace,
)

__all__ = [
    "all_not_null",
    "any_null",
    "collapse_blanks",
    "company_key",
    "div_round_half_away",
    "fold_case",
    "is_decimal_text",
    "month_start",
    "parse_yyyymmdd",
    "ratio_or_zero",
    "strip_whitespace",
]
