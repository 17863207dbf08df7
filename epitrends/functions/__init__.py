"""Scalar column expressions: period labels, ratios and lenient casts."""

from epitrends.functions.expressions import (
    DECIMAL_PATTERN,
    DECIMAL_PATTERN_SQL,
    blank_to_null,
    day_label,
    delivery_date,
    finite,
    format_ratio,
    iso_date,
    iso_month,
    lenient_int,
    lenient_number,
    lenient_number_or_zero,
    month_label,
    month_start,
    safe_divide,
    week_start,
    whole_number,
)

__all__ = [
    "DECIMAL_PATTERN",
    "DECIMAL_PATTERN_SQL",
    "blank_to_null",
    "day_label",
    "delivery_date",
    "finite",
    "format_ratio",
    "iso_date",
    "iso_month",
    "lenient_int",
    "lenient_number",
    "lenient_number_or_zero",
    "month_label",
    "month_start",
    "safe_divide",
    "week_start",
    "whole_number",
]
