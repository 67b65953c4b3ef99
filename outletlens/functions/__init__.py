"""Column expressions shared by all jobs: trimming, keys, lenient numbers, percent text."""

from outletlens.functions.cells import (
    WHITESPACE,
    clean,
    code_key,
    normalize_key,
    is_blank,
    num,
    num_or_zero,
    exact_sum,
    EXACT,
    truncate,
    round_half_even_1,
    percent_text,
    ratio_percent,
    normalize_percent,
    parse_string_list,
    blank_to_null,
)

__all__ = [
    "WHITESPACE",
    "clean",
    "code_key",
    "normalize_key",
    "is_blank",
    "num",
    "num_or_zero",
    "exact_sum",
    "EXACT",
    "truncate",
    "round_half_even_1",
    "percent_text",
    "ratio_percent",
    "normalize_percent",
    "parse_string_list",
    "blank_to_null",
]
