"""Column expressions: strict number parsing, recoding, keys and tail probabilities."""

from podium.functions.columns import (
    composite_key,
    first_match,
    missing_or_equal,
    parse_decimal,
    parse_whole,
    text_equals,
)

__all__ = [
    "composite_key",
    "first_match",
    "missing_or_equal",
    "parse_decimal",
    "parse_whole",
    "text_equals",
]
