"""Column expressions: rounding, text normalisation and parsing of raw parameters."""

from shelfwise.functions.rounding import round2
from shelfwise.functions.text import (
    integer_part_of_year,
    is_plain_decimal,
    normalize_author,
    parse_rating_value,
    parse_year_value,
    strip_space,
)

__all__ = [
    "round2",
    "integer_part_of_year",
    "is_plain_decimal",
    "normalize_author",
    "parse_rating_value",
    "parse_year_value",
    "strip_space",
]
