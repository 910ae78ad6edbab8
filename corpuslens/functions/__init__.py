"""Column expressions shared by the operators."""

from corpuslens.functions.dates import parse_day_month_year, parse_iso_date
from corpuslens.functions.text import (
    TOKEN_PATTERN,
    WHITESPACE_CLASS,
    keep_empty_tokens,
    space_tokens,
    strip_quotes,
    tokens,
    whitespace_tokens,
)

__all__ = [
    "TOKEN_PATTERN",
    "WHITESPACE_CLASS",
    "keep_empty_tokens",
    "parse_day_month_year",
    "parse_iso_date",
    "space_tokens",
    "strip_quotes",
    "tokens",
    "whitespace_tokens",
]
