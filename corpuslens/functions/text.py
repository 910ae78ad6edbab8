"""Tokenizers as Spark column expressions.

All three modes run inside the JVM (regular expressions, ``split`` and
``transform``), so tokenization stays in whole-stage code generation and
never goes through a Python worker.

Modes:

``whitespace``
    Remove every ``"``, then split on runs of white space. No token is
    empty.
``whitespace_keep_empty``
    Split on runs of white space first, then remove ``"`` from each token.
    A token made only of quotes becomes the empty word and is kept.
``space``
    Remove every ``"``, then split at each single U+0020. Empty strings are
    kept, and tab or newline stay inside words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that Unicode (and Python's ``str.split``) treat as white
# space, written as a Java / RE2 character-class body: tab, newline, vertical
# tab, form feed, carriage return, space, U+001C-U+001F, U+0085, U+00A0,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE_CLASS = (
    "\\t\\n\\x0B\\f\\r \\x1C-\\x1F\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
# A token is a maximal run of characters that are not white space.
TOKEN_PATTERN = f"[^{WHITESPACE_CLASS}]+"
# Separators between tokens: runs of white space.
SEPARATOR_PATTERN = f"[{WHITESPACE_CLASS}]+"

MODES = ("whitespace", "whitespace_keep_empty", "space")


def strip_quotes(col: Column | str) -> Column:
    """Remove every double quote from a string column."""
    return F.translate(_col(col), '"', "")


def _runs(text: Column) -> Column:
    # Splitting at separator runs leaves empty strings only before leading and
    # after trailing white space; dropping them leaves exactly the runs of
    # non-white-space characters (TOKEN_PATTERN), and split is faster than
    # extracting the matches.
    return F.array_remove(F.split(text, SEPARATOR_PATTERN, -1), "")


def whitespace_tokens(text: Column | str) -> Column:
    """Array of tokens: quotes removed, then split on runs of white space."""
    return _runs(strip_quotes(text))


def keep_empty_tokens(text: Column | str) -> Column:
    """Array of tokens: split on runs of white space, then unquote each one."""
    return F.transform(_runs(_col(text)), lambda t: F.translate(t, '"', ""))


def space_tokens(text: Column | str) -> Column:
    """Array of tokens: quotes removed, then split at every single space.

    Spark's ``split`` turns the empty string into an empty array, while a
    split at each separator gives one empty word, so that case is explicit.
    """
    stripped = strip_quotes(text)
    return F.when(stripped == "", F.array(F.lit(""))).otherwise(
        F.split(stripped, " ", -1)
    )


def tokens(text: Column | str, mode: str = "whitespace") -> Column:
    """Array of tokens of ``text`` in the given mode; NULL text gives NULL."""
    if mode == "whitespace":
        return whitespace_tokens(text)
    if mode == "whitespace_keep_empty":
        return keep_empty_tokens(text)
    if mode == "space":
        return space_tokens(text)
    raise ValueError(f"unknown tokenizer mode {mode!r}; expected one of {MODES}")


def token_count(text: Column | str, mode: str = "whitespace") -> Column:
    """Number of tokens of ``text``; 0 for NULL text."""
    return F.coalesce(F.size(tokens(text, mode)), F.lit(0)).cast("bigint")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
