"""Cleaning and selection of article rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.functions.dates import parse_day_month_year
from corpuslens.functions.text import strip_quotes


def clean_articles(articles: DataFrame) -> DataFrame:
    """Remove stray quotes from ``source`` and parse ``pub_date``.

    ``source`` loses every ``"`` and is otherwise unchanged. ``pub_date``
    loses every ``"`` and is read as day.month.year; it is NULL for another
    form or an impossible day. All other columns pass through unchanged, and
    every input row gives one output row.
    """
    return articles.select(
        "doc_id",
        parse_day_month_year(F.col("pub_date")).alias("pub_date"),
        "title",
        "text",
        strip_quotes(F.col("source")).alias("source"),
        "ingested_at",
    )


def filter_sources(df: DataFrame, sources: Iterable[str], source_col: str = "source") -> DataFrame:
    """Rows whose source equals one of ``sources`` exactly (case-sensitive).

    A NULL source never matches. The predicate is a plain ``IN`` list, so it
    is pushed into the scan when ``df`` reads Parquet directly.
    """
    wanted = list(dict.fromkeys(sources))
    return df.where(F.col(source_col).isin(wanted))
