"""Cheap approximate summaries with stated error bounds.

* :func:`approx_distinct_words` - HyperLogLog++ sketches (``approx_count_distinct``)
  merged per outlet; relative standard error ``rsd``.
* :func:`approx_top_words` - frequent-item sketches (``approx_top_k``) merged per
  outlet, sized for the wanted error.
* :func:`approx_length_quantiles` - ``percentile_approx`` (a Greenwald-Khanna
  style summary) per outlet, returning lengths that occur.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.functions.text import strip_quotes, token_count
from corpuslens.operators.summaries import tracked_words
from corpuslens.operators.tokens import words


def approx_distinct_words(articles: DataFrame, rsd: float = 0.01, mode: str = "whitespace") -> DataFrame:
    """``(source, distinct_words, tokens)``: estimated vocabulary size, exact tokens."""
    labelled = articles.select(strip_quotes(F.col("source")).alias("source"), "text").where(
        F.col("source").isNotNull()
    )
    return (
        words(labelled, ["source"], mode)
        .groupBy("source")
        .agg(
            F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words"),
            F.count(F.lit(1)).alias("tokens"),
        )
    )


def approx_top_words(articles: DataFrame, n: int = 20, eps: float = 0.001, mode: str = "whitespace") -> DataFrame:
    """``(source, word, est_count)``: each outlet's ``n`` most frequent words.

    Counts are off by at most ``eps`` times the outlet's tokens.
    """
    labelled = articles.select(strip_quotes(F.col("source")).alias("source"), "text").where(
        F.col("source").isNotNull()
    )
    top = F.expr(f"approx_top_k(word, {n}, {tracked_words(eps)})")
    found = words(labelled, ["source"], mode).groupBy("source").agg(top.alias("top"))
    return found.select("source", F.inline("top").alias("word", "est_count"))


def approx_length_quantiles(
    articles: DataFrame, accuracy: int = 10_000, mode: str = "whitespace"
) -> DataFrame:
    """``(source, n, q50, q90, q99)``: article length quantiles per outlet.

    Length is the row's token count (0 for NULL or empty text); ``n`` is
    exact. With ``accuracy = A`` the rank error is at most ``n / A``.
    """
    lengths = articles.select(
        strip_quotes(F.col("source")).alias("source"), token_count(F.col("text"), mode).alias("len")
    ).where(F.col("source").isNotNull())
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    agg = lengths.groupBy("source").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "source",
        "n",
        F.col("_q")[0].cast("bigint").alias("q50"),
        F.col("_q")[1].cast("bigint").alias("q90"),
        F.col("_q")[2].cast("bigint").alias("q99"),
    )
