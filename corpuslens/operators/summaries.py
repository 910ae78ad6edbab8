"""Daily summaries of each outlet's vocabulary, from which any range of days is answered.

A summary holds an exact token count and two sketches that can be merged: one for
the number of distinct words and one for the most frequent. Their size is limited
however much was published that day.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.operators.tokens import words

# Relative standard error about 0.8 % for distinct words.
DISTINCT_BITS = 14
# Counts of frequent words are off by at most this share of all tokens.
TOP_ERROR = 0.001


def tracked_words(error: float) -> int:
    """How many words a top-word sketch must track so that counts are off by at most ``error`` of all tokens."""
    return math.ceil(3.5 / error)


def daily_summaries(clean: DataFrame) -> DataFrame:
    """``(source, day, tokens, vocabulary, top)`` for cleaned articles; the last two are sketches."""
    dated = clean.where("source is not null and pub_date is not null").withColumnRenamed("pub_date", "day")
    return (
        words(dated, ["source", "day"])
        .groupBy("source", "day")
        .agg(
            F.count(F.lit(1)).alias("tokens"),
            F.hll_sketch_agg("word", DISTINCT_BITS).alias("vocabulary"),
            F.expr(f"approx_top_k_accumulate(word, {tracked_words(TOP_ERROR)})").alias("top"),
        )
    )


def range_vocabulary(summaries: DataFrame, ranges: DataFrame, n: int = 20) -> DataFrame:
    """``(from_day, to_day, source, tokens, distinct_words, top_words)`` for ``ranges (from_day, to_day)``, both days included.

    Ranges are expanded to days, which are few, and meet the summaries by day.
    """
    days = ranges.distinct().select("from_day", "to_day", F.explode(F.sequence("from_day", "to_day")).alias("day"))
    merged = summaries.join(F.broadcast(days), "day").groupBy("from_day", "to_day", "source").agg(
        F.sum("tokens").alias("tokens"),
        F.hll_sketch_estimate(F.hll_union_agg("vocabulary")).alias("distinct_words"),
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(top, {tracked_words(TOP_ERROR)}), {n})").alias("top"),
    )
    return merged.select("from_day", "to_day", "source", "tokens", "distinct_words", F.col("top.item").alias("top_words"))
