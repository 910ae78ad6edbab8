"""Tests of which words changed their use after an event, with false discoveries controlled."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpuslens.functions.text import whitespace_tokens
from corpuslens.operators.dense import materialize
from corpuslens.operators.events import join_event_windows


@F.pandas_udf(T.DoubleType())
def _upper_tail(g: pd.Series) -> pd.Series:
    """Chance that a chi-square variable with one degree of freedom reaches ``g``."""
    return pd.Series([math.erfc(math.sqrt(x / 2)) for x in g], dtype=float)


def likelihood_ratio(before: str, after: str, n_before: str, n_after: str) -> Column:
    """G of the two-by-two table of articles with and without a word, before and after.

    Twice the sum of ``O ln(O / E)``, with ``E`` as if both times had the same rate.
    """
    with_word, n = F.col(before) + F.col(after), F.col(n_before) + F.col(n_after)
    total = F.lit(0.0)
    for hits, size in ((before, n_before), (after, n_after)):
        for seen, share in ((F.col(hits), with_word), (F.col(size) - F.col(hits), n - with_word)):
            total += F.when(seen > 0, seen * F.ln(seen * n / (share * F.col(size)))).otherwise(0.0)
    return F.greatest(2 * total, F.lit(0.0))


def adjusted_p_values(levels: DataFrame) -> DataFrame:
    """``(p_value, q_value)`` from ``levels (p_value, n)``: how many tests have each p-value.

    The Benjamini-Hochberg value is the least ``m p / rank(p)`` over all ``p``
    from this one on. Ranks and minima run through range partitions and are
    carried over by one row for each partition, so no task sees all tests.
    """
    part = F.spark_partition_id().alias("part")
    sorted_ = materialize(levels.repartitionByRange("p_value").select("p_value", "n", part))
    blocks = sorted_.groupBy("part").agg(F.sum("n").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("earlier"))
    m = blocks.agg(F.sum("size")).scalar()
    up_to = F.sum("n").over(Window.partitionBy("part").orderBy("p_value"))
    ranked = sorted_.join(F.broadcast(offsets), "part").select(
        "part", "p_value", (m * F.col("p_value") / (F.col("earlier") + up_to)).alias("ratio")
    )
    after = Window.orderBy("part").rowsBetween(1, Window.unboundedFollowing)
    least = ranked.groupBy("part").agg(F.min("ratio").alias("least")).select("part", F.min("least").over(after).alias("later"))
    onward = F.min("ratio").over(Window.partitionBy("part").orderBy(F.desc("p_value")))
    return ranked.join(F.broadcast(least), "part").select("p_value", F.least(onward, "later").alias("q_value"))


def significant_words(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Test every word of every outlet and event for a change from the days before to the days after.

    ``clean`` are cleaned articles, ``calendar`` an event calendar. Returns
    ``(source, event_id, word, docs_before, docs_after, n_before, n_after,
    p_value, q_value)``. Articles are told apart by doc_id, and one counts once
    however often it was delivered. Outlets that published nothing on one side of
    an event have no rows for it.
    """
    pair = ["source", "event_id"]
    side = calendar.select("event_id", "phase", "event", "day").distinct()
    near = join_event_windows(clean.where(F.isnotnull("source")), side)
    # The article itself counts as a NULL word.
    words = F.array_append(F.coalesce(F.array_distinct(whitespace_tokens("text")), F.array().cast("array<string>")), F.lit(None).cast("string"))
    found = near.select(*pair, "phase", "doc_id", F.explode(words).alias("word")).distinct()
    counted = materialize(
        found.groupBy(*pair, "word").agg(F.count_if(F.col("phase") == "start").alias("before"), F.count_if(F.col("phase") == "end").alias("after"))
    )
    sizes = counted.where("word is null and before > 0 and after > 0").select(*pair, F.col("before").alias("n_before"), F.col("after").alias("n_after"))
    tested = counted.where("word is not null").join(sizes, pair)
    tested = materialize(tested.withColumn("p_value", _upper_tail(likelihood_ratio("before", "after", "n_before", "n_after"))))
    adjusted = adjusted_p_values(tested.groupBy("p_value").agg(F.count(F.lit(1)).alias("n")))
    return tested.join(adjusted, "p_value").select(
        *pair, "word", F.col("before").alias("docs_before"), F.col("after").alias("docs_after"), "n_before", "n_after", "p_value", "q_value"
    )
