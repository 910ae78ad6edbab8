"""Which outlets write first: correlations of their daily word use at lags of some days."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.operators.dense import materialize
from corpuslens.operators.terms import small_parts, term_counts

MAX_LAG = 7
# Shares that a task holds at once: words x outlets x days.
BLOCK_CELLS = 4_000_000


def lead_lag(clean: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """``(leader, follower, lag, correlation)`` for every ordered pair of outlets and lag from 0 to ``max_lag``.

    A word's use is its share of an outlet's tokens of the day, less its mean over
    the days on which the outlet published any. The correlation is the sum over
    words and days of the leader's use times the follower's ``lag`` days later,
    scaled by both outlets' sums of squares; NULL if either never varies. Outlets
    with tokens on fewer than two days are left out.

    Each word has one number for each outlet and day, so tasks multiply small
    dense blocks, and only one sum for each pair and lag leaves a task.
    """
    dated = clean.where("source is not null and pub_date is not null").withColumnRenamed("pub_date", "day")
    counts = materialize(term_counts(small_parts(dated.select("source", "day", "text")), ["source", "day"]))
    # One row for each outlet and day of publication.
    sizes = sorted(tuple(r) for r in counts.groupBy("source", "day").agg(F.sum("count")).collect())
    spark = clean.sparkSession
    schema = "leader string, follower string, lag int, correlation double"
    days_of = {source: [d for s, d, _ in sizes if s == source] for source in {s for s, _, _ in sizes}}
    outlets = sorted(source for source, days in days_of.items() if len(days) > 1)
    if not outlets:
        return spark.createDataFrame([], schema)
    # Days side by side; gaps longer than the largest lag shrink to just over it.
    days = sorted({day for source in outlets for day in days_of[source]})
    gaps = [min((after - before).days, max_lag + 1) for before, after in zip(days, days[1:])]
    column = dict(zip(days, np.cumsum([0, *gaps]).tolist()))
    span = column[days[-1]] + 1 + max_lag
    active = np.zeros((len(outlets), span))
    for row, source in zip(active, outlets):
        row[[column[day] for day in days_of[source]]] = 1
    places = [(s, d, outlets.index(s) * span + column[d], n) for s, d, n in sizes if s in outlets]
    placed = counts.join(F.broadcast(spark.createDataFrame(places, "source string, day date, place int, size long")), ["source", "day"])
    words = placed.groupBy("word").agg(
        F.collect_list("place").alias("places"), F.collect_list(F.col("count") / F.col("size")).alias("shares")
    )

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((max_lag + 1, len(outlets), len(outlets)))
        at_once = max(1, BLOCK_CELLS // active.size)
        for batch in batches:
            for start in range(0, len(batch), at_once):
                part = batch.slice(start, at_once)
                word = np.repeat(np.arange(len(part)), part["places"].value_lengths().to_numpy())
                use = np.zeros((len(part), active.size))
                use[word, part["places"].flatten().to_numpy()] = part["shares"].flatten().to_numpy()
                use = use.reshape(len(part), *active.shape)
                use -= use.sum(axis=2, keepdims=True) / active.sum(axis=1)[:, None] * active
                # Each outlet's words one after the other; the last days of a word are empty, so none meets the next.
                rows = use.transpose(1, 0, 2).reshape(len(outlets), -1)
                for lag in range(max_lag + 1):
                    sums[lag] += rows[:, : rows.shape[1] - lag] @ rows[:, lag:].T
        lag, leader, follower = np.indices(sums.shape).reshape(3, -1).astype(np.int32)
        yield pa.RecordBatch.from_pydict({"lag": lag, "leader": leader, "follower": follower, "total": sums.ravel()})

    totals = words.select("places", "shares").mapInArrow(multiply, "lag int, leader int, follower int, total double")
    # One number for each pair and lag.
    found = {tuple(r)[:3]: r.total for r in totals.groupBy("lag", "leader", "follower").agg(F.sum("total").alias("total")).collect()}
    rows = []
    for (lag, a, b), total in found.items():
        scale = (found[0, a, a] * found[0, b, b]) ** 0.5
        if a != b:
            rows.append((outlets[a], outlets[b], lag, total / scale if scale > 1e-20 else None))
    return spark.createDataFrame(rows, schema)
