"""Periods in which a word was used far more than usual, found without an event list.

Each day a word is either as frequent as over the whole time or twice as
frequent. Starting a burst has a price, and the cheapest sequence of states
explains the daily counts best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.functions.text import whitespace_tokens
from corpuslens.operators.dense import materialize

# How much more frequent a word is in a burst.
FACTOR = 2.0
# Words worked on together, each with a row of all days.
BATCH = 1000


def burst_states(extra: np.ndarray, start: float) -> np.ndarray:
    """The days of each row that are in a burst, in the cheapest sequence of states.

    ``extra (words, days)`` is what a day costs more in a burst than outside and
    ``start`` what each burst costs besides. Of equal sequences, that with the
    fewest days in a burst is taken.
    """
    words, days = extra.shape
    # Cost and burst days of the best sequence that ends in each state.
    calm, calm_days = np.zeros(words), np.zeros(words, int)
    busy, busy_days = np.full(words, np.inf), np.zeros(words, int)
    stayed, ended = np.empty((days, words), bool), np.empty((days, words), bool)
    for day in range(days):
        fresh = calm + start
        stay = stayed[day] = (busy < fresh) | ((busy == fresh) & (busy_days < calm_days))
        end = ended[day] = (busy < calm) | ((busy == calm) & (busy_days < calm_days))
        calm_next, calm_days_next = np.where(end, busy, calm), np.where(end, busy_days, calm_days)
        busy, busy_days = np.where(stay, busy, fresh) + extra[:, day], np.where(stay, busy_days, calm_days) + 1
        calm, calm_days = calm_next, calm_days_next
    found = np.empty((days, words), bool)
    state = (busy < calm) | ((busy == calm) & (busy_days < calm_days))
    for day in reversed(range(days)):
        found[day] = state
        state = np.where(state, stayed[day], ended[day])
    return found.T


def word_bursts(clean: DataFrame) -> DataFrame:
    """``(word, start_day, end_day, docs, weight)`` for every burst of every word in cleaned articles.

    Of ``n`` publication days, each has ``d`` articles and ``r`` with the word,
    told apart by doc_id. With ``R`` and ``D`` their sums, a day costs
    ``-r ln(p) - (d - r) ln(1 - p)``, where ``p`` is ``R / D`` outside a burst and
    twice that within. Starting a burst costs ``ln(n)``. ``docs`` sums ``r`` over
    the burst and ``weight`` is what it saves in daily costs. Words so frequent
    that twice their rate is 1 or more have no burst.

    A task holds one number for each day and word at a time.
    """
    dated = clean.where(F.isnotnull("pub_date"))
    words = F.array_append(F.coalesce(F.array_distinct(whitespace_tokens("text")), F.array().cast("array<string>")), F.lit(None).cast("string"))
    found = dated.select("pub_date", "doc_id", F.explode(words).alias("word")).distinct()
    daily = materialize(found.groupBy("word", "pub_date").agg(F.count(F.lit(1)).alias("r")))
    # One row for each calendar day, counted as the articles' NULL word.
    calendar = sorted(tuple(row) for row in daily.where("word is null").select("pub_date", "r").collect())
    schema = "word string, start_day date, end_day date, docs long, weight double"
    if not calendar:
        return clean.sparkSession.createDataFrame([], schema)
    days, sizes = np.array([day for day, _ in calendar], "datetime64[D]").astype(np.int32), np.array([n for _, n in calendar])
    total, start = int(sizes.sum()), math.log(len(days))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.slice(at, BATCH)
                use, row = part["use"].flatten(), np.repeat(np.arange(len(part)), part["use"].value_lengths().to_numpy())
                counts = np.zeros((len(part), len(days)), int)
                counts[row, np.searchsorted(days, use.field("pub_date").cast(pa.int32()).to_numpy())] = use.field("r").to_numpy()
                usual = counts.sum(axis=1, keepdims=True) / total
                rest = np.log1p(-usual) - np.log1p(-FACTOR * usual)
                extra = (sizes - counts) * rest - counts * math.log(FACTOR)
                busy = np.pad(burst_states(extra, start), ((0, 0), (1, 1))).astype(np.int8)
                word, first = np.nonzero(np.diff(busy) == 1)
                _, after = np.nonzero(np.diff(busy) == -1)
                upto = lambda x: np.pad(np.cumsum(x, axis=1), ((0, 0), (1, 0)))
                between = lambda x: x[word, after] - x[word, first]
                day = lambda x: pa.array(days[x], pa.int32()).cast(pa.date32())
                found = [part["word"].take(pa.array(word)), day(first), day(after - 1), pa.array(between(upto(counts))), pa.array(-between(upto(extra)))]
                yield pa.RecordBatch.from_arrays(found, ["word", "start_day", "end_day", "docs", "weight"])

    # A day saves at most r ln(2), so a burst needs enough articles to pay for its start.
    uses = F.sum("r")
    used = daily.where("word is not null").groupBy("word").agg(F.collect_list(F.struct("pub_date", "r")).alias("use"), uses.alias("uses"))
    frequent = used.where((F.col("uses") * math.log(FACTOR) >= start) & (F.col("uses") * FACTOR < total))
    return frequent.select("word", "use").mapInArrow(find, schema)
