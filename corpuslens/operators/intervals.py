"""Confidence intervals for divergences, from resampled articles.

In each replicate every article counts a random number of times, Poisson
distributed with mean 1. The weights follow from the article's id, so each task
works out the same ones, and all replicates are summed in one pass over the word
counts.

Counts are range-partitioned by word and article. A word that fills several
partitions is summed in parts; only such parts at the edges of partitions are
shuffled again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.functions.text import strip_quotes
from corpuslens.operators.dense import materialize
from corpuslens.operators.divergence import kl_to_corpus_table
from corpuslens.operators.terms import small_parts, term_counts

REPLICATES = 200
LEVEL = 0.95
_SUMS = "word string, source string, counts array<double>, terms array<double>"


def poisson_weights(keys: np.ndarray, replicates: int) -> np.ndarray:
    """One weight for each 64-bit key and replicate, as ``(keys, replicates)``.

    Each key is mixed with a step number into 64 random bits, of which 16 at a
    time pick a weight.
    """
    chances = np.cumsum([math.exp(-1.0) / math.factorial(n) for n in range(9)])
    table = np.searchsorted(chances, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)
    steps = np.arange(1, -(-replicates // 4) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = keys.astype(np.int64).view(np.uint64)[:, None] + steps
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(factor)
    bits ^= bits >> np.uint64(31)
    return table[bits.view(np.uint16)][:, :replicates]


def _sum_words(blocks: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], whole: bool) -> Iterator[pa.RecordBatch]:
    """Sum sorted ``(word, source, counts)`` blocks, with one row of counts per replicate.

    Each source's counts ``c``, and ``c ln(c / total)`` over its words, come out
    under a NULL word. Unless the words are ``whole``, the first and the last may
    go on in another partition, and their counts come out as they are.
    """
    sums: dict[str | None, list[np.ndarray]] = {}
    edges: list[tuple[str, str | None, np.ndarray]] = []
    first = None

    def finish(words: np.ndarray, sources: np.ndarray, counts: np.ndarray) -> None:
        starts = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
        total = np.repeat(np.add.reduceat(counts, starts), np.diff(np.r_[starts, len(words)]), axis=0)
        terms = counts * np.log(np.divide(counts, total, out=np.ones_like(counts), where=counts > 0))
        for source in set(sources):
            at = sources == source
            both = sums.setdefault(source, [np.zeros(counts.shape[1]), np.zeros(counts.shape[1])])
            both[0] += counts[at].sum(axis=0)
            both[1] += terms[at].sum(axis=0)

    held: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None
    for block in blocks:
        if held is not None:
            block = tuple(np.concatenate(pair) for pair in zip(held, block))
        words, sources, counts = block
        starts = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (sources[1:] != sources[:-1])])
        words, sources, counts = words[starts], sources[starts], np.add.reduceat(counts, starts)
        first = words[0] if first is None else first
        open_ = words == words[-1]
        edge = np.zeros(len(words), bool) if whole else (words == first) & ~open_
        edges += zip(words[edge], sources[edge], counts[edge])
        done = ~open_ & ~edge
        if done.any():
            finish(words[done], sources[done], counts[done])
        held = words[open_], sources[open_], counts[open_]
    if held is not None:
        if whole:
            finish(*held)
        else:
            edges += zip(*held)
    rows = [(None, source, c, t) for source, (c, t) in sums.items()] + [(w, s, c, None) for w, s, c in edges]
    schema = pa.schema([("word", pa.string()), ("source", pa.string()), ("counts", pa.list_(pa.float64())), ("terms", pa.list_(pa.float64()))])
    columns = zip(*rows) if rows else ((), (), (), ())
    yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)


def replicate_divergences(counts: DataFrame, replicates: int = REPLICATES) -> DataFrame:
    """``(source, replicate, dkl)`` from ``counts (source, doc_id, word, count)``, which are read more than once.

    Replicates that leave a source without tokens have no row for it.
    """

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            (
                batch["word"].to_numpy(zero_copy_only=False),
                batch["source"].to_numpy(zero_copy_only=False),
                poisson_weights(batch["key"].to_numpy(), replicates) * batch["count"].to_numpy()[:, None].astype(float),
            )
            for batch in batches
            if len(batch)
        )
        return _sum_words(blocks, whole=False)

    def join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            (
                batch["word"].to_numpy(zero_copy_only=False),
                batch["source"].to_numpy(zero_copy_only=False),
                batch["counts"].flatten().to_numpy().reshape(len(batch), -1),
            )
            for batch in batches
            if len(batch)
        )
        return _sum_words(blocks, whole=True)

    order = ["word", "source", "key"]
    keyed = counts.select("word", "source", F.xxhash64("doc_id").alias("key"), "count")
    summed = materialize(keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(weigh, _SUMS))
    edges = summed.where("word is not null").select("word", "source", "counts")
    joined = edges.repartition("word").sortWithinPartitions("word", "source").mapInArrow(join_edges, _SUMS)
    per_source = (
        summed.where("word is null")
        .unionByName(joined)
        .select("source", F.posexplode(F.arrays_zip("counts", "terms")).alias("replicate", "sums"))
        .groupBy("source", "replicate")
        .agg(F.sum("sums.counts").alias("n"), F.sum("sums.terms").alias("terms"))
    )
    total = F.sum("n").over(Window.partitionBy("replicate"))
    dkl = F.when(F.col("n") > 0, F.col("terms") / F.col("n") + F.ln(F.col("total") / F.col("n")))
    return per_source.withColumn("total", total).where("source is not null and n > 0").select("source", "replicate", dkl.alias("dkl"))


def divergence_intervals(articles: DataFrame, replicates: int = REPLICATES, level: float = LEVEL) -> DataFrame:
    """``(source, dkl, low, high, articles)``: each outlet's divergence from the corpus with its confidence interval.

    With ``a`` and ``b`` the outer quantiles of the replicates' divergences, the
    interval is ``2 dkl - b`` to ``2 dkl - a``. Small samples diverge more than
    the texts they come from, and this takes that excess off, so ``dkl`` itself
    may lie above the interval. Rows with the same doc_id are one article and
    share their weight. ``articles`` counts those with tokens.
    """
    labelled = articles.select(strip_quotes("source").alias("source"), "doc_id", "text")
    counts = materialize(term_counts(small_parts(labelled, "source", "doc_id"), ["source", "doc_id"]))
    exact = kl_to_corpus_table(counts.groupBy("source", "word").agg(F.sum("count").alias("count")))
    tail = (1 - level) / 2
    spread = replicate_divergences(counts, replicates).groupBy("source").agg(
        F.percentile("dkl", F.array(F.lit(tail), F.lit(1 - tail))).alias("outer")
    )
    sizes = counts.groupBy("source").agg(F.count_distinct("doc_id").alias("articles"))
    return (
        exact.select(F.col("source_p").alias("source"), "dkl")
        .join(spread, "source")
        .join(sizes, "source")
        .select("source", "dkl", (2 * F.col("dkl") - F.col("outer")[1]).alias("low"), (2 * F.col("dkl") - F.col("outer")[0]).alias("high"), "articles")
    )
