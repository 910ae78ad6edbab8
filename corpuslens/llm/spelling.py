"""Spelling variants of words, found through a reduced alphabet.

Every letter is hashed to one of a few symbols. For each word, all sequences of
symbols one edit away from its own are generated and joined to the reduced
vocabulary, and the words found there are compared letter by letter. The
alphabet grows with the vocabulary, so that a reduced word stands for few words
at any size. There are no limits on a word's length or on how many are near it.

Sequences of symbols travel as 64-bit hashes. Two that collide only cost a
comparison.

The vocabulary is small on disk but large once read. Its joins ask for a merge,
as it would otherwise be collected on the driver and sent to every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.llm.staging import staged
from corpuslens.sources.tables import spread

MIN_LETTERS = 6
MIN_COUNT = 5
# A word is taken for a variant of a near word that is at least this many times as frequent.
RATIO = 5
MIN_SYMBOLS = 4
NOT_LETTERS = r"[^A-Za-z\\u00C0-\\u00FF]+"
_BASE = 0x9E3779B97F4A7C15  # any large odd number
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id, word``: every run of Latin letters in ``docs (doc_id, text)``, with A-Z in lower case."""
    runs = docs.select("doc_id", F.explode(F.expr(f"split(text, '{NOT_LETTERS}')")).alias("word")).where("word != ''")
    # Other capitals keep their case, so only plain ASCII words can go through lower().
    lowered = F.when(F.octet_length("word") == F.length("word"), F.lower("word")).otherwise(
        F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )
    return runs.select("doc_id", lowered.alias("word"))


def reduced_neighbourhood(word: str, symbols: int) -> tuple[int, np.ndarray]:
    """Hashes of ``word`` in an alphabet of ``symbols``, and of everything within one edit of that.

    The hash of symbols ``s`` is the sum of ``s[i] * BASE ** i``, so an edit
    changes it by what stands before, at and after its place.
    """
    s = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64) % np.uint64(symbols) + np.uint64(1)
    n, base = len(s), np.uint64(_BASE)
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base)]), dtype=np.uint64)
    before = np.concatenate([[np.uint64(0)], np.cumsum(s * powers[:n], dtype=np.uint64)])
    whole, letters = before[n], np.arange(1, symbols + 1, dtype=np.uint64)
    deleted = before[:n] + (whole - before[1:]) * np.uint64(_BASE_INVERSE)
    replaced = whole + (letters[:, None] - s) * powers[:n]
    inserted = before + letters[:, None] * powers + (whole - before) * base
    near = np.unique(np.concatenate([deleted, replaced.ravel(), inserted.ravel()]))
    return int(whole.astype(np.int64)), near.astype(np.int64)


def near_words(vocabulary: DataFrame, symbols: int) -> DataFrame:
    """``word, near, near_n``: all words of ``vocabulary (word, n)`` that differ from ``word`` by exactly one edit."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [reduced_neighbourhood(word, symbols)[0] for word in batch["word"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own, pa.int64())], ["near", "near_n", "reduced"])

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            around = [reduced_neighbourhood(word, symbols)[1] for word in batch["word"].to_pylist()]
            offsets = pa.array(np.cumsum([0, *map(len, around)]), pa.int32())
            hashes = pa.array(np.concatenate([np.empty(0, np.int64), *around]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, hashes)], ["word", "around"])

    vocabulary = spread(vocabulary)
    asked = vocabulary.select("word").mapInArrow(surround, "word string, around array<long>")
    found = vocabulary.select("word", "n").mapInArrow(reduce, "near string, near_n long, reduced long")
    pairs = asked.select("word", F.explode("around").alias("reduced")).join(found.hint("merge"), "reduced")
    return pairs.where(F.levenshtein("word", "near", 1) == 1).drop("reduced")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``forms (word, form)``: the last word reached from form to form.

    Each step doubles how far every word has come. A form is several times as
    frequent as its word, so chains are short at any size.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(
            roots.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")),
            "spelling-roots",
        )
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(
    words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO
) -> DataFrame:
    """Group the spelling variants among ``words``, which has a row for each occurrence of a ``word``.

    Returns ``word, form, root, n, n_near, form_n`` for every word of at least
    ``min_letters`` letters that occurs at least ``min_count`` times. ``n_near``
    counts the words that differ from it by one letter inserted, deleted or
    replaced. ``form`` is the most frequent of them (ties: the first in code
    point order) if it occurs at least ``ratio`` times as often, else NULL.
    ``root`` is where following the forms ends: the word itself if it has none.
    NULL words are left out.
    """
    counted = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = staged(counted.where(F.col("n") >= min_count), "spelling-vocabulary")
    # As many symbols as give the shortest words about one reduced word each.
    symbols = max(MIN_SYMBOLS, round(vocabulary.count() ** (1 / max(1, min_letters))))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(vocabulary, symbols).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    fits = -F.col("best.less") >= ratio * F.col("n")
    judged = staged(
        vocabulary.join(near.hint("merge"), "word", "left").select(
            "word",
            F.when(fits, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(fits, -F.col("best.less")).alias("form_n"),
        ),
        "near-words",
    )
    roots = follow_forms(judged.where("form is not null"))
    return judged.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
