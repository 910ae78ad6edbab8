"""Document fingerprints by weighted SimHash, and searches among them.

The terms of a text are its pairs of neighbouring words. Each different term
votes once, weighted by ``1 + ln`` of how often it occurs, with the signed bits
of its hash; the signs of the sums are the fingerprint. The share of bits in
which two fingerprints agree grows with the words that the texts share.

Searches use permuted block tables: fingerprints within ``radius`` bits agree on
one of ``radius + 1`` bit blocks, so each table compares only fingerprints with
equal blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.llm.fingerprint_index import block_bounds, build_nodes, shared_difference
from corpuslens.llm.staging import staged

RADIUS = 3
_KNOWN_WORDS = 500_000
_TERM_BLOCK = 1 << 16


class TextHasher:
    """Fingerprints texts; remembers the hashes of up to ``_KNOWN_WORDS`` words."""

    def __init__(self):
        self.words: dict[str, int] = {}

    def fingerprint(self, text: str | None) -> int:
        """Signed 64-bit fingerprint; 0 for NULL, empty and blank texts."""
        words = text.lower().split() if text else []
        if not words:
            return 0
        if len(self.words) > _KNOWN_WORDS:
            self.words.clear()
        known = self.words
        for word in words:
            if word not in known:
                known[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        if len(hashes) > 1:
            hashes = _mixed(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:])
        terms, counts = np.unique(hashes, return_counts=True)
        weights = (1 + np.log(counts)).astype(np.float32)
        votes = np.zeros(64, np.float64)
        for at in range(0, len(terms), _TERM_BLOCK):
            bits = np.unpackbits(terms[at : at + _TERM_BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            # einsum stays on this thread, where a matrix product would start one for each core
            votes += np.einsum("i,ij->j", weights[at : at + _TERM_BLOCK], bits, dtype=np.float64)
        return int(np.packbits(2 * votes > weights.sum(dtype=np.float64), bitorder="little").view("<i8")[0])


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread each term's hash over all bits."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints: ``columns`` maps each to the new column's name.

    All other columns are kept. Equal texts have equal fingerprints.
    """

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hasher = TextHasher()
        for texts in batches:
            yield pd.Series([hasher.fingerprint(t) for t in texts], dtype="int64")

    rest = [c for c in docs.columns if c not in columns]
    return docs.select(*rest, *[fingerprint(text).alias(name) for text, name in columns.items()])


def as_hex(fingerprint: str) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def likeness(a: str | Column, b: str | Column) -> Column:
    """1 for equal fingerprints, 0 for those that agree in no more bits than chance gives."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    return F.greatest(F.lit(0.0), 1 - F.bit_count(a.bitwiseXOR(b)) / 32)


def count_near(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``fp, n_near``: how many rows of ``prints (fp)`` lie within ``radius`` bits of each query ``fp``.

    Rows equal to the query count too. Fingerprints are compared in blocks, and
    each block pair reports one sum per query, never the pairs themselves.
    """

    def nodes(rows: DataFrame, name: str) -> DataFrame:
        distinct = rows.groupBy("fp").agg(F.count("*").alias("n"))
        return staged(build_nodes(distinct, radius), name)

    asked, stored = nodes(queries, "query-nodes").alias("a"), nodes(prints, "print-nodes").alias("b")
    pairs = asked.join(
        stored,
        (F.col("a.table_no") == F.col("b.table_no"))
        & (F.col("a.block") == F.col("b.block"))
        & (shared_difference("a", "b") <= radius),
    ).select("a.table_no", F.col("a.members").alias("queries"), F.col("b.members").alias("members"), "b.weights")
    masks = np.array([((1 << width) - 1) << low for low, width in block_bounds(radius)], np.uint64)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [_near_sums(*row, masks, radius) for row in frame.itertuples(index=False, name=None)]
            fps, sums = (np.concatenate([np.empty(0, np.int64), *part]) for part in (zip(*found) if found else ((), ())))
            yield pd.DataFrame({"fp": fps, "n": sums})

    return pairs.mapInPandas(compare, "fp long, n long").groupBy("fp").agg(F.sum("n").alias("n_near"))


def _near_sums(
    table_no: int, queries: Sequence[int], members: Sequence[int], weights: Sequence[int], masks: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    asked, stored = (np.asarray(v, np.int64) for v in (queries, members))
    differ = asked.view(np.uint64)[:, None] ^ stored.view(np.uint64)[None, :]
    near = np.bitwise_count(differ) <= radius
    for mask in masks[:table_no]:  # a pair counts only in the first table that has it
        near &= (differ & mask) != 0
    sums = near @ np.asarray(weights, np.int64)
    return asked[sums > 0], sums[sums > 0]
