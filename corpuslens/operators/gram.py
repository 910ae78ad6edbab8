"""Sums for every pair of columns of a sparse table.

Statistics such as "for each pair of outlets, the words both use" or "for
each pair of groups, the sum over words of their count products" are
products ``X^T Y`` of sparse matrices whose rows are words. Instead of
joining the table to itself on ``word`` (which emits every pair of columns
of every word as a row), the table is hash-partitioned and sorted by word,
and each task turns runs of complete word rows into small dense blocks and
multiplies them with NumPy.

Columns are handled in tiles of fixed width. A task keeps the sums of the
tile pairs it has met and emits them whenever ``HELD_CELLS`` are reached, so
its memory is bounded for any number of columns; an ordinary aggregation adds
up what the tasks emit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on cells of one dense block (rows x columns) built in a task.
BLOCK_CELLS = 2_000_000
# Columns in a tile, and cells of summed tile pairs that a task holds at most.
TILE = 128
HELD_CELLS = 1 << 24


def complete_row_chunks(batches: Iterator[pd.DataFrame], row_col: str) -> Iterator[pd.DataFrame]:
    """Regroup Arrow batches sorted by ``row_col`` into chunks of whole rows.

    The entries of the last key of a batch are held back until the next
    batch, so no key is ever split between two chunks. Memory stays bounded
    by one batch plus one key's entries.
    """
    carry: pd.DataFrame | None = None
    for pdf in batches:
        if carry is not None and len(carry):
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if not len(pdf):
            continue
        keys = pdf[row_col].to_numpy()
        last = keys[-1]
        tail = keys == last
        carry = pdf[tail]
        done = pdf[~tail]
        if len(done):
            yield done
    if carry is not None and len(carry):
        yield carry


def row_blocks(chunk: pd.DataFrame, row_col: str, n_cols: int) -> Iterator[tuple[np.ndarray, pd.DataFrame]]:
    """Split a chunk of whole rows into pieces whose dense form stays small.

    Yields ``(row_codes, piece)`` with row codes 0..r-1 local to the piece.
    """
    codes, uniques = pd.factorize(chunk[row_col], sort=False)
    max_rows = max(1, BLOCK_CELLS // max(1, n_cols))
    n_rows = len(uniques)
    if n_rows <= max_rows:
        yield codes, chunk
        return
    for start in range(0, n_rows, max_rows):
        mask = (codes >= start) & (codes < start + max_rows)
        yield codes[mask] - start, chunk[mask]


def dense_block(row_codes: np.ndarray, col_codes: np.ndarray, values: np.ndarray, n_cols: int) -> np.ndarray:
    """A dense ``rows x n_cols`` block with ``values`` at the given cells."""
    n_rows = int(row_codes.max()) + 1 if len(row_codes) else 0
    block = np.zeros((n_rows, n_cols), dtype=np.float64)
    np.add.at(block, (row_codes, col_codes), values)
    return block


def column_pair_sums(
    cells: DataFrame,
    label_col: str,
    products: Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]],
    names: Sequence[str],
    totals: bool = False,
) -> DataFrame:
    """``(label_a, label_b, *names)`` for every ordered pair of columns that share a word.

    ``cells`` is ``(word, label_col, count)`` with positive counts.
    ``products`` takes two dense blocks with the same words as rows and
    returns one matrix (columns of the first x columns of the second) for each
    of ``names``; matrices are summed over all words. With ``totals``, a column
    of ones labelled NULL takes part: its pairs hold the column sums and, with
    itself, the number of words.
    """
    limit = max(1, HELD_CELLS // (len(names) * TILE * TILE))

    def emit(held: dict, index: dict) -> Iterator[pd.DataFrame]:
        labels = np.array(list(index), dtype=object)
        for (i, j), sums in held.items():
            a, b = np.nonzero(sums.any(axis=0))
            columns = dict(zip(names, sums[:, a, b]))
            yield pd.DataFrame({"label_a": labels[i * TILE + a], "label_b": labels[j * TILE + b], **columns})
        held.clear()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index: dict[str | None, int] = {None: 0} if totals else {}
        held: dict[tuple[int, int], np.ndarray] = {}
        for chunk in complete_row_chunks(batches, "word"):
            for label in pd.unique(chunk[label_col]):
                index.setdefault(label, len(index))
            for rows, piece in row_blocks(chunk, "word", len(index)):
                cols = piece[label_col].map(index).to_numpy()
                x = dense_block(rows, cols, piece["count"].to_numpy(dtype=np.float64), len(index))
                if totals:
                    x[:, 0] = 1.0
                tiles = np.unique(np.append(cols, 0) // TILE if totals else cols // TILE).tolist()
                for i, j in ((i, j) for i in tiles for j in tiles):
                    if (i, j) not in held:
                        if len(held) >= limit:
                            yield from emit(held, index)
                        held[i, j] = np.zeros((len(names), TILE, TILE))
                    left, right = (x[:, t * TILE : (t + 1) * TILE] for t in (i, j))
                    held[i, j][:, : left.shape[1], : right.shape[1]] += np.stack(products(left, right))
        yield from emit(held, index)

    schema = ", ".join(["label_a string", "label_b string", *[f"{name} double" for name in names]])
    partials = (
        cells.select("word", label_col, "count").repartition("word").sortWithinPartitions("word").mapInPandas(run, schema)
    )
    return partials.groupBy("label_a", "label_b").agg(*[F.sum(name).alias(name) for name in names])


def every_pair(singles: DataFrame, sums: DataFrame) -> DataFrame:
    """Every ordered pair of the labels in ``singles (label, ...)``, also those that share no word.

    The columns of ``singles`` appear twice, with ``_a`` and ``_b`` appended;
    those of ``sums (label_a, label_b, ...)`` are NULL where it lacks the pair.
    """
    labels = singles.agg(F.collect_list("label")).scalar()
    first = singles.select(*[F.col(c).alias(f"{c}_a") for c in singles.columns], F.explode(labels).alias("label_b"))
    second = singles.select(*[F.col(c).alias(f"{c}_b") for c in singles.columns])
    return first.join(second, "label_b").join(sums, ["label_a", "label_b"], "left")
