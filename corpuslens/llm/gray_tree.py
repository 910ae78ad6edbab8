"""Searches for close fingerprints with a tree over their Gray-code order.

In Gray-code order neighbours differ in few bits, so runs of neighbours share
many. The tree's lowest nodes are runs of equal length; each upper node covers
several nodes below it. Every node keeps the bit pattern that all fingerprints
below it share.

The search starts with the root against itself and goes down level by level.
Where the shared patterns of two nodes differ, so does every pair of fingerprints
below them. A node shares at least the bits of the nodes above it, so these
differences add up on the way down, and a pair of nodes is dropped with all that
lies below it as soon as they exceed the limit. The pairs that stay grow with
the number of fingerprints and a power of its logarithm, not with its square.

Spark joins the upper levels. Inside a pair of lowest nodes the same search goes
on over runs of ``LEAF_SIZE`` fingerprints in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.llm.fingerprint_index import gray_rank, shared_difference
from corpuslens.llm.staging import staged
from corpuslens.operators.dense import dense_index

NODE_SIZE = 8192
FANOUT = 16
LEAF_SIZE = 32
PAIRS_PER_TASK = 200
_LEAF_PAIRS_AT_ONCE = 2048
_LINKS_AT_ONCE = 1 << 20


def build_tree(distinct: DataFrame, node_size: int = NODE_SIZE) -> list[DataFrame]:
    """Levels ``node, all_ones, any_ones`` of the tree over ``distinct (fp)``, lowest first.

    The lowest level also has its ``members``, in Gray-code order. Node ``n``
    lies below node ``n div FANOUT`` of the next level; the last level is the root.
    """
    ranked = distinct.select("fp", gray_rank(F.col("fp")).alias("rank"), F.lit(0).alias("all"))
    placed = dense_index(ranked, ["all"], ["rank"], "place")
    patterns = lambda ones, any_: (F.bit_and(ones).alias("all_ones"), F.bit_or(any_).alias("any_ones"))
    members = F.array_sort(F.collect_list(F.struct("place", "fp")))["fp"].alias("members")
    nodes = placed.groupBy(F.expr(f"place div {node_size}").alias("node")).agg(*patterns("fp", "fp"), members)
    levels = [staged(nodes, "gray-nodes")]
    width = levels[0].count()
    while width > 1:
        above = levels[-1].groupBy(F.expr(f"node div {FANOUT}").alias("node")).agg(*patterns("all_ones", "any_ones"))
        levels.append(staged(above, "gray-nodes"))
        width = -(-width // FANOUT)
    return levels


def close_nodes(levels: list[DataFrame], max_bits: int) -> DataFrame:
    """Pairs ``a <= b`` of lowest nodes whose shared patterns differ in at most ``max_bits`` bits."""
    pairs = levels[-1].select(F.col("node").alias("a"), F.col("node").alias("b"))
    for level in reversed(levels[:-1]):
        below = level.select("node", "all_ones", "any_ones", F.expr(f"node div {FANOUT}").alias("above"))
        pairs = staged(
            pairs.join(below.alias("x"), F.col("a") == F.col("x.above"))
            .join(below.alias("y"), F.col("b") == F.col("y.above"))
            .where((F.col("x.node") <= F.col("y.node")) & (shared_difference("x", "y") <= max_bits))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")),
            "gray-pairs",
        )
    return pairs


def link_fingerprints(distinct: DataFrame, max_bits: int, node_size: int = NODE_SIZE) -> DataFrame:
    """Links ``a, b`` that connect all of ``distinct (fp)`` within ``max_bits`` bits.

    Every two fingerprints that close are connected, directly or through others
    that close. Each pair of nodes reports a spanning set of links, never all
    pairs, so a group of copies costs links in proportion to its fingerprints.
    """
    levels = build_tree(distinct, node_size)
    pairs = close_nodes(levels, max_bits)
    tasks = max(int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")), pairs.count() // PAIRS_PER_TASK)
    nodes = levels[0].select("node", "members")
    both = (
        pairs.repartition(tasks)
        .join(nodes.select(F.col("node").alias("a"), F.col("members").alias("left")), "a")
        .join(nodes.select(F.col("node").alias("b"), F.col("members").alias("right")), "b")
        .select((F.col("a") == F.col("b")).alias("same"), "left", "right")
    )

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for same, left, right in frame.itertuples(index=False, name=None):
                links = spanning_links(np.asarray(left, np.int64), np.asarray(right, np.int64), same, max_bits)
                yield pd.DataFrame({"a": links[:, 0], "b": links[:, 1]})

    return both.mapInPandas(search, "a long, b long")


def spanning_links(left: np.ndarray, right: np.ndarray, same: bool, max_bits: int) -> np.ndarray:
    """Links between the close fingerprints of two nodes, or within one node given twice."""
    x, y = _leaves(left), _leaves(right)
    values = np.concatenate([x.ravel(), y.ravel()])
    p, q = _close_leaves(x, y, max_bits)
    if same:
        p, q = p[p <= q], q[p <= q]
    i = j = np.empty(0, np.int64)
    for at in range(0, len(p), _LEAF_PAIRS_AT_ONCE):
        u, v = p[at : at + _LEAF_PAIRS_AT_ONCE], q[at : at + _LEAF_PAIRS_AT_ONCE]
        k, m, n = np.nonzero(np.bitwise_count(x[u][:, :, None] ^ y[v][:, None, :]) <= max_bits)
        i = np.concatenate([i, u[k] * LEAF_SIZE + m])
        j = np.concatenate([j, v[k] * LEAF_SIZE + n + x.size])
        if len(i) > _LINKS_AT_ONCE:
            i, j = _stars(i, j, len(values))
    i, j = _stars(i, j, len(values))
    links = np.stack([values[i], values[j]], 1).view(np.int64)
    return links[links[:, 0] != links[:, 1]]


def _leaves(members: np.ndarray) -> np.ndarray:
    """Members as unsigned words in rows of ``LEAF_SIZE``; the last one is repeated to fill its row."""
    return np.pad(members, (0, -len(members) % LEAF_SIZE), mode="edge").view(np.uint64).reshape(-1, LEAF_SIZE)


def _close_leaves(x: np.ndarray, y: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows whose shared patterns differ in at most ``max_bits`` bits."""
    x_ones, x_zeros = np.bitwise_and.reduce(x, 1), ~np.bitwise_or.reduce(x, 1)
    y_ones, y_zeros = np.bitwise_and.reduce(y, 1), ~np.bitwise_or.reduce(y, 1)
    differ = (x_ones[:, None] & y_zeros[None, :]) | (x_zeros[:, None] & y_ones[None, :])
    return np.nonzero(np.bitwise_count(differ) <= max_bits)


def _stars(i: np.ndarray, j: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each of ``n`` items to the smallest that it reaches over ``i[k] - j[k]``, itself left out."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if np.array_equal(new, label):
            linked = np.flatnonzero(label != np.arange(n))
            return linked, label[linked]
        label = new
