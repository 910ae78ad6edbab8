"""Buckets of 64-bit fingerprints for searches within a small Hamming radius.

Fingerprints that differ in at most ``radius`` bits agree on at least one of
``radius + 1`` disjoint bit blocks. Each fingerprint is therefore entered into
``radius + 1`` tables, one per block, and only fingerprints with equal block
bits (one *bucket*) are ever compared.

Inside a bucket the fingerprints are kept in Gray-code order, in which
neighbours differ in few bits, and consecutive ones form *nodes* of at most
``NODE_SIZE``. A node knows the bits that all its members share. A bucket of
any size is spread over many nodes and many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
NODE_SIZE = 1024
NODE_SCHEMA = (
    "table_no int, block long, node long, all_ones long, any_ones long, "
    "members array<long>, weights array<long>"
)


def gray_rank(code: Column) -> Column:
    """Position of a 64-bit word in the reflected Gray-code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def block_bounds(radius: int) -> list[tuple[int, int]]:
    """(first bit, width) of ``radius + 1`` disjoint blocks that cover the word."""
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def block_rows(fingerprints: DataFrame, radius: int) -> DataFrame:
    """One row for each fingerprint and table: ``table_no, block`` and the input's columns."""
    blocks = [
        F.shiftrightunsigned("fp", low).bitwiseAND(F.lit((1 << width) - 1 if width < BITS else -1).cast("long"))
        for low, width in block_bounds(radius)
    ]
    return fingerprints.select("*", F.posexplode(F.array(*blocks)).alias("table_no", "block"))


def build_nodes(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Nodes (``NODE_SCHEMA``) over distinct fingerprints ``fp long, n long``.

    ``n`` is a weight that travels with its fingerprint. A node never spans
    two buckets; ``node`` is unique within the result.
    """
    rows = block_rows(fingerprints, radius).withColumn("rank", gray_rank(F.col("fp")))
    order = ["table_no", "block", "rank"]
    partitions = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .select("table_no", "block", "fp", "n")
        .mapInArrow(_cut_nodes, NODE_SCHEMA.replace("node long, ", ""))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _cut_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        table_no, block, fp, n = (batch.column(i).to_numpy() for i in range(4))
        new_bucket = np.ones(len(fp), bool)
        new_bucket[1:] = (table_no[1:] != table_no[:-1]) | (block[1:] != block[:-1])
        bucket_start = np.maximum.accumulate(np.where(new_bucket, np.arange(len(fp)), 0))
        starts = np.flatnonzero((np.arange(len(fp)) - bucket_start) % NODE_SIZE == 0)
        offsets = pa.array(np.append(starts, len(fp)), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(table_no[starts], pa.int32()),
                pa.array(block[starts]),
                pa.array(np.bitwise_and.reduceat(fp, starts)),
                pa.array(np.bitwise_or.reduceat(fp, starts)),
                pa.ListArray.from_arrays(offsets, pa.array(fp)),
                pa.ListArray.from_arrays(offsets, pa.array(n)),
            ],
            names=["table_no", "block", "all_ones", "any_ones", "members", "weights"],
        )


def shared_difference(a: str, b: str) -> Column:
    """Bits in which every member of node ``a`` differs from every member of node ``b``."""
    col = lambda side, name: F.col(f"{side}.{name}")
    only_a = col(a, "all_ones").bitwiseAND(F.bitwise_not(col(b, "any_ones")))
    only_b = col(b, "all_ones").bitwiseAND(F.bitwise_not(col(a, "any_ones")))
    return F.bit_count(only_a.bitwiseOR(only_b))
