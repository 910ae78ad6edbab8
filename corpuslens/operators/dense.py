"""Dense 0-based numbering within groups, without a single-task window.

``row_number()`` over ``Window.partitionBy(group)`` sends a whole group to
one task, so one large outlet would bound the job. Instead rows are
range-partitioned on ``(group, order)``, each partition is sorted, and a
row's number is its position in its partition plus the number of rows of its
group in earlier partitions. Only a small table of per-(group, partition)
counts is aggregated and broadcast; its size is at most the number of
partitions plus the number of groups.

The positioned rows are read twice (to count blocks and to number rows), and
a range partitioner samples its input, so two evaluations could disagree.
The positioned rows are therefore materialized once, as a reliable checkpoint
in the session's checkpoint folder, which survives lost executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.session import ensure_checkpoint_dir

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def dense_index(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: 0..n-1 within each group, in ``order_cols`` order.

    Group values must be non-NULL. Rows that tie on ``group_cols +
    order_cols`` get consecutive numbers in an unspecified order, so ties
    should be identical rows. ``group_cols`` should be a low-cardinality key
    such as an outlet; the order key may be as large as the data.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pos", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_pos"), _PARTITION_SHIFT))
    )
    ranged = materialize(ranged)
    blocks = ranged.groupBy(*group_cols, "_part").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (
        ranged.join(F.broadcast(blocks.drop("_n")), [*group_cols, "_part"])
        .withColumn(out_col, (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("bigint"))
        .drop("_pos", "_part", "_first", "_offset")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, as a reliable checkpoint, so that every later read sees the same rows."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
