"""Parquet tables of a corpus folder.

A corpus folder holds one Parquet dataset per table: ``articles`` (feed
deliveries), ``article_sections`` (the newspaper section of each article),
``article_lines`` (raw lines of delimited export files) and ``event_list``
(dated events). Reading through ``spark.read.parquet`` keeps
column pruning and filter pushdown at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARTICLES_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("pub_date", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

ARTICLE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

EVENT_LIST_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("data", T.StringType())]
)

FEW_SPLITS = 32


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the corpus folder ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Deal out a table that is stored as a handful of splits.

    A small table written as one Parquet row group is read by a single task,
    which would then tokenize the whole corpus alone. Only tables below
    ``FEW_SPLITS`` splits are repartitioned, so at most a few GB ever move,
    however many cores the cluster has.
    """
    target = min(FEW_SPLITS, df.sparkSession.sparkContext.defaultParallelism)
    if df.isStreaming or df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "articles"))


def article_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "article_sections")


def article_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "article_lines"))


def event_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_list")
