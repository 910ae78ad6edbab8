"""Intermediate tables that several later steps read.

A staged table is written once, as Parquet, below the session's checkpoint
folder, so a lost executor never forces the texts to be read again and every
reader sees the same rows. Joins against a staged table also have a plain
shuffle on both sides, which adaptive execution can split when one key holds
much of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.session import scratch_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return it read back."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """Identity of a document row (``doc_id, text``), also where doc_id is NULL or repeated.

    Rows with the same doc_id and text share it and get the same results.
    """
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.coalesce("text", F.lit("")))
