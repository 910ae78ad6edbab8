"""One row per token."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.functions.text import tokens


def tokenize(
    df: DataFrame,
    mode: str = "whitespace",
    keys: Sequence[str] = ("doc_id", "ingested_at"),
    text_col: str = "text",
) -> DataFrame:
    """Explode ``text_col`` into ``(*keys, position, word)`` rows.

    ``position`` counts from 0 within the row. NULL text gives no row, and
    repeated input rows give their tokens again. See
    :mod:`corpuslens.functions.text` for the modes.
    """
    return df.select(
        *keys, F.posexplode(tokens(F.col(text_col), mode)).alias("position", "word")
    ).withColumn("position", F.col("position").cast("int"))


def words(
    df: DataFrame, keys: Sequence[str] = (), mode: str = "whitespace", text_col: str = "text"
) -> DataFrame:
    """Explode ``text_col`` into ``(*keys, word)`` rows, without positions."""
    return df.select(*keys, F.explode(tokens(F.col(text_col), mode)).alias("word"))
