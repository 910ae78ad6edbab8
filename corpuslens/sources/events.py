"""The event list: labelled event days to compare before and after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.functions.dates import ISO_DAY, parse_iso_date


def read_events(event_list: DataFrame, id_col: str = "id", date_col: str = "data") -> DataFrame:
    """Typed events: ``event_id`` as written and ``event_date`` from yyyy-mm-dd.

    Any value that is not a real day of that form makes the query fail when
    it runs; nothing is silently dropped. Repeated rows stay.
    """
    return event_list.select(
        F.col(id_col).cast("string").alias("event_id"),
        parse_iso_date(F.col(date_col), strict=True, what="event date").alias("event_date"),
    )


def validate_events(event_list: DataFrame, date_col: str = "data") -> None:
    """Fail before any output is written if an event date is invalid.

    Runs one small aggregation over the event list and raises ``ValueError``
    naming the first bad values.
    """
    c = F.col(date_col)
    bad = event_list.where(
        c.isNull() | ~c.rlike(ISO_DAY) | F.try_to_date(c, "yyyy-MM-dd").isNull()
    )
    sample = [r[0] for r in bad.select(c).limit(5).collect()]
    if sample:
        raise ValueError(f"invalid event dates (expected yyyy-mm-dd): {sample}")


def read_event_file(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """The raw event list from a delimited file with a header naming ``id`` and ``data``.

    Values are read as strings and not trimmed; pass the result to
    :func:`validate_events` and :func:`read_events`.
    """
    raw = (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return raw.select(F.col("id").cast("string").alias("id"), F.col("data").cast("string").alias("data"))
