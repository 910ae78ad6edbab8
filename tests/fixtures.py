"""Small hand-written inputs shared by tests.

All texts, labels and dates are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from corpuslens.sources.tables import ARTICLES_SCHEMA, EVENT_LIST_SCHEMA

T0 = dt.datetime(2024, 2, 1, 12, 0, 0)

# One event, e1 on 2024-01-10; six articles of two outlets around it.
GOLDEN_ARTICLES = [
    (1, "09.01.2024", "t", "kot kot pies", "A", T0),
    (2, "11.01.2024", "t", 'kot "dom"', "A", T0),
    (3, "03.01.2024", "t", "pies pies dom", "B", T0),
    (4, "17.01.2024", "t", "kot  las", "B", T0),
    (5, "10.01.2024", "t", "las las", "A", T0),
    (6, "18.01.2024", "t", "dom\nżuk", "B", T0),
]
GOLDEN_EVENTS = [("e1", "2024-01-10")]


def articles_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, ARTICLES_SCHEMA)


def events_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, EVENT_LIST_SCHEMA)
