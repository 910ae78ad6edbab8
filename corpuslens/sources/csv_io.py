"""CSV reports that read back exactly.

Values are quoted with ``"`` where needed and inner quotes are doubled;
leading and trailing white space is kept; NULL is written as nothing and the
empty string as ``""``, so the two stay apart (the reader maps only an
unquoted empty field to NULL; a value consisting of a lone U+0000 would
also read as NULL); dates are ``yyyy-MM-dd`` and
timestamps carry microseconds and a UTC offset. Texts may hold newlines, so
reading back uses multi-line mode.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
}


def write_csv_report(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header, replacing earlier output at ``path``.

    ``single_file`` coalesces to one part file; use it only for small reports
    such as topic summaries or loadings.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_OPTIONS).csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by :func:`write_csv_report` with ``schema``."""
    # A NULL is an unquoted empty field. The reader wants a text to stand for it, which no value may equal.
    options = dict(_OPTIONS, multiLine="true", mode="FAILFAST", emptyValue="", nullValue=uuid.uuid4().hex)
    return spark.read.options(**options).schema(schema).csv(path)
