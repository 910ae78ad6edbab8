"""The current-article table: each doc_id's latest feed delivery.

The feed re-delivers articles: exact repeats (same ``doc_id`` and
``ingested_at``, identical rows) and corrections (same ``doc_id``, later
``ingested_at``). The current table keeps, per ``doc_id``, the values of the
delivery with the greatest ``ingested_at`` and ``version_count``, the number
of distinct delivery times seen.

:func:`current_articles` computes it in one aggregation over all
deliveries. :func:`merge_deliveries` applies one batch to an existing
table: an unseen ``doc_id`` is inserted, a row is replaced only by a
strictly later delivery, and replaying a batch changes nothing. Applying
batches in ``ingested_at`` order gives the same table as
:func:`current_articles`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALUE_COLUMNS = ("pub_date", "title", "text", "source", "ingested_at")
CURRENT_COLUMNS = ("doc_id", *VALUE_COLUMNS, "version_count")


def _latest(deliveries: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*VALUE_COLUMNS), F.col("ingested_at"))
    return deliveries.groupBy("doc_id").agg(
        latest.alias("_v"), F.count_distinct("ingested_at").alias("version_count")
    )


def current_articles(deliveries: DataFrame) -> DataFrame:
    """``(doc_id, pub_date, title, text, source, ingested_at, version_count)``.

    Ties on the greatest ``ingested_at`` are identical rows, so ``max_by``
    picks the same values whichever copy it meets first.
    """
    return _latest(deliveries).select("doc_id", "_v.*", "version_count").select(*CURRENT_COLUMNS)


def merge_deliveries(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The current table after merging one batch of deliveries.

    ``current`` may be None for an empty table. Only deliveries strictly
    later than a doc's current ``ingested_at`` count as new versions, so a
    replayed batch is a no-op. The merge is a full outer join on ``doc_id``
    (a shuffle of the table and the batch).
    """
    if current is None:
        return current_articles(batch)
    seen = current.select("doc_id", F.col("ingested_at").alias("_seen_at"))
    fresh = batch.join(seen, "doc_id", "left").where(
        F.col("_seen_at").isNull() | (F.col("ingested_at") > F.col("_seen_at"))
    ).drop("_seen_at")
    update = _latest(fresh).select(
        "doc_id", F.col("_v").alias("_new"), F.col("version_count").alias("_added")
    )
    old = current.select("doc_id", F.struct(*VALUE_COLUMNS).alias("_old"), F.col("version_count").alias("_count"))
    merged = old.join(update, "doc_id", "full_outer")
    values = F.when(F.col("_new").isNotNull(), F.col("_new")).otherwise(F.col("_old"))
    count = F.coalesce(F.col("_count"), F.lit(0)) + F.coalesce(F.col("_added"), F.lit(0))
    return merged.select("doc_id", values.alias("_v"), count.cast("bigint").alias("version_count")).select(
        "doc_id", "_v.*", "version_count"
    ).select(*CURRENT_COLUMNS)


def merge_into_table(spark, table_path: str, batch: DataFrame, version: int) -> str:
    """Merge ``batch`` into the append-only table at ``table_path`` as ``version``.

    The table holds one folder per merge, ``version=<n>``, with rows only for
    the doc_ids that batch touched. A merge reads, from earlier versions,
    just the current rows of the batch's doc_ids (a semi-join on ``doc_id``,
    with the scan pruned to the columns it needs), merges the batch into
    them and writes the result as version ``n``. The rest of the table is
    never rewritten, so a merge costs the size of the batch plus a narrow
    scan. Rewriting version ``n`` with the same batch gives the same rows,
    and a replayed batch writes unchanged rows. Read the table with
    :func:`read_current_table`.
    """
    base = table_path.rstrip("/")
    out = f"{base}/version={version}"
    previous = _versions_below(spark, base, version)
    if previous is None:
        merged = merge_deliveries(None, batch)
    else:
        ids = batch.select("doc_id").distinct()
        touched = previous.join(ids, "doc_id", "left_semi")
        merged = merge_deliveries(_latest_versions(touched), batch.join(ids, "doc_id", "left_semi"))
    merged.write.mode("overwrite").parquet(out)
    return out


def _versions_below(spark, base: str, version: int) -> DataFrame | None:
    if version <= 0:
        return None
    return spark.read.option("basePath", base).parquet(base).where(F.col("version") < version)


def _latest_versions(rows: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*VALUE_COLUMNS, "version_count"), F.col("version"))
    return rows.groupBy("doc_id").agg(latest.alias("_v")).select("doc_id", "_v.*").select(*CURRENT_COLUMNS)


def read_current_table(spark, table_path: str) -> DataFrame:
    """The current table: each doc_id's row from the latest version holding it."""
    base = table_path.rstrip("/")
    return _latest_versions(spark.read.option("basePath", base).parquet(base))
