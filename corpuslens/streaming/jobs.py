"""The incremental jobs.

Each ``start_*`` function takes a streaming DataFrame (see
:mod:`corpuslens.streaming.common`), an output folder and a checkpoint
folder (both on shared storage), starts the query and, with
``available_now``, runs it over everything that has landed. The matching
``current_*`` function reads the output folder as the current result.

Late rows need no special handling: nothing here uses an event-time
watermark, so an article delivered months after its publication day is
counted like any other and updates the row of its own publication day.
State is kept for every key, as exact counts require; on a cluster, use the
RocksDB state store provider for large state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpuslens.functions.text import strip_quotes, token_count
from corpuslens.operators.cleaning import clean_articles, filter_sources
from corpuslens.operators.divergence import kl_to_corpus_table
from corpuslens.operators.events import join_event_windows
from corpuslens.operators.terms import term_counts
from corpuslens.sources.exports import article_file_ingest
from corpuslens.streaming.common import (
    batch_path,
    foreach_batch,
    latest_per_key,
    read_batches,
    run_to_completion,
    write_batch,
)

# --------------------------------------------------------------------------
# per-outlet word counts


def source_term_counts_stream(stream: DataFrame, mode: str = "whitespace") -> DataFrame:
    """Running ``(source, word, count)`` over a delivery stream (stateful)."""
    labelled = stream.select(strip_quotes(F.col("source")).alias("source"), "text").where(
        F.col("source").isNotNull()
    )
    return term_counts(labelled, ["source"], mode)


def start_source_term_counts(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-outlet word counts current; each batch writes its updated counts."""
    counts = source_term_counts_stream(stream)
    writer = counts.writeStream.outputMode("update").foreachBatch(
        foreach_batch(lambda df, bid: write_batch(df, out, bid))
    )
    return run_to_completion(writer, checkpoint, available_now)


def current_source_term_counts(spark: SparkSession, out: str) -> DataFrame:
    """The current ``(source, word, count)`` table."""
    return latest_per_key(read_batches(spark, out), ["source", "word"], ["count"])


# --------------------------------------------------------------------------
# event-window word counts


def start_event_term_counts(
    stream: DataFrame,
    calendar: DataFrame,
    sources: Sequence[str],
    out: str,
    checkpoint: str,
    mode: str = "whitespace",
    available_now: bool = True,
) -> StreamingQuery:
    """Keep event-window word counts current.

    A stream-static join attaches each delivery to the calendar rows of its
    own publication day, so a late delivery adds to the window of the day it
    was published, not the day it arrived.
    """
    clean = filter_sources(clean_articles(stream), sources).select("source", "pub_date", "text")
    joined = join_event_windows(clean, calendar)
    counts = term_counts(joined, ["source", "event"], mode)
    writer = counts.writeStream.outputMode("update").foreachBatch(
        foreach_batch(lambda df, bid: write_batch(df, out, bid))
    )
    return run_to_completion(writer, checkpoint, available_now)


def current_event_term_counts(spark: SparkSession, out: str) -> DataFrame:
    """The current ``(source, event, word, count)`` table."""
    return latest_per_key(read_batches(spark, out), ["source", "event", "word"], ["count"])


# --------------------------------------------------------------------------
# divergence from the corpus


def start_kl_to_corpus(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    mode: str = "whitespace",
    snapshot_every: int = 10,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep each outlet's divergence from the corpus current.

    State is the ``(source, word)`` count table, NULL source included (it
    counts for the corpus). After each batch the updated counts are written
    to ``<out>/counts`` and the divergences, which every batch may change,
    are recomputed from the current counts into ``<out>/kl``. The current
    counts are the latest snapshot (``<out>/snapshots``, one every
    ``snapshot_every`` batches) plus the count updates of the batches since,
    so a batch reads at most ``snapshot_every`` batches of updates rather
    than the whole history.
    """
    if snapshot_every < 1:
        raise ValueError("snapshot_every must be at least 1")
    labelled = stream.select(strip_quotes(F.col("source")).alias("source"), "text")
    counts = term_counts(labelled, ["source"], mode)
    root = out.rstrip("/")
    counts_out, kl_out, snapshots = f"{root}/counts", f"{root}/kl", f"{root}/snapshots"

    def batch(df: DataFrame, bid: int) -> None:
        spark = df.sparkSession
        write_batch(df, counts_out, bid)
        current = _current_counts(spark, counts_out, snapshots, bid)
        if (bid + 1) % snapshot_every == 0:
            write_batch(current, snapshots, bid)
            current = spark.read.parquet(batch_path(snapshots, bid))
        write_batch(kl_to_corpus_table(current), kl_out, bid)

    writer = counts.writeStream.outputMode("update").foreachBatch(foreach_batch(batch))
    return run_to_completion(writer, checkpoint, available_now)


def _current_counts(spark: SparkSession, counts_out: str, snapshots: str, bid: int) -> DataFrame:
    """Counts as of batch ``bid``: latest earlier snapshot plus later updates."""
    base_id = max((b for b in _finished_batches(spark, snapshots) if b < bid), default=None)
    updates = read_batches(spark, counts_out, up_to=bid)
    if base_id is None:
        return latest_per_key(updates, ["source", "word"], ["count"])
    base = spark.read.parquet(batch_path(snapshots, base_id)).withColumn("batch_id", F.lit(base_id))
    recent = updates.where(F.col("batch_id") > base_id)
    combined = base.unionByName(recent.select(*base.columns))
    return latest_per_key(combined, ["source", "word"], ["count"])


def _finished_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of the batch folders whose write was completed; a stop may leave others half-written."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/batch_id=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return [int(f.getPath().getParent().getName().partition("=")[2]) for f in found]


def current_kl_to_corpus(spark: SparkSession, out: str) -> DataFrame:
    """The divergences written by the latest batch."""
    kl = read_batches(spark, f"{out.rstrip('/')}/kl")
    latest = kl.agg(F.max("batch_id")).scalar()
    return kl.where(F.col("batch_id") == latest).drop("batch_id")


# --------------------------------------------------------------------------
# exact-repeat removal


def start_redelivery_dedup(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    watermark: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each distinct ``(doc_id, ingested_at)`` delivery once.

    Uses Spark's streaming deduplication and the file sink, whose metadata
    log makes the appended output exactly-once across restarts. Without
    ``watermark`` every key is remembered. With a delay such as
    ``"1 day"``, keys older than the watermark are forgotten, which is exact
    when repeats of a delivery arrive within that delay of each other.
    """
    keyed = stream.withWatermark("ingested_at", watermark) if watermark else stream
    distinct = keyed.dropDuplicates(["doc_id", "ingested_at"]).select(
        "doc_id", "ingested_at", "pub_date", "title", "text", "source"
    )
    writer = distinct.writeStream.format("parquet").outputMode("append").option("path", out)
    return run_to_completion(writer, checkpoint, available_now)


# --------------------------------------------------------------------------
# daily volume by publication day


def start_daily_volume(
    stream: DataFrame, out: str, checkpoint: str, mode: str = "whitespace", available_now: bool = True
) -> StreamingQuery:
    """Keep per-outlet daily article, token and distinct-doc counts current.

    Redelivered articles must count once among the distinct docs, so the state
    is one running count per ``(source, pub_date, doc_id)``. Each batch writes
    the new counts of the articles it touched; the current table adds up the
    latest count of each.
    """
    clean = clean_articles(stream).where(F.col("source").isNotNull() & F.col("pub_date").isNotNull())
    docs = clean.groupBy("source", "pub_date", "doc_id").agg(
        F.count("*").alias("articles"), F.sum(token_count(F.col("text"), mode)).alias("tokens")
    )
    writer = docs.writeStream.outputMode("update").foreachBatch(foreach_batch(lambda df, bid: write_batch(df, out, bid)))
    return run_to_completion(writer, checkpoint, available_now)


def current_daily_volume(spark: SparkSession, out: str) -> DataFrame:
    """The current ``(source, pub_date, articles, tokens, distinct_docs)`` table."""
    docs = latest_per_key(read_batches(spark, out), ["source", "pub_date", "doc_id"], ["articles", "tokens"])
    return docs.groupBy("source", "pub_date").agg(
        F.sum("articles").cast("bigint").alias("articles"),
        F.sum("tokens").cast("bigint").alias("tokens"),
        F.count("doc_id").alias("distinct_docs"),
    )


# --------------------------------------------------------------------------
# export files


def start_export_ingest(
    lines: DataFrame, out: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Parse, clean and load export lines as they land.

    ``lines`` is a stream of ``(file_name, line_no, line)``. Each line is handled exactly as by the batch load; each batch appends
    its cleaned rows to ``out`` and its malformed lines to ``quarantine``.
    """
    def batch(df: DataFrame, bid: int) -> None:
        good, bad = article_file_ingest(df)
        write_batch(good, out, bid)
        write_batch(bad, quarantine, bid)

    writer = lines.writeStream.outputMode("append").foreachBatch(foreach_batch(batch))
    return run_to_completion(writer, checkpoint, available_now)


def current_ingested(spark: SparkSession, out: str) -> DataFrame:
    """Every row loaded so far by :func:`start_export_ingest`."""
    return read_batches(spark, out).drop("batch_id")
