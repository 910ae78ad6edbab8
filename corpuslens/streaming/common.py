"""Stream sources, batch-folder sinks and readers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from corpuslens.sources.exports import export_file_lines, source_file_name
from corpuslens.sources.tables import ARTICLE_LINES_SCHEMA, ARTICLES_SCHEMA


def article_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed deliveries landing as Parquet files in ``landing_dir``.

    Files are taken oldest first; ``max_files_per_trigger`` bounds a batch.
    """
    reader = spark.readStream.schema(ARTICLES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def export_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines ``(file_name, line_no, line)`` of export files landing in ``landing_dir``.

    Each file is read whole (``wholetext``), so its lines can be numbered;
    ``file_name`` is the file's own name.
    """
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(landing_dir)
    return export_file_lines(files.select(source_file_name().alias("file_name"), "value"))


def export_line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines ``(file_name, line_no, line)`` landing as Parquet files in ``landing_dir``."""
    reader = spark.readStream.schema(ARTICLE_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir).select("file_name", "line_no", "line")


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows into their own folder, replacing a replay."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str | None = None, up_to: int | None = None) -> DataFrame:
    """All committed batches of a batch-folder table, with column ``batch_id``.

    ``up_to`` keeps batches up to and including that id.
    """
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    df = reader.option("basePath", root).parquet(root)
    if up_to is not None:
        df = df.where(F.col("batch_id") <= up_to)
    return df


def latest_per_key(batches: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """For a table of per-batch updates, each key's values from its latest batch."""
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return batches.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def run_to_completion(writer: DataStreamWriter, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a query; with ``available_now``, process what has landed and stop.

    ``available_now`` uses ``Trigger.AvailableNow``: all files present at
    start are processed, in as many batches as the source limits allow, and
    the query then stops. Without it the query keeps running and the caller
    owns it.
    """
    w = writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    query = w.start()
    if available_now:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query failed: {error}")
    return query


def foreach_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a batch function so that it sees ``batch_id`` as a plain int."""

    def run(df: DataFrame, batch_id: int) -> None:
        fn(df, int(batch_id))

    return run
