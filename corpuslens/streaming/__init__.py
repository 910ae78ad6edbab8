"""Incremental jobs on Structured Streaming.

Sources are folders where files land: Parquet files of feed deliveries
(:func:`article_stream`) or raw export files (:func:`export_file_stream`).
Each job keeps its running state in Spark's checkpointed state store and
writes every micro-batch into its own ``batch_id=<n>`` folder of the output
table through ``foreachBatch``. A batch that is replayed after a failure
overwrites exactly its own folder, so restarts never lose or double count
rows, and readers see only committed batches.
"""

from corpuslens.streaming.common import (
    article_stream,
    export_file_stream,
    export_line_stream,
    latest_per_key,
    read_batches,
    run_to_completion,
)
from corpuslens.streaming.jobs import (
    current_daily_volume,
    current_event_term_counts,
    current_kl_to_corpus,
    current_source_term_counts,
    start_daily_volume,
    start_event_term_counts,
    start_export_ingest,
    start_kl_to_corpus,
    start_redelivery_dedup,
    start_source_term_counts,
)

__all__ = [
    "article_stream",
    "current_daily_volume",
    "current_event_term_counts",
    "current_kl_to_corpus",
    "current_source_term_counts",
    "export_file_stream",
    "export_line_stream",
    "latest_per_key",
    "read_batches",
    "run_to_completion",
    "start_daily_volume",
    "start_event_term_counts",
    "start_export_ingest",
    "start_kl_to_corpus",
    "start_redelivery_dedup",
    "start_source_term_counts",
]
