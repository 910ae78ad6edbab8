"""Report jobs: topics, event PCA and divergence, from tables or export files.

Each job takes input DataFrames and an output folder, writes its reports
(CSV with a header; Parquet for intermediate tables) and returns the main
result as a DataFrame read from what was computed.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpuslens.operators import divergence as div
from corpuslens.operators import events as ev
from corpuslens.operators import pca
from corpuslens.operators import topics
from corpuslens.operators import vectors
from corpuslens.operators.dense import dense_index, materialize
from corpuslens.sources.csv_io import read_csv_report, write_csv_report
from corpuslens.sources.events import read_events, validate_events
from corpuslens.sources.exports import article_file_ingest

# The three newspapers the reports compare, and the pair for the pairwise divergence.
NEWSPAPERS = ("Gazeta_Codzienna", "Dziennik_Krajowy", "Ekspres_Miejski")
PAIR = ("Gazeta_Codzienna", "Dziennik_Krajowy")

TOPIC_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("topic_id", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("word", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("count_all", T.LongType()),
    ]
)


def _safe_name(label: str) -> str:
    """A folder name that no other label has; ``~`` and hex digits stand for unsafe characters."""
    safe = lambda i, ch: ch.isalnum() or ch == "-" or (i and ch in "_.")
    return "".join(ch if safe(i, ch) else f"~{ord(ch):x}~" for i, ch in enumerate(label))


# --------------------------------------------------------------------------
# export files as articles


def ingested_as_articles(ingested: DataFrame) -> DataFrame:
    """Present cleaned export rows in the shape of feed articles.

    Export lines carry no article id, so ``doc_id`` numbers the lines in
    ``(file_name, line_no)`` order; ``pub_date`` is written back as
    ``d.M.yyyy`` (NULL stays NULL) and ``ingested_at`` is NULL. Every
    article analysis then applies unchanged.
    """
    numbered = dense_index(
        ingested.withColumn("_all", F.lit(0)), ["_all"], ["file_name", "line_no"], "doc_id"
    )
    return numbered.select(
        "doc_id",
        F.date_format("pub_date", "d.M.yyyy").alias("pub_date"),
        "title",
        "text",
        "source",
        F.lit(None).cast("timestamp").alias("ingested_at"),
    )


def ingest_files(article_lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load export lines, write the cleaned table and the quarantine, read them back."""
    spark = article_lines.sparkSession
    good, quarantine = article_file_ingest(article_lines)
    good.write.mode("overwrite").parquet(f"{out_dir}/articles")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/articles"), spark.read.parquet(f"{out_dir}/quarantine")


# --------------------------------------------------------------------------
# topics


def source_topic_reports(
    articles: DataFrame,
    out_dir: str,
    sources: Sequence[str] = NEWSPAPERS,
    k: int = topics.K,
    max_iter: int = 100,
    terms: int = topics.TERMS,
    seed: int = 0,
) -> DataFrame:
    """Fit one model per source and write one CSV report per source.

    Reports go to ``<out_dir>/topics/<source>`` with the header
    ``source,topic_id,rank,word,weight,count_all``. The models are
    independent, but fitted in the same steps; the reports are written
    concurrently from driver threads.
    """
    spark = articles.sparkSession
    found = materialize(topics.all_source_topics(articles, sources, k=k, max_iter=max_iter, terms=terms, seed=seed))

    def one(source: str) -> str:
        path = f"{out_dir}/topics/{_safe_name(source)}"
        write_csv_report(found.where(F.col("source") == source), path, single_file=True)
        return path

    with ThreadPoolExecutor(max_workers=max(1, len(sources))) as pool:
        paths = list(pool.map(one, list(sources)))
    parts = [_read_topic_report(spark, p) for p in paths]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _read_topic_report(spark, path: str) -> DataFrame:
    return read_csv_report(spark, path, TOPIC_REPORT_SCHEMA)


# --------------------------------------------------------------------------
# event PCA


def event_pca_report(
    articles: DataFrame,
    event_list: DataFrame,
    out_dir: str,
    sources: Sequence[str] = NEWSPAPERS,
    k: int = 2,
    top_n: int = 10,
) -> DataFrame:
    """Loadings of the event groups on the top two components, plus top words.

    Writes ``<out_dir>/pca_loadings`` (``names,x,y``) and
    ``<out_dir>/event_top_words`` (``source,event,word,count,position``).
    Fails before writing anything if an event date is invalid or there are
    fewer than two groups.
    """
    validate_events(event_list)
    calendar = ev.event_calendar(read_events(event_list))
    counts = ev.event_term_counts(articles, calendar, sources).persist()
    try:
        dec = pca.top_components(ev.group_cells(counts), k)
        loadings = pca.xy_frame(articles.sparkSession, dec).select("names", "x", "y")
        write_csv_report(loadings, f"{out_dir}/pca_loadings", single_file=True)
        write_csv_report(ev.top_event_words(counts, top_n), f"{out_dir}/event_top_words")
        return loadings
    finally:
        counts.unpersist()


def vector_pca_report(table: DataFrame, key: str, column: str, out_dir: str) -> DataFrame:
    """Scores of each row's vector on the top two components.

    Writes ``<out_dir>/loadings`` (``component,element,loading``) and
    ``<out_dir>/variance`` (``component,eigenvalue,share``, all components).
    """
    found = vectors.vector_components(table, column, [key], 2)
    write_csv_report(found.loadings, f"{out_dir}/loadings", single_file=True)
    write_csv_report(found.variance, f"{out_dir}/variance", single_file=True)
    return found.scores


# --------------------------------------------------------------------------
# divergence


def corpus_divergence_report(articles: DataFrame, out_dir: str, pair: Sequence[str] = PAIR) -> DataFrame:
    """Every outlet against the corpus, plus one outlet against another.

    Writes ``<out_dir>/divergence`` as CSV and returns it read back.
    """
    result = div.corpus_and_pair_divergence(articles, *pair)
    path = f"{out_dir}/divergence"
    write_csv_report(result, path, single_file=True)
    return read_csv_report(articles.sparkSession, path, result.schema)


def reference_divergence(
    articles: DataFrame, sources: Sequence[str] = NEWSPAPERS, pair: Sequence[str] = PAIR
) -> DataFrame:
    """The legacy divergence figures: three outlets against the corpus and one pair."""
    counts = div.legacy_counts(articles)
    corpus_rows = div.kl_to_corpus_compat(articles, sources, counts)
    return corpus_rows.unionByName(div.kl_between_sources_compat(articles, *pair, counts))


# --------------------------------------------------------------------------
# everything from files


def corpus_analysis_run(article_lines: DataFrame, event_list: DataFrame, out_dir: str, max_iter: int = 100) -> DataFrame:
    """Ingest export files, then write topic reports, event PCA and divergence.

    Returns one row per written output: ``(output, path, rows)``.
    """
    spark = article_lines.sparkSession
    validate_events(event_list)
    ingested, quarantine = ingest_files(article_lines, f"{out_dir}/ingest")
    articles = ingested_as_articles(ingested).persist()
    try:
        topic_rows = source_topic_reports(articles, out_dir, max_iter=max_iter)
        loadings = event_pca_report(articles, event_list, out_dir)
        divergences = corpus_divergence_report(articles, out_dir)
        summary = [
            ("articles", f"{out_dir}/ingest/articles", ingested.count()),
            ("quarantine", f"{out_dir}/ingest/quarantine", quarantine.count()),
            ("topics", f"{out_dir}/topics", topic_rows.count()),
            ("pca_loadings", f"{out_dir}/pca_loadings", loadings.count()),
            ("divergence", f"{out_dir}/divergence", divergences.count()),
        ]
    finally:
        articles.unpersist()
    return spark.createDataFrame(summary, "output string, path string, rows bigint")
