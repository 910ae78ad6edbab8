"""One job per published query, each a function ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the Parquet tables ``articles``,
``article_sections``, ``article_lines`` and ``event_list``. Jobs that must write output (reports,
ingested tables, calendars) write below a fresh folder under the session's
checkpoint folder (see :mod:`corpuslens.session`) and return what they
wrote, read back.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.operators import approx, bursts, current
from corpuslens.operators import divergence as div
from corpuslens.operators import events as ev
from corpuslens.operators import intervals, lead_lag, pca, significance, summaries
from corpuslens.operators import terms
from corpuslens.operators.cleaning import clean_articles as _clean
from corpuslens.operators.cleaning import filter_sources as _filter
from corpuslens.operators.dense import materialize
from corpuslens.operators.tokens import tokenize
from corpuslens.plans import reports
from corpuslens.plans.reports import NEWSPAPERS, PAIR
from corpuslens.session import ensure_checkpoint_dir, scratch_path
from corpuslens.sources import tables
from corpuslens.sources.csv_io import read_csv_report, write_csv_report
from corpuslens.sources.events import read_events as _read_events
from corpuslens.sources.events import validate_events

GAZETA, DZIENNIK = PAIR
# Iterations of the fit_topics / describe_topics model; the full summaries use 100.
QUICK_ITERATIONS = 10
# Two years, most of one year, the turn of the year, and a single day.
SUMMARY_RANGES = (
    ("2023-01-01", "2024-12-31"),
    ("2023-05-17", "2023-11-08"),
    ("2023-12-18", "2024-01-07"),
    ("2024-02-29", "2024-02-29"),
)


def _articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.articles(spark, tables_dir)


def _calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.event_calendar(_read_events(tables.event_list(spark, tables_dir)))


# --------------------------------------------------------------------------
# sources, cleaning, tokens


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed event ids and days; an invalid day fails the job."""
    event_list = tables.event_list(spark, tables_dir)
    validate_events(event_list)
    return _read_events(event_list)


def clean_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles with quotes stripped from day and source, and the day parsed."""
    return _clean(_articles(spark, tables_dir))


def filter_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned articles of the three newspapers."""
    return _filter(_clean(_articles(spark, tables_dir)), NEWSPAPERS)


def tokenize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens: quotes removed, split on runs of white space."""
    return tokenize(_articles(spark, tables_dir), "whitespace")


def tokenize_keep_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens: split on runs of white space, then quotes removed; empty words kept."""
    return tokenize(_articles(spark, tables_dir), "whitespace_keep_empty")


def tokenize_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens: quotes removed, split at every single space; empty words kept."""
    return tokenize(_articles(spark, tables_dir), "space")


def csv_report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write cleaned articles as CSV, overwriting, and read them back exactly."""
    clean = _clean(_articles(spark, tables_dir))
    path = scratch_path(spark, "csv_report_export")
    write_csv_report(clean, path)
    return read_csv_report(spark, path, clean.schema)


def article_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the export lines into a cleaned table and a quarantine; return the table."""
    out = scratch_path(spark, "article_file_ingest")
    ingested, _ = reports.ingest_files(tables.article_lines(spark, tables_dir), out)
    return ingested


def event_calendar_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the event list, expand it to its calendar and write it as a table."""
    event_list = tables.event_list(spark, tables_dir)
    validate_events(event_list)
    calendar = ev.event_calendar(_read_events(event_list)).select(
        "event_id", "event_date", "phase", "event", "day"
    )
    path = scratch_path(spark, "event_calendar")
    calendar.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def article_feed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each doc_id's latest delivery with its number of distinct deliveries."""
    return current.current_articles(_articles(spark, tables_dir))


# --------------------------------------------------------------------------
# term aggregations


def corpus_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.corpus_term_counts(_articles(spark, tables_dir))


def source_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.source_term_counts(_articles(spark, tables_dir))


def source_term_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = terms.source_term_counts(_articles(spark, tables_dir), sources=NEWSPAPERS)
    return terms.source_term_matrix(counts, NEWSPAPERS)


def source_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.vocabulary(terms.source_term_counts(_articles(spark, tables_dir)))


def corpus_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.corpus_totals(_articles(spark, tables_dir))


def index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.index_documents(_articles(spark, tables_dir), carry=()).select(
        "source", "doc_index", "doc_id", "ingested_at"
    )


def doc_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.doc_term_counts(_articles(spark, tables_dir))


def doc_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    articles = _articles(spark, tables_dir)
    vocab = terms.vocabulary(terms.source_term_counts(articles))
    return terms.doc_vectors(terms.doc_term_counts(articles), vocab)


def top_source_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.top_source_words(terms.source_term_counts(_articles(spark, tables_dir)), 20)


def daily_source_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.daily_source_volume(_articles(spark, tables_dir))


def weekly_source_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.weekly_source_volume(_articles(spark, tables_dir))


# --------------------------------------------------------------------------
# distributions and divergence


def word_distribution_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return div.corpus_distribution(terms.corpus_term_counts(_articles(spark, tables_dir)))


def word_distribution_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return div.source_distribution(terms.source_term_counts(_articles(spark, tables_dir)), "tokens")


def word_distribution_source_vocab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return div.source_distribution(terms.source_term_counts(_articles(spark, tables_dir)), "vocabulary")


def word_distribution_corpus_vocab(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = terms.labelled_term_counts(_articles(spark, tables_dir))
    return div.corpus_vocabulary_distribution(
        terms.source_counts_from(labelled), terms.corpus_counts_from(labelled), NEWSPAPERS
    )


def kl_to_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return div.kl_to_corpus(_articles(spark, tables_dir))


def distinctive_source_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that add most to each outlet's divergence from the corpus."""
    return div.distinctive_words(terms.labelled_term_counts(_articles(spark, tables_dir)), 10)


def section_divergence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sections an outlet fills, and its wording within them, set it apart from the corpus."""
    return div.divergence_by_section(_articles(spark, tables_dir), tables.article_sections(spark, tables_dir))


def kl_between_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return div.kl_between_sources(_articles(spark, tables_dir), GAZETA, DZIENNIK)


def kl_to_corpus_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return div.kl_to_corpus_compat(_articles(spark, tables_dir))


def kl_between_sources_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return div.kl_between_sources_compat(_articles(spark, tables_dir), GAZETA, DZIENNIK)


def kl_all_source_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return div.kl_all_source_pairs(_articles(spark, tables_dir))


def monthly_divergence_to_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return div.monthly_divergence_to_corpus(_articles(spark, tables_dir))


def source_pair_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return div.source_pair_overlap(_articles(spark, tables_dir))


def divergence_confidence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each outlet's divergence from the corpus with its 95% confidence interval."""
    return intervals.divergence_intervals(_articles(spark, tables_dir))


def corpus_divergence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "corpus_divergence_report")
    return reports.corpus_divergence_report(_articles(spark, tables_dir), out)


def reference_divergence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reference_divergence(_articles(spark, tables_dir))


def divergence_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "divergence_from_files")
    ingested, _ = reports.ingest_files(tables.article_lines(spark, tables_dir), f"{out}/ingest")
    articles = reports.ingested_as_articles(ingested)
    return reports.corpus_divergence_report(articles, out)


def outlet_lead_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which outlets write first, by their daily word use at lags of up to a week."""
    return lead_lag.lead_lag(_clean(_articles(spark, tables_dir)))


# --------------------------------------------------------------------------
# approximate summaries


def date_range_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a summary of each outlet and day; answer the vocabulary of some ranges of days from them."""
    path = scratch_path(spark, "daily_summaries")
    summaries.daily_summaries(_clean(_articles(spark, tables_dir))).write.parquet(path)
    asked = ", ".join(f"(date'{first}', date'{last}')" for first, last in SUMMARY_RANGES)
    ranges = spark.sql(f"SELECT * FROM VALUES {asked} AS ranges(from_day, to_day)")
    return summaries.range_vocabulary(spark.read.parquet(path), ranges)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_words(_articles(spark, tables_dir))


def approx_top_source_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_words(_articles(spark, tables_dir), n=20, eps=0.001)


def approx_doc_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_length_quantiles(_articles(spark, tables_dir))


# --------------------------------------------------------------------------
# event windows


def event_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _calendar(spark, tables_dir).select("event_id", "event", "day_offset", "day")


def join_event_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _clean(_articles(spark, tables_dir))
    joined = ev.join_event_windows(clean, _calendar(spark, tables_dir))
    return joined.select("doc_id", "ingested_at", "source", "pub_date", "event")


def event_articles_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event window's articles without later corrections and late deliveries."""
    return ev.articles_as_of(_articles(spark, tables_dir), _calendar(spark, tables_dir))


def _event_counts(spark: SparkSession, tables_dir: str, mode: str = "whitespace", sources=NEWSPAPERS) -> DataFrame:
    return ev.event_term_counts(_articles(spark, tables_dir), _calendar(spark, tables_dir), sources, mode)


def event_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _event_counts(spark, tables_dir).groupBy("source", "event", "word").agg(
        F.sum("count").cast("bigint").alias("count")
    )


def event_term_counts_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _event_counts(spark, tables_dir, "space").groupBy("source", "event", "word").agg(
        F.sum("count").cast("bigint").alias("count")
    )


def _cells(spark: SparkSession, tables_dir: str, sources=NEWSPAPERS) -> DataFrame:
    return ev.group_cells(_event_counts(spark, tables_dir, sources=sources))


def event_term_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.event_term_matrix(materialize(_cells(spark, tables_dir)))


def event_term_matrix_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = materialize(_cells(spark, tables_dir))
    return ev.event_term_matrix_wide(cells, ev.group_names(cells))


def top_event_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.top_event_words(_event_counts(spark, tables_dir), 10)


def event_word_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.event_word_shift(_event_counts(spark, tables_dir), 10)


def event_window_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.event_window_divergence(_event_counts(spark, tables_dir))


def event_window_divergence_to_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each outlet's word use around an event lies from the corpus."""
    counts = _event_counts(spark, tables_dir, sources=None)
    return ev.event_window_divergence_to_corpus(counts, word_distribution_corpus(spark, tables_dir))


def significant_event_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which words each outlet used more or less in the week after an event, tested together."""
    return significance.significant_words(_clean(_articles(spark, tables_dir)), _calendar(spark, tables_dir))


def word_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each word was used far more than usual."""
    return bursts.word_bursts(_clean(_articles(spark, tables_dir)))


# --------------------------------------------------------------------------
# principal components


def event_covariance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pca.group_covariance(_cells(spark, tables_dir))


def pca_loadings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pca.loadings_frame(spark, pca.top_components(_cells(spark, tables_dir)))


def pca_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = materialize(_cells(spark, tables_dir))
    return pca.scores(cells, pca.loadings_frame(spark, pca.top_components(cells)))


def pca_variance_explained(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pca.variance_frame(spark, pca.decompose(event_covariance(spark, tables_dir), k=1))


def event_pca_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "event_pca_report")
    return reports.event_pca_report(_articles(spark, tables_dir), tables.event_list(spark, tables_dir), out)


def event_pca_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "event_pca_from_files")
    event_list = tables.event_list(spark, tables_dir)
    validate_events(event_list)
    ingested, _ = reports.ingest_files(tables.article_lines(spark, tables_dir), f"{out}/ingest")
    return reports.event_pca_report(reports.ingested_as_articles(ingested), event_list, out)


def event_pca_all_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top two components over every outlet's event groups, iteratively."""
    return pca.xy_frame(spark, pca.top_components(_cells(spark, tables_dir, sources=None)))


# --------------------------------------------------------------------------
# topic models


def vector_pca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of each embedding on the top two components; loadings and variance are written beside them."""
    out = scratch_path(spark, "vector_pca")
    return reports.vector_pca_report(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id", "embedding", out)


def _model_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the models of this folder's whole corpus are saved."""
    return f"{ensure_checkpoint_dir(spark)}/corpuslens/corpus-topics-{sha256(tables_dir.encode()).hexdigest()[:16]}"


def source_topic_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "source_topic_reports")
    return reports.source_topic_reports(_articles(spark, tables_dir), out)


def topic_reports_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "topic_reports_from_files")
    ingested, _ = reports.ingest_files(tables.article_lines(spark, tables_dir), f"{out}/ingest")
    return reports.source_topic_reports(reports.ingested_as_articles(ingested), out)


def corpus_analysis_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "corpus_analysis_run")
    return reports.corpus_analysis_run(
        tables.article_lines(spark, tables_dir), tables.event_list(spark, tables_dir), out
    )
