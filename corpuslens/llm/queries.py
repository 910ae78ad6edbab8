"""Jobs over a folder of tables: one function ``(spark, tables_dir)`` for each corpus operator.

``tables_dir`` holds the Parquet tables ``documents (doc_id, text, lang, source,
n_chars)`` and ``pages (page_id, url, html)``. Each job covers the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.llm import byte_pairs, language, licenses, line_templates, mixture, pieces, quality, simhash_dedup, url_rules, warc


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/pages.parquet")


def simhash_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates it belongs to."""
    return simhash_dedup.near_duplicates(documents(spark, tables_dir))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines whose template recurs across the corpus."""
    return line_templates.drop_recurring_lines(documents(spark, tables_dir))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and the verdict on each document."""
    return quality.judge_documents(documents(spark, tables_dir))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in each document."""
    return licenses.scan_licenses(documents(spark, tables_dir))


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from those labelled and not held out."""
    return language.identify_languages(documents(spark, tables_dir))


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document as SentencePiece ids, and the text decoded from them."""
    return pieces.encode_documents(documents(spark, tables_dir))


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC, read the archives back and list what they hold."""
    return warc.archive_index(warc.read_warc(warc.write_warc(pages(spark, tables_dir))))


def url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The allow or block rule that decides each page's URL."""
    return url_rules.judge_urls(pages(spark, tables_dir))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return mixture.mix_documents(documents(spark, tables_dir))


def byte_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of byte-level BPE tokens, and digests of its ids and of the text decoded from them."""
    return byte_pairs.encode_documents(documents(spark, tables_dir)).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
