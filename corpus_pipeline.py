"""A training corpus from raw documents, in five stages.

Documents of poor quality go, boilerplate lines are removed, one document of
each group of near-duplicates stays, sources are mixed to their target weights,
and the texts are encoded for training. Each stage reads the table that the one
before it wrote, so a lost executor never repeats an earlier stage.

    import corpus_pipeline
    encoded = corpus_pipeline.run(spark, "/data/corpus")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpuslens.llm import line_templates, mixture, pieces, quality, simhash_dedup
from corpuslens.llm.staging import staged


# Notes and captions of a few words are good text, so only shorter scraps go for their length.
MIN_WORDS = 5


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.keep_good_documents(docs, min_words=MIN_WORDS)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The same documents without recurring boilerplate lines."""
    return line_templates.drop_recurring_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixture.write_out_mix(docs)


def piece_encoding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts as SentencePiece ids."""
    return pieces.encode_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mixture", source_mixture),
    ("piece_encoding", piece_encoding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table; return the encoded corpus."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name)
    return docs
