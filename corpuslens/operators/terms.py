"""Term aggregations: counts, vocabularies, totals, document vectors.

Counts are long tables ``(*keys, word, count)``. Every aggregation groups on
real columns, so Spark runs a partial (map-side) hash aggregate before the
shuffle and a hot word or a large outlet only ever contributes one row per
partition to the exchange.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.functions.text import strip_quotes, token_count, tokens
from corpuslens.operators.cleaning import clean_articles, filter_sources
from corpuslens.operators.dense import dense_index
from corpuslens.operators.tokens import words


def term_counts(
    df: DataFrame, keys: Sequence[str] = (), mode: str = "whitespace", text_col: str = "text"
) -> DataFrame:
    """``(*keys, word, count)``: occurrences of each word per key."""
    return (
        words(df, keys, mode, text_col)
        .groupBy(*keys, "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def small_parts(texts: DataFrame, *keys: str) -> DataFrame:
    """Deal out ``texts`` to all shuffle partitions, rows with equal ``keys`` together.

    A task counting words per article or day keeps nearly every word it reads,
    so what it needs grows with its texts, and a stored file can be large. Moving
    the texts first also takes less than moving their words.
    """
    return texts.repartition(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def labelled_term_counts(articles: DataFrame, mode: str = "whitespace") -> DataFrame:
    """``(source, word, count)`` over every row, NULL source included.

    ``source`` has its quotes removed. This is the one aggregation from which
    both per-source and corpus counts are derived, so a job that needs both
    tokenizes the articles once.
    """
    labelled = articles.select(strip_quotes(F.col("source")).alias("source"), "text")
    return term_counts(labelled, ["source"], mode)


def corpus_counts_from(labelled: DataFrame) -> DataFrame:
    """``(word, count)`` for the whole corpus from :func:`labelled_term_counts`."""
    return labelled.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))


def source_counts_from(labelled: DataFrame, sources: Iterable[str] | None = None) -> DataFrame:
    """``(source, word, count)`` for non-NULL sources from :func:`labelled_term_counts`."""
    out = labelled.where(F.col("source").isNotNull())
    if sources is not None:
        out = filter_sources(out, sources)
    return out


def corpus_term_counts(articles: DataFrame, mode: str = "whitespace") -> DataFrame:
    """``(word, count)``: every word's occurrences over all rows."""
    return term_counts(articles.select("text"), [], mode)


def source_term_counts(
    articles: DataFrame, mode: str = "whitespace", sources: Iterable[str] | None = None
) -> DataFrame:
    """``(source, word, count)`` per outlet; rows with NULL source belong to none."""
    labelled = articles.select(strip_quotes(F.col("source")).alias("source"), "text").where(
        F.col("source").isNotNull()
    )
    if sources is not None:
        labelled = filter_sources(labelled, sources)
    return term_counts(labelled, ["source"], mode)


def source_term_matrix(counts: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Word-by-source table: one bigint column per source, 0 where unused.

    Only words used by at least one of ``sources`` get a row. The pivot
    values are passed in, so Spark needs no extra job to discover them.
    """
    picked = filter_sources(counts, sources)
    wide = picked.groupBy("word").pivot("source", list(sources)).agg(F.sum("count"))
    return wide.select(
        "word", *[F.coalesce(F.col(f"`{s}`"), F.lit(0)).cast("bigint").alias(s) for s in sources]
    )


def vocabulary(counts: DataFrame) -> DataFrame:
    """``(source, word, word_id, count_all)``: each outlet's distinct words.

    ``word_id`` numbers an outlet's words 0..V-1 in binary (code point)
    order of the word. No frequency cut-off and no size cap.
    """
    per_word = counts.groupBy("source", "word").agg(F.sum("count").cast("bigint").alias("count_all"))
    return dense_index(per_word, ["source"], ["word"], "word_id").select(
        "source", "word", "word_id", "count_all"
    )


def index_documents(articles: DataFrame, carry: Sequence[str] = ("text",)) -> DataFrame:
    """Cleaned rows with a source, numbered 0..n-1 within each source.

    The order is ``(doc_id, ingested_at)``; identical repeated rows get
    consecutive numbers, and rows without text are numbered too. Returns
    ``source, doc_id, ingested_at``, the columns in ``carry`` and
    ``doc_index``. All of them are shuffled and written once, so carry only
    what is needed.
    """
    clean = clean_articles(articles).where(F.col("source").isNotNull())
    return dense_index(
        clean.select("source", "doc_id", "ingested_at", *carry), ["source"], ["doc_id", "ingested_at"], "doc_index"
    )


def doc_term_counts(articles: DataFrame, mode: str = "whitespace") -> DataFrame:
    """``(source, doc_index, word, count)``, numbered as in :func:`index_documents`.

    Only keys are numbered. Rows with the same source, doc_id and ingested_at
    are repeats of one delivery: their words are counted together and shared out.
    """
    key = ["source", "doc_id", "ingested_at"]
    clean = clean_articles(articles).where(F.col("source").isNotNull())
    numbers = index_documents(articles, carry=())
    repeats = numbers.groupBy(*key).agg(F.count(F.lit(1)).alias("_repeats"))
    counts = term_counts(small_parts(clean.select(*key, "text"), *key), key, mode).join(repeats, key)
    shared = counts.select(*key, "word", (F.col("count") / F.col("_repeats")).cast("bigint").alias("count"))
    return numbers.join(shared, key).select("source", "doc_index", "word", "count")


def doc_vectors(doc_counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """Sparse count vectors: ``(source, doc_index, size, indices, counts)``.

    ``indices`` are the outlet's word ids in strictly ascending order and
    ``counts`` their counts as doubles; ``size`` is the outlet's vocabulary
    size. A document gathers at most its own distinct words, so each
    ``collect_list`` group is bounded by one article.
    """
    sizes = vocab.groupBy("source").agg(F.count(F.lit(1)).cast("int").alias("size"))
    entries = doc_counts.join(vocab.select("source", "word", "word_id"), ["source", "word"])
    grouped = entries.groupBy("source", "doc_index").agg(
        F.array_sort(F.collect_list(F.struct("word_id", "count"))).alias("_e")
    )
    return grouped.join(sizes, "source").select(
        "source",
        "doc_index",
        "size",
        F.transform("_e", lambda e: e["word_id"].cast("int")).alias("indices"),
        F.transform("_e", lambda e: e["count"].cast("double")).alias("counts"),
    )


def corpus_totals(articles: DataFrame, mode: str = "whitespace") -> DataFrame:
    """Distinct words, tokens and documents per outlet and for the corpus.

    Rows: one per non-NULL source with ``scope = 'source'``, and one with
    ``scope = 'corpus'`` and NULL source over every row. ``documents``
    counts rows, including rows without a token. The articles are read once:
    each counts as a NULL word besides its tokens, and every word then has one
    entry for each outlet that uses it and one for the corpus.
    """
    nothing = F.lit(None).cast("string")
    counted = F.concat(F.coalesce(tokens(F.col("text"), mode), F.array().cast("array<string>")), F.array(nothing))
    labelled = articles.select(strip_quotes(F.col("source")).alias("source"), F.explode(counted).alias("word"))
    counts = labelled.groupBy("source", "word").agg(F.count(F.lit(1)).alias("count"))
    # The corpus has a row even if there are no articles.
    counts = counts.unionByName(articles.sparkSession.range(1).select(nothing.alias("source"), nothing.alias("word"), F.lit(0).alias("count")))
    entry = F.struct(F.lit("source").alias("scope"), "source", "count")
    per_word = counts.groupBy("word").agg(
        F.collect_list(F.when(F.isnotnull("source"), entry)).alias("outlets"),
        F.array(F.struct(F.lit("corpus").alias("scope"), nothing.alias("source"), F.sum("count").alias("count"))).alias("corpus"),
    )
    is_word = F.isnotnull("word")
    return (
        per_word.select("word", F.explode(F.concat("outlets", "corpus")).alias("entry"))
        .select("word", "entry.*")
        .groupBy("scope", "source")
        .agg(
            F.count("word").alias("distinct_words"),
            F.coalesce(F.sum(F.when(is_word, F.col("count"))), F.lit(0)).cast("bigint").alias("tokens"),
            F.coalesce(F.sum(F.when(~is_word, F.col("count"))), F.lit(0)).cast("bigint").alias("documents"),
        )
    )


def top_words(
    counts: DataFrame, group_cols: Sequence[str], n: int, position_col: str = "position"
) -> DataFrame:
    """The ``n`` most frequent words per group, ties broken by word.

    Spark plans the ``row_number() <= n`` filter as a window group limit, so
    each partition keeps only its own top ``n`` per group before the shuffle
    and a large group never reaches one task whole.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.col("count").desc(), F.col("word").asc())
    return (
        counts.withColumn(position_col, F.row_number().over(w))
        .where(F.col(position_col) <= n)
        .withColumn(position_col, F.col(position_col).cast("int"))
    )


def top_source_words(counts: DataFrame, n: int = 20) -> DataFrame:
    """``(source, position, word, count)``: each outlet's ``n`` commonest words."""
    return top_words(counts, ["source"], n).select("source", "position", "word", "count")


def daily_source_volume(articles: DataFrame, mode: str = "whitespace") -> DataFrame:
    """Articles, tokens and distinct doc ids per (source, publication day)."""
    clean = clean_articles(articles).where(
        F.col("source").isNotNull() & F.col("pub_date").isNotNull()
    )
    return clean.groupBy("source", "pub_date").agg(
        F.count(F.lit(1)).alias("articles"),
        F.sum(token_count(F.col("text"), mode)).cast("bigint").alias("tokens"),
        F.count_distinct("doc_id").alias("distinct_docs"),
    )


def weekly_source_volume(articles: DataFrame, mode: str = "whitespace") -> DataFrame:
    """Articles, tokens and distinct doc ids per source and ISO week of publication.

    ``week_start`` is the week's Monday; ``iso_year`` is the year of its Thursday.
    """
    clean = clean_articles(articles).where(F.col("source").isNotNull() & F.col("pub_date").isNotNull())
    weekly = clean.groupBy("source", F.trunc("pub_date", "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("articles"),
        F.sum(token_count(F.col("text"), mode)).cast("bigint").alias("tokens"),
        F.count_distinct("doc_id").alias("distinct_docs"),
    )
    return weekly.select(
        "source",
        "week_start",
        F.year(F.date_add("week_start", 3)).alias("iso_year"),
        F.weekofyear("week_start").alias("iso_week"),
        "articles",
        "tokens",
        "distinct_docs",
    )
