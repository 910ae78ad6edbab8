"""Word distributions and Kullback-Leibler divergence.

Distributions are long tables ``(*keys, word, prob)``. A divergence
``sum P(w) ln(P(w) / Q(w))`` (in nats) is a join of two distributions on
``word`` and an aggregation; totals are attached by joins with small
per-key tables or as scalar subqueries, so the whole computation is one
lazy plan with no driver round trip. Words missing from either side are
left out of the sum (no smoothing), so a pairwise value is partial and can
be negative; ``shared_words`` and ``shared_mass`` say how much of P the sum
covered.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.operators.cleaning import clean_articles
from corpuslens.operators.dense import materialize
from corpuslens.operators.gram import column_pair_sums, every_pair
from corpuslens.functions.text import strip_quotes
from corpuslens.operators.terms import (
    corpus_counts_from,
    labelled_term_counts,
    source_counts_from,
    term_counts,
)
from corpuslens.operators.tokens import words

CORPUS = "corpus"


# --------------------------------------------------------------------------
# distributions


def corpus_distribution(counts: DataFrame) -> DataFrame:
    """``(word, prob)``: c(w) / N over ``(word, count)`` counts."""
    total = counts.agg(F.sum("count")).scalar()
    return counts.select("word", (F.col("count") / total).alias("prob"))


def _per_key_totals(counts: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    if how == "tokens":
        agg = F.sum("count")
    elif how == "vocabulary":
        agg = F.count(F.lit(1))
    else:
        raise ValueError(f"unknown normalization {how!r}")
    return counts.groupBy(*keys).agg(agg.cast("double").alias("_total"))


def keyed_distribution(counts: DataFrame, keys: Sequence[str], normalize: str = "tokens") -> DataFrame:
    """``(*keys, word, prob)``: counts divided by a per-key total.

    ``normalize='tokens'`` divides by the key's token count (a distribution
    that sums to 1); ``'vocabulary'`` divides by the key's number of
    distinct words. The totals table has one row per key and is joined back,
    so Spark broadcasts it when it is small.
    """
    totals = _per_key_totals(counts, keys, normalize)
    return counts.join(totals, list(keys)).select(
        *keys, "word", (F.col("count") / F.col("_total")).alias("prob")
    )


def source_distribution(counts: DataFrame, normalize: str = "tokens") -> DataFrame:
    """``(source, word, prob)`` per outlet; see :func:`keyed_distribution`."""
    return keyed_distribution(counts, ["source"], normalize)


def corpus_vocabulary_distribution(
    source_counts: DataFrame, corpus_counts: DataFrame, sources: Sequence[str]
) -> DataFrame:
    """``(source, word, prob)`` for every listed source and every corpus word.

    ``prob = c(s, w) / V`` with V the corpus vocabulary size, and 0 where the
    source never uses the word. Each corpus word row is expanded to the
    listed sources with ``explode`` and matched to the counts by an outer
    equi-join, so no cross join is planned.
    """
    v = corpus_counts.agg(F.count(F.lit(1)).cast("double")).scalar()
    picked = source_counts.where(F.col("source").isin(list(sources))).select(
        "source", "word", F.col("count").alias("_c")
    )
    grid = corpus_counts.select(
        "word", F.explode(F.array(*[F.lit(s) for s in sources])).alias("source")
    )
    return grid.join(picked, ["source", "word"], "left").select(
        "source", "word", (F.coalesce(F.col("_c"), F.lit(0)) / v).alias("prob")
    )


# --------------------------------------------------------------------------
# divergence


def divergence(
    p: DataFrame,
    q: DataFrame,
    p_keys: Sequence[str] = (),
    q_keys: Sequence[str] = (),
    on: Sequence[str] = ("word",),
) -> DataFrame:
    """Sum of ``p ln(p / q)`` over words present on both sides.

    ``p`` has columns ``(*p_keys, *on, p)`` and ``q`` has ``(*q_keys, *on, q)``;
    both must be positive. Returns ``(*p_keys, *q_keys, dkl, shared_words,
    shared_mass)`` for every key combination with at least one shared word.
    """
    joined = p.join(q, list(on))
    return joined.groupBy(*p_keys, *q_keys).agg(
        F.sum(F.col("p") * F.ln(F.col("p") / F.col("q"))).alias("dkl"),
        F.count(F.lit(1)).alias("shared_words"),
        F.sum("p").alias("shared_mass"),
    )


def _as(df: DataFrame, prob: str, rename: dict[str, str] | None = None) -> DataFrame:
    out = df.withColumnRenamed("prob", prob)
    for old, new in (rename or {}).items():
        out = out.withColumnRenamed(old, new)
    return out


def kl_to_corpus(articles: DataFrame, mode: str = "whitespace") -> DataFrame:
    """Each outlet's divergence from the pooled corpus (which includes it).

    Rows ``(source_p, source_q='corpus', dkl, shared_words, shared_mass)``,
    one per non-NULL source with tokens. Every word of an outlet is in the
    corpus, so ``shared_mass`` is 1 and ``dkl >= 0``.
    """
    return kl_to_corpus_table(labelled_term_counts(articles, mode))


def kl_to_corpus_from_counts(labelled: DataFrame, keys: Sequence[str] = ("source",)) -> DataFrame:
    """Divergence of each key's distribution from the whole table's, in one pass.

    ``labelled`` is ``(*keys, word, count)`` over every row, with NULL keys
    for rows that count only for the corpus. The corpus count of each word
    is attached with a window partitioned by word (one row per key using the
    word), then each key aggregates::

        dkl = sum c (ln c - ln c_w) / N_k + ln N - ln N_k

    which equals ``sum p ln(p / q)`` with ``p = c / N_k`` and ``q = c_w / N``.
    The counts are read once, so the tokenization is never repeated.
    Returns ``(*keys, dkl, shared_words, shared_mass, tokens)`` for keys with
    no NULL part.
    """
    keys = list(keys)
    with_corpus = labelled.withColumn("_cw", F.sum("count").over(Window.partitionBy("word")))
    per_key = with_corpus.groupBy(*keys).agg(
        F.sum(F.col("count") * (F.ln("count") - F.ln("_cw"))).alias("_a"),
        F.sum("count").alias("_n"),
        F.count(F.lit(1)).alias("shared_words"),
    )
    total = per_key.withColumn("_total", F.sum("_n").over(Window.partitionBy()))
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    n = F.col("_n").cast("double")
    return total.where(present).select(
        *keys,
        (F.col("_a") / n + F.ln(F.col("_total").cast("double")) - F.ln(n)).alias("dkl"),
        "shared_words",
        (n / n).alias("shared_mass"),
        F.col("_n").cast("bigint").alias("tokens"),
    )


def kl_to_corpus_table(labelled: DataFrame) -> DataFrame:
    """``(source_p, source_q='corpus', dkl, shared_words, shared_mass)`` from labelled counts."""
    return kl_to_corpus_from_counts(labelled).select(
        F.col("source").alias("source_p"), F.lit(CORPUS).alias("source_q"), "dkl", "shared_words", "shared_mass"
    )


def distinctive_words(labelled: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` words that add most to each outlet's divergence from the corpus.

    ``labelled`` is ``(source, word, count)`` over every row, NULL sources
    included, as they count for the corpus. A word's ``contribution`` is its
    term ``prob ln(prob / corpus_prob)`` in :func:`kl_to_corpus`; only words
    that the outlet uses more than the corpus does are listed. Returns
    ``(source, position, word, prob, corpus_prob, contribution)``.
    """
    totals = labelled.groupBy("source").agg(F.sum("count").cast("double").alias("_n"))
    totals = totals.withColumn("_total", F.sum("_n").over(Window.partitionBy()))
    shares = (
        labelled.withColumn("_cw", F.sum("count").over(Window.partitionBy("word")))
        .join(totals, "source")
        .select("source", "word", (F.col("count") / F.col("_n")).alias("prob"), (F.col("_cw") / F.col("_total")).alias("corpus_prob"))
        .where(F.col("prob") > F.col("corpus_prob"))
        .withColumn("contribution", F.col("prob") * F.ln(F.col("prob") / F.col("corpus_prob")))
    )
    most_first = Window.partitionBy("source").orderBy(F.col("contribution").desc(), "word")
    return (
        shares.withColumn("position", F.row_number().over(most_first))
        .where(F.col("position") <= n)
        .select("source", "position", "word", "prob", "corpus_prob", "contribution")
    )


def divergence_by_section(articles: DataFrame, sections: DataFrame, mode: str = "whitespace") -> DataFrame:
    """Each outlet's divergence from the corpus, split by section and by cause.

    ``sections`` is ``(doc_id, section)``, one row per article; articles
    without a row there share the NULL section. Returns ``(source, section,
    tokens, share, corpus_share, mix_part, wording_part)`` for every outlet and
    section with tokens. ``mix_part`` grows with the weight that the outlet
    gives to the section, ``wording_part`` with how differently it words the
    section::

        mix_part     = share ln(share / corpus_share)
        wording_part = share * (sum c (ln c - ln c_w) / n + ln N - ln n)

    where ``c`` and ``n`` are the outlet's counts within the section, ``c_w``
    and ``N`` the corpus's. The texts are tokenized once.
    """
    filed = articles.select("doc_id", strip_quotes(F.col("source")).alias("source"), "text").join(
        sections.select("doc_id", "section"), "doc_id", "left"
    )
    counts = term_counts(filed, ["section", "source"], mode)
    in_section = F.sum("count").over(Window.partitionBy("section", "word"))
    parts = (
        counts.withColumn("_cw", in_section)
        .groupBy("section", "source")
        .agg(F.sum(F.col("count") * (F.ln("count") - F.ln("_cw"))).alias("_a"), F.sum("count").alias("tokens"))
    )
    # From here on there is one row per outlet and section.
    total = lambda *keys: F.sum("tokens").over(Window.partitionBy(*keys)).cast("double")
    shares = parts.select(
        "*",
        total("section").alias("_section"),
        (F.col("tokens") / total("source")).alias("share"),
        (total("section") / total()).alias("corpus_share"),
    ).where(F.col("source").isNotNull())
    wording = F.col("_a") / F.col("tokens") + F.ln("_section") - F.ln("tokens")
    return shares.select(
        "source",
        "section",
        F.col("tokens").cast("bigint").alias("tokens"),
        "share",
        "corpus_share",
        (F.col("share") * F.ln(F.col("share") / F.col("corpus_share"))).alias("mix_part"),
        (F.col("share") * wording).alias("wording_part"),
    )


def _pair_sums(per_word: DataFrame, p_norm: str = "tokens") -> DataFrame:
    """One row of shared-word sums from ``(word, cp, cq)`` rows.

    A global aggregation returns exactly one row even over empty input, so
    the result always has its row. ``p_norm`` picks P's denominator: the
    token count of P (``tokens``) or its number of distinct words
    (``vocabulary``). Q is always divided by its token count.
    """
    cp, cq = F.col("cp"), F.col("cq")
    both = (cp > 0) & (cq > 0)
    p_total = F.sum("cp") if p_norm == "tokens" else F.count(F.when(cp > 0, 1))
    sums = per_word.agg(
        p_total.cast("double").alias("np"),
        F.sum("cq").cast("double").alias("nq"),
        F.sum(F.when(both, cp * (F.ln(cp) - F.ln(cq)))).alias("a"),
        F.sum(F.when(both, cp)).cast("double").alias("m"),
        F.count(F.when(both, 1)).alias("shared_words"),
    )
    n_p, n_q = F.col("np"), F.col("nq")
    dkl = F.col("a") / n_p + (F.ln(n_q) - F.ln(n_p)) * F.col("m") / n_p
    return sums.select(
        F.when(F.col("shared_words") > 0, dkl).alias("dkl"),
        F.col("shared_words").cast("bigint").alias("shared_words"),
        F.coalesce(F.col("m") / n_p, F.lit(0.0)).alias("shared_mass"),
    )


def _side_by_side(p_counts: DataFrame, q_counts: DataFrame) -> DataFrame:
    """``(word, cp, cq)``: the two sides' counts per word, 0 where absent."""
    p = p_counts.select("word", F.col("count").alias("cp"), F.lit(0).cast("bigint").alias("cq"))
    q = q_counts.select("word", F.lit(0).cast("bigint").alias("cp"), F.col("count").alias("cq"))
    return p.unionByName(q).groupBy("word").agg(F.sum("cp").alias("cp"), F.sum("cq").alias("cq"))


def kl_between_sources(
    articles: DataFrame, source_p: str, source_q: str, mode: str = "whitespace"
) -> DataFrame:
    """Divergence of one outlet's distribution from another's, over shared words.

    One row ``(source_p, source_q, dkl, shared_words, shared_mass)``; with
    no shared word ``dkl`` is NULL and ``shared_mass`` 0. The two outlets'
    rows are tokenized once and counted per word side by side; one global
    aggregation then gives the totals and the shared sums::

        dkl = sum c_p (ln c_p - ln c_q) / N_p + (ln N_q - ln N_p) * sum c_p / N_p
    """
    labelled = articles.select(strip_quotes(F.col("source")).alias("source"), "text").where(
        F.col("source").isin(source_p, source_q)
    )
    per_word = words(labelled, ["source"], mode).groupBy("word").agg(
        F.count(F.when(F.col("source") == source_p, 1)).alias("cp"),
        F.count(F.when(F.col("source") == source_q, 1)).alias("cq"),
    )
    return _pair_sums(per_word).select(
        F.lit(source_p).alias("source_p"), F.lit(source_q).alias("source_q"), "*"
    )


def monthly_divergence_to_corpus(articles: DataFrame, mode: str = "whitespace") -> DataFrame:
    """Each outlet's divergence from the whole corpus, month by month.

    P is the outlet's distribution over its rows published in the month
    (rows with no valid publication day leave this job); Q is the corpus
    over all rows. Rows ``(source, month, dkl, tokens)`` with ``month`` the
    first day of the month.
    """
    keyed = clean_articles(articles).select(
        "source", F.trunc("pub_date", "month").alias("month"), "text"
    )
    counts = term_counts(keyed, ["source", "month"], mode)
    return kl_to_corpus_from_counts(counts, ["source", "month"]).select("source", "month", "dkl", "tokens")


# --------------------------------------------------------------------------
# all pairs of outlets


def _pair_products(p: np.ndarray, q: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sums over shared words of ``c_p ln c_p``, ``c_p ln c_q``, ``c_p`` and 1."""
    log_p, log_q = (np.log(np.maximum(c, 1.0)) for c in (p, q))
    in_p, in_q = ((c > 0).astype(np.float64) for c in (p, q))
    return (p * log_p).T @ in_q, p.T @ log_q, p.T @ in_q, in_p.T @ in_q


def source_pair_sums(counts: DataFrame) -> DataFrame:
    """Per ordered pair of sources, divergence and overlap over shared words.

    ``counts`` is ``(source, word, count)`` with positive counts. One pass
    over the counts gives, for every pair ``(p, q)``, the sums over words both
    use of ``c_p ln c_p``, ``c_p ln c_q``, ``c_p`` and 1; a source paired with
    itself has its token total ``N`` and vocabulary size ``V``. Then::

        dkl(p, q) = (sum c_p ln c_p - sum c_p ln c_q) / N_p + (ln N_q - ln N_p) * sum c_p / N_p

    which is ``sum P ln(P / Q)`` over shared words with ``P = c_p / N_p`` and
    ``Q = c_q / N_q``. Returns ``(source_p, source_q, dkl, shared_words,
    shared_mass, words_p, words_q)`` for every ordered pair including the
    diagonal; ``dkl`` is NULL when no word is shared.
    """
    sums = materialize(column_pair_sums(counts, "source", _pair_products, ["clogc", "clogq", "mass", "shared"]))
    singles = sums.where("label_a = label_b").select(
        F.col("label_a").alias("label"), F.col("mass").alias("n"), F.col("shared").cast("bigint").alias("words")
    )
    n_p, n_q = F.col("n_a"), F.col("n_b")
    dkl = (F.col("clogc") - F.col("clogq")) / n_p + (F.ln(n_q) - F.ln(n_p)) * F.col("mass") / n_p
    return every_pair(singles, sums).select(
        F.col("label_a").alias("source_p"),
        F.col("label_b").alias("source_q"),
        dkl.alias("dkl"),
        F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared_words"),
        F.coalesce(F.col("mass") / n_p, F.lit(0.0)).alias("shared_mass"),
        F.col("words_a").alias("words_p"),
        F.col("words_b").alias("words_q"),
    )


def kl_all_source_pairs(articles: DataFrame, mode: str = "whitespace") -> DataFrame:
    """Divergence between every ordered pair of distinct outlets with tokens."""
    counts = source_counts_from(labelled_term_counts(articles, mode))
    return source_pair_sums(counts).where(F.col("source_p") != F.col("source_q")).select(
        "source_p", "source_q", "dkl", "shared_words", "shared_mass"
    )


def source_pair_overlap(articles: DataFrame, mode: str = "whitespace") -> DataFrame:
    """Shared and combined vocabulary of every unordered pair of outlets.

    Rows ``(source_a, source_b, shared_words, union_words, jaccard)`` with
    ``source_a < source_b`` in binary order.
    """
    counts = source_counts_from(labelled_term_counts(articles, mode))
    pairs = source_pair_sums(counts).where(F.col("source_p") < F.col("source_q"))
    union = (F.col("words_p") + F.col("words_q") - F.col("shared_words")).cast("bigint")
    return pairs.select(
        F.col("source_p").alias("source_a"),
        F.col("source_q").alias("source_b"),
        "shared_words",
        union.alias("union_words"),
        (F.col("shared_words") / union).alias("jaccard"),
    )


def corpus_and_pair_divergence(articles: DataFrame, source_p: str, source_q: str) -> DataFrame:
    """:func:`kl_to_corpus` and :func:`kl_between_sources` together, from words counted once."""
    labelled = materialize(labelled_term_counts(articles))
    p, q = (source_counts_from(labelled, [source]) for source in (source_p, source_q))
    between = _pair_sums(_side_by_side(p, q)).select(F.lit(source_p).alias("source_p"), F.lit(source_q).alias("source_q"), "*")
    return kl_to_corpus_table(labelled).unionByName(between)


# --------------------------------------------------------------------------
# legacy figures: vocabulary-size denominators, two tokenizations


def legacy_counts(articles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(source, word, count)`` of P's and of Q's tokens, each counted once and read many times.

    P's tokens are split on white space and then unquoted, with empty words
    kept. Q's are split at single spaces.
    """
    return tuple(materialize(labelled_term_counts(articles, mode)) for mode in ("whitespace_keep_empty", "space"))


def kl_to_corpus_compat(
    articles: DataFrame, sources: Sequence[str] | None = None, counts: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """Divergence of each outlet from the corpus, computed the legacy way.

    With ``counts`` from :func:`legacy_counts`, ``P_s(w) = c_P(s, w) / V`` with V
    the number of distinct P-side words over all rows, and ``Q(w) = c_Q(w) /
    N_Q``. One row per non-NULL source (or per listed source), ``dkl`` NULL when
    no word is shared. Not a true divergence.
    """
    labelled_p, labelled_q = counts or legacy_counts(articles)
    v = corpus_counts_from(labelled_p).agg(F.count(F.lit(1)).cast("double")).scalar()
    p = source_counts_from(labelled_p, sources).select(
        F.col("source").alias("source_p"), "word", (F.col("count") / v).alias("p")
    )
    q = _as(corpus_distribution(corpus_counts_from(labelled_q)), "q")
    result = divergence(p, q, ["source_p"]).select("source_p", "dkl")
    if sources is not None:
        names = articles.sparkSession.createDataFrame([(s,) for s in sources], "source_p string")
    else:
        names = clean_articles(articles).select(F.col("source").alias("source_p")).where(
            F.col("source_p").isNotNull()
        )
    return names.distinct().join(result, "source_p", "left").select(
        "source_p", F.lit(CORPUS).alias("source_q"), "dkl"
    )


def kl_between_sources_compat(
    articles: DataFrame, source_p: str, source_q: str, counts: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """Pairwise divergence computed the legacy way, with ``counts`` from :func:`legacy_counts`.

    P is divided by its number of distinct words, Q by its token count. One row;
    ``dkl`` NULL with no shared word.
    """
    if counts is None:
        counts = tuple(labelled_term_counts(articles, mode) for mode in ("whitespace_keep_empty", "space"))
    pc, qc = (source_counts_from(side, [source]) for side, source in zip(counts, (source_p, source_q)))
    return _pair_sums(_side_by_side(pc, qc), p_norm="vocabulary").select(
        F.lit(source_p).alias("source_p"), F.lit(source_q).alias("source_q"), "dkl"
    )
