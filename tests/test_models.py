"""Topic models and approximate summaries: laws and error bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpuslens.operators import approx, terms
from corpuslens.sources import tables

GAZETA = "Gazeta_Codzienna"


def test_approx_bounds(spark, sf001):
    arts = tables.articles(spark, sf001)
    exact = {r["source"]: r for r in terms.corpus_totals(arts).where(F.col("scope") == "source").collect()}
    for r in approx.approx_distinct_words(arts).collect():
        e = exact[r["source"]]
        assert abs(r["distinct_words"] - e["distinct_words"]) <= 0.05 * e["distinct_words"]
        assert r["tokens"] == e["tokens"]
    counts = terms.source_term_counts(arts).toPandas()
    est = approx.approx_top_words(arts, 20, 0.001).toPandas()
    for source, g in counts.groupby("source"):
        n = g["count"].sum()
        e = 0.001 * n
        ordered = g.sort_values("count", ascending=False)["count"].values
        t = ordered[19] if len(ordered) >= 20 else 0
        mine = est[est["source"] == source]
        assert len(mine) <= 20 and mine["word"].is_unique
        true = g.set_index("word")["count"]
        for _, row in mine.iterrows():
            c = true[row["word"]]
            assert abs(row["est_count"] - c) <= e
            assert c >= t - 2 * e
        must = set(g[g["count"] > t + 2 * e]["word"])
        assert must <= set(mine["word"])


def test_length_quantile_ranks(spark, sf001):
    arts = tables.articles(spark, sf001)
    from corpuslens.functions.text import strip_quotes, token_count

    lengths = arts.select(strip_quotes(F.col("source")).alias("source"), token_count(F.col("text")).alias("n")).toPandas()
    for r in approx.approx_length_quantiles(arts).collect():
        vals = np.sort(lengths[lengths["source"] == r["source"]]["n"].values)
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.5, r["q50"]), (0.9, r["q90"]), (0.99, r["q99"])):
            assert v in vals
            lo = np.searchsorted(vals, v, side="left")
            hi = np.searchsorted(vals, v, side="right")
            assert lo <= (q + 0.01) * n and hi >= (q - 0.01) * n


def plain_masses(docs, shares, k, steps):
    """Each word's masses after some steps of expectation-maximization, entry by entry."""
    words = sorted({w for d in docs for w in d})
    parts = {(i, w): n * shares[i] / shares[i].sum() for i, d in enumerate(docs) for w, n in d.items()}
    for _ in range(steps + 1):
        article = [sum(parts[i, w] for w in d) for i, d in enumerate(docs)]
        word = {w: sum(parts[i, w] for i, d in enumerate(docs) if w in d) for w in words}
        last, total = word, sum(word.values())
        for i, w in parts:
            x = (article[i] + 50 / k) * (word[w] + 0.1) / (total + 0.1 * len(words))
            parts[i, w] = docs[i][w] * x / x.sum()
    return last
