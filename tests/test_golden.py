"""Hand-sized cases with values worked out by hand or with NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from corpuslens.operators import divergence as div
from corpuslens.operators import events as ev
from corpuslens.operators import pca
from corpuslens.operators import terms
from corpuslens.sources.events import read_events
from fixtures import GOLDEN_ARTICLES, GOLDEN_EVENTS, articles_frame, events_frame


@pytest.fixture(scope="module")
def arts(spark):
    return articles_frame(spark, GOLDEN_ARTICLES)


@pytest.fixture(scope="module")
def calendar(spark):
    return ev.event_calendar(read_events(events_frame(spark, GOLDEN_EVENTS)))


def _counts(df, keys):
    return {tuple(r[k] for k in keys): r["count"] for r in df.collect()}


def test_term_counts_whitespace_and_space(arts):
    ws = _counts(terms.source_term_counts(arts), ["source", "word"])
    assert ws == {
        ("A", "kot"): 3, ("A", "las"): 2, ("A", "dom"): 1, ("A", "pies"): 1,
        ("B", "dom"): 2, ("B", "pies"): 2, ("B", "kot"): 1, ("B", "las"): 1, ("B", "żuk"): 1,
    }
    sp = _counts(terms.source_term_counts(arts, mode="space"), ["source", "word"])
    assert {w: c for (s, w), c in sp.items() if s == "B"} == {
        "pies": 2, "dom": 1, "kot": 1, "las": 1, "": 1, "dom\nżuk": 1,
    }
    assert {w: c for (s, w), c in sp.items() if s == "A"} == {"kot": 3, "las": 2, "dom": 1, "pies": 1}


def _dkl(df):
    return {(r["source_p"], r["source_q"]): r["dkl"] for r in df.collect()}


def test_divergence_default(arts):
    to_corpus = _dkl(div.kl_to_corpus(arts))
    assert to_corpus[("A", "corpus")] == pytest.approx(0.140118, abs=1e-6)
    assert to_corpus[("B", "corpus")] == pytest.approx(0.106466, abs=1e-6)
    assert _dkl(div.kl_between_sources(arts, "A", "B"))[("A", "B")] == pytest.approx(0.470834, abs=1e-6)
    assert _dkl(div.kl_between_sources(arts, "B", "A"))[("B", "A")] == pytest.approx(0.140118, abs=1e-6)
    pairs = _dkl(div.kl_all_source_pairs(arts))
    assert pairs[("A", "B")] == pytest.approx(0.470834, abs=1e-6)
    assert pairs[("B", "A")] == pytest.approx(0.140118, abs=1e-6)


def test_divergence_compat(arts):
    to_corpus = _dkl(div.kl_to_corpus_compat(arts))
    assert to_corpus[("A", "corpus")] == pytest.approx(0.748320, abs=1e-6)
    assert to_corpus[("B", "corpus")] == pytest.approx(0.576376, abs=1e-6)
    assert _dkl(div.kl_between_sources_compat(arts, "A", "B"))[("A", "B")] == pytest.approx(1.976574, abs=1e-6)
    assert _dkl(div.kl_between_sources_compat(arts, "B", "A"))[("B", "A")] == pytest.approx(0.599933, abs=1e-6)


def test_divergence_laws(spark, arts):
    # made-up outlets: identical texts, then disjoint texts
    same = articles_frame(spark, [(1, "1.1.2024", "t", "a b b", "P", None), (2, "1.1.2024", "t", "a b b", "Q", None)])
    assert _dkl(div.kl_between_sources(same, "P", "Q"))[("P", "Q")] == pytest.approx(0.0, abs=1e-12)
    apart = articles_frame(spark, [(1, "1.1.2024", "t", "a", "P", None), (2, "1.1.2024", "t", "b", "Q", None)])
    row = div.kl_between_sources(apart, "P", "Q").collect()[0]
    assert row["dkl"] is None and row["shared_words"] == 0 and row["shared_mass"] == 0.0
    missing = div.kl_between_sources(apart, "P", "nobody").collect()[0]
    assert missing["dkl"] is None


def _cells(arts, calendar):
    return ev.group_cells(ev.event_term_counts(arts, calendar, None))


def test_event_windows_edges(spark, calendar):
    rows = calendar.collect()
    assert len(rows) == 14
    days = {(r["event"], r["day"].isoformat()) for r in rows}
    assert ("e1_start", "2024-01-03") in days and ("e1_end", "2024-01-17") in days
    assert not any(r["day"].isoformat() == "2024-01-10" for r in rows)
    leap = ev.event_calendar(read_events(events_frame(spark, [("x", "2024-03-01"), ("y", "2024-03-04")])))
    leap_days = {(r["event"], r["day"].isoformat()) for r in leap.collect()}
    assert ("x_start", "2024-02-29") in leap_days
    assert ("x_end", "2024-03-02") in leap_days and ("y_start", "2024-03-02") in leap_days


def test_event_matrix(arts, calendar):
    cells = _cells(arts, calendar)
    assert ev.group_names(cells) == ["A__e1_end", "A__e1_start", "B__e1_end", "B__e1_start"]
    matrix = {(r["word"], r["names"]): r["count"] for r in ev.event_term_matrix(cells).collect()}
    expected = {
        "dom": [1, 0, 0, 1], "kot": [1, 2, 1, 0], "las": [0, 0, 1, 0], "pies": [0, 1, 0, 2],
    }
    assert len(matrix) == 16
    for word, row in expected.items():
        assert [matrix[(word, n)] for n in ev.group_names(cells)] == row


def test_pca_golden(spark, arts, calendar):
    cells = _cells(arts, calendar)
    cov = {(r["group_i"], r["group_j"]): r["cov"] for r in pca.group_covariance(cells).collect()}
    assert cov[("A__e1_end", "A__e1_end")] == pytest.approx(0.25)
    assert cov[("A__e1_start", "A__e1_start")] == pytest.approx(0.6875)
    assert cov[("B__e1_end", "B__e1_start")] == pytest.approx(-0.375)
    assert cov[("A__e1_end", "B__e1_end")] == pytest.approx(0.0, abs=1e-15)
    dec = pca.decompose(pca.group_covariance(cells), k=2)
    np.testing.assert_allclose(dec.eigenvalues, [0.985253, 0.652933, 0.236815, 0.0], atol=1e-6)
    assert dec.eigenvalues[-1] == 0.0
    shares = {r["component"]: r["share"] for r in pca.variance_frame(spark, dec).collect()}
    assert [round(shares[i], 6) for i in (1, 2, 3, 4)] == [0.525468, 0.348231, 0.126301, 0.0]
    leading = {r["component"]: (r["eigenvalue"], r["share"]) for r in pca.leading_variance(cells, 2).collect()}
    assert leading == {i + 1: pytest.approx((dec.eigenvalues[i], shares[i + 1])) for i in range(2)}
    expected_xy = {
        "A__e1_end": (-0.201297, 0.131053),
        "A__e1_start": (-0.433641, 0.871460),
        "B__e1_end": (-0.456446, -0.147538),
        "B__e1_start": (0.750395, 0.449015),
    }
    got = {r["names"]: (r["x"], r["y"]) for r in pca.xy_frame(spark, dec).collect()}
    for n, (x, y) in expected_xy.items():
        assert got[n] == pytest.approx((x, y), abs=1e-6)
    sc = {r["word"]: (r["pc1"], r["pc2"]) for r in pca.scores(cells, pca.loadings_frame(spark, dec)).collect()}
    assert sc["kot"] == pytest.approx((-1.525025, 1.726436), abs=1e-6)
    assert sc["pies"] == pytest.approx((1.067149, 1.769490), abs=1e-6)


def test_iterative_components_match_dense(arts, calendar):
    cells = _cells(arts, calendar)
    dec = pca.top_components(cells, k=2, block=4)
    np.testing.assert_allclose(dec.eigenvalues, [0.985253, 0.652933], atol=1e-6)
    np.testing.assert_allclose(dec.vectors[:, 0], [-0.201297, -0.433641, -0.456446, 0.750395], atol=1e-6)


def test_pca_rejects_too_few_groups(arts, calendar):
    cells = _cells(arts, calendar).where(F.col("names") == "A__e1_end")
    with pytest.raises(ValueError):
        pca.decompose(pca.group_covariance(cells), k=2)
    with pytest.raises(ValueError):
        pca.top_components(cells, k=2)


def _random_counts(columns: int, words: int = 400) -> np.ndarray:
    """Made-up counts, words x columns; most cells are 0 but no column is empty."""
    rng = np.random.default_rng(1)
    x = rng.poisson(0.03, (words, columns)) * rng.integers(1, 9, (words, columns))
    x[np.arange(columns) % words, np.arange(columns)] += 1
    return x[x.any(axis=1)]


def _long(spark, x: np.ndarray, label: str):
    rows, cols = np.nonzero(x)
    frame = pd.DataFrame({"word": [f"w{i}" for i in rows], label: [f"g{i:04}" for i in cols], "count": x[rows, cols]})
    return spark.createDataFrame(frame)


def test_pca_of_more_than_a_thousand_groups(spark):
    x = _random_counts(1100)
    x[:, :3] *= 9  # three columns stand out, so the leading directions are distinct
    cells = _long(spark, x, "names")
    table = pca.group_covariance(cells).toPandas().pivot(index="group_i", columns="group_j", values="cov")
    expected = np.cov(x.T, bias=True)
    np.testing.assert_allclose(table.to_numpy(), expected, atol=1e-9)
    values, vectors = np.linalg.eigh(expected)
    dec = pca.top_components(cells, k=2)
    np.testing.assert_allclose(dec.eigenvalues, values[[-1, -2]], rtol=1e-9)
    np.testing.assert_allclose(np.abs(dec.vectors), np.abs(vectors[:, [-1, -2]]), atol=1e-6)


def test_divergence_of_more_than_a_thousand_outlets(spark):
    x = _random_counts(1030).astype(float)
    found = div.source_pair_sums(_long(spark, x.astype(int), "source")).toPandas()
    assert len(found) == 1030**2
    shared = found.pivot(index="source_p", columns="source_q", values="shared_words").to_numpy()
    np.testing.assert_array_equal(shared, (x > 0).T.astype(int) @ (x > 0).astype(int))
    dkl = found.pivot(index="source_p", columns="source_q", values="dkl").to_numpy()
    assert np.isnan(dkl[shared == 0]).all()
    prob = x / x.sum(axis=0)
    for p, q in np.argwhere(shared > 0)[::5000]:
        both = (x[:, p] > 0) & (x[:, q] > 0)
        assert dkl[p, q] == pytest.approx((prob[both, p] * np.log(prob[both, p] / prob[both, q])).sum(), abs=1e-9)


def test_top_event_words_ties_and_short_groups(arts, calendar):
    counts = ev.event_term_counts(arts, calendar, None)
    rows = ev.top_event_words(counts, 10).where(F.col("event") == "e1_start").orderBy("source", "position").collect()
    a = [(r["word"], r["count"], r["position"]) for r in rows if r["source"] == "A"]
    assert a == [("kot", 2, 1), ("pies", 1, 2)]
    b = [(r["word"], r["count"], r["position"]) for r in rows if r["source"] == "B"]
    assert b == [("pies", 2, 1), ("dom", 1, 2)]
