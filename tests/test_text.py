"""Tokenizers and export-line parsing on edge cases and on the real lines."""

from __future__ import annotations

import unicodedata

import pytest

from corpuslens.operators.tokens import tokenize
from corpuslens.sources import tables
from fixtures import T0, articles_frame

# Made-up texts for the tests, with quotes, control characters and odd spacing.
TEXTS = [
    'a " b',
    None,
    "",
    "   ",
    "x\ty\nz",
    "p q",
    "m\u001fn",
    " lead trail ",
    "dwa  spacje",
    '""',
    '"cytat" zwykły',
    unicodedata.normalize("NFD", "żółw") + " żółw",
    "Dom dom",
]


def _tokens(spark, mode):
    rows = [(i, "1.1.2024", "t", t, "S", T0) for i, t in enumerate(TEXTS)]
    out = tokenize(articles_frame(spark, rows), mode).collect()
    got: dict[int, list[str]] = {}
    for r in sorted(out, key=lambda r: (r["doc_id"], r["position"])):
        got.setdefault(r["doc_id"], []).append(r["word"])
    return got


def test_whitespace_matches_python_split(spark):
    got = _tokens(spark, "whitespace")
    for i, t in enumerate(TEXTS):
        want = [] if t is None else t.replace('"', "").split()
        assert got.get(i, []) == want, (t, got.get(i))


def test_keep_empty_matches_split_then_unquote(spark):
    got = _tokens(spark, "whitespace_keep_empty")
    for i, t in enumerate(TEXTS):
        want = [] if t is None else [w.replace('"', "") for w in t.split()]
        assert got.get(i, []) == want, (t, got.get(i))
    assert got[0] == ["a", "", "b"]


def test_space_matches_single_space_split(spark):
    got = _tokens(spark, "space")
    for i, t in enumerate(TEXTS):
        want = [] if t is None else t.replace('"', "").split(" ")
        assert got.get(i, []) == want, (t, got.get(i))
    assert got[2] == [""]


def test_nfd_and_case_are_distinct_words(spark):
    got = _tokens(spark, "whitespace")
    nfd, nfc = got[11]
    assert nfd != nfc
    assert got[12] == ["Dom", "dom"]


# ---------------------------------------------------------------------------
# export lines


def test_day_parsing(spark):
    # made-up publication days, some deliberately invalid
    rows = [(i, d, "t", "x", "S", T0) for i, d in enumerate(
        ["05.03.2024", "5.3.2024", '"5.3.2024"', "30.02.2024", "2024-03-05", None, "29.02.2024", "1.1.20245"]
    )]
    from corpuslens.operators.cleaning import clean_articles

    got = [r["pub_date"] for r in clean_articles(articles_frame(spark, rows)).orderBy("doc_id").collect()]
    iso = [d.isoformat() if d else None for d in got]
    assert iso == ["2024-03-05", "2024-03-05", "2024-03-05", None, None, None, "2024-02-29", None]


def test_bad_event_date_fails(spark):
    from corpuslens.sources.events import read_events, validate_events
    from fixtures import events_frame

    bad = events_frame(spark, [("e", "2024-01-10"), ("f", "2024-02-30")])
    with pytest.raises(ValueError):
        validate_events(bad)
    with pytest.raises(Exception):
        read_events(bad).collect()
