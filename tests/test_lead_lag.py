"""Lagged correlations between outlets against plain sums, and a planted delay."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from corpuslens.operators import lead_lag
from corpuslens.operators.cleaning import clean_articles
from fixtures import T0, articles_frame

WORDS = [f"w{i}" for i in range(15)]


def day(n):
    return (dt.date(2024, 1, 1) + dt.timedelta(days=n)).strftime("%d.%m.%Y")


def plain_correlations(rows):
    use = defaultdict(lambda: defaultdict(Counter))
    for row in rows:
        if row[1] and row[4] and row[3] and row[3].split():
            use[row[4]][dt.datetime.strptime(row[1], "%d.%m.%Y").date()].update(row[3].split())
    centred = {}
    for source, by_day in use.items():
        if len(by_day) > 1:
            share = {d: {w: n / sum(c.values()) for w, n in c.items()} for d, c in by_day.items()}
            mean = {w: sum(s.get(w, 0) for s in share.values()) / len(share) for w in WORDS}
            centred[source] = {d: {w: s.get(w, 0) - mean[w] for w in WORDS} for d, s in share.items()}
    square = {s: sum(x * x for u in by_day.values() for x in u.values()) for s, by_day in centred.items()}
    for a in centred:
        for b in centred:
            for lag in range(8) if a != b else ():
                later = ((u, centred[b].get(d + dt.timedelta(days=lag))) for d, u in centred[a].items())
                total = sum(u[w] * v[w] for u, v in later if v for w in WORDS)
                scale = math.sqrt(square[a] * square[b])
                yield (a, b, lag), total / scale if scale > 1e-20 else None


def test_correlations_match_plain_sums(spark, monkeypatch):
    """Outlet B prints A's articles two days later; one day lies years away; C prints the same every day."""
    monkeypatch.setattr(lead_lag, "BLOCK_CELLS", 500)
    rng = random.Random(6)
    text = lambda: " ".join(rng.choices(WORDS, k=rng.randint(1, 9)))
    rows = []
    for n in [*range(12), *range(15, 30), 3000]:
        copy = text()
        rows += [(n, day(n), "t", copy, "A", T0), (n + 100, day(n + 2), "t", copy, "B", T0), (n + 200, day(n), "t", "w1 w2", "C", T0)]
        rows += [(n + 300, day(n + rng.randint(0, 3)), "t", text(), "D", T0)]
    rows += [(900, day(3), "t", text(), "once", T0), (901, None, "t", text(), "A", T0), (902, day(2), "t", None, "once", T0), rows[5]]
    got = {tuple(r)[:3]: r.correlation for r in lead_lag.lead_lag(clean_articles(articles_frame(spark, rows))).collect()}
    want = dict(plain_correlations(rows))
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert got[key] == (value if value is None else pytest.approx(value, abs=1e-9)), key
    assert max((v, k) for k, v in got.items() if v is not None and k[0] == "A")[1] == ("A", "B", 2)


def test_no_dated_articles(spark):
    assert lead_lag.lead_lag(clean_articles(articles_frame(spark, [(1, None, "t", "a", "A", T0)]))).collect() == []
