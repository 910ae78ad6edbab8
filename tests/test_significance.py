"""Confidence intervals, tests of word changes and word bursts against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from corpuslens.operators import bursts, events, intervals, significance
from corpuslens.operators.cleaning import clean_articles
from corpuslens.operators.terms import corpus_totals
from corpuslens.sources.events import read_events
from fixtures import T0, articles_frame, events_frame


def some_articles(seed=1, n=300, outlets=("A", '"B"', "C", None)):
    """Made-up articles over January 2024, some delivered twice or without text."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(40)]
    rows = []
    for i in range(n):
        text = " ".join(rng.choices(words, weights=[40 / (j + 1) for j in range(40)], k=rng.randint(0, 12)))
        day = rng.choice([f"{rng.randint(1, 31)}.1.2024", None])
        rows.append((i, day, "t", rng.choice([text, text, text, None, " "]), rng.choice(outlets), T0))
    return rows + rows[:20] + [(7, "9.1.2024", "t", "w0 changed", "A", T0 + dt.timedelta(days=1))]


def tokens(row):
    return (row[3] or "").replace('"', "").split()


def test_replicates_match_plain_sums(spark):
    rows = some_articles()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # words go on from batch to batch
    try:
        counts = [(r[4] and r[4].strip('"'), r[0], w, n) for r in rows for w, n in Counter(tokens(r)).items()]
        frame = spark.createDataFrame(counts, "source string, doc_id long, word string, count long")
        got = {(r.source, r.replicate): r.dkl for r in intervals.replicate_divergences(frame, 6).collect()}
        keys = {r.doc_id: r.key for r in frame.selectExpr("doc_id", "xxhash64(doc_id) key").distinct().collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    weights = dict(zip(keys, intervals.poisson_weights(np.array(list(keys.values())), 6).tolist()))
    for replicate in range(6):
        used = defaultdict(Counter)
        for source, doc_id, word, n in counts:
            used[source][word] += n * weights[doc_id][replicate]
        corpus = sum(used.values(), Counter())
        for source in "ABC":
            total = sum(used[source].values())
            p = {w: n / total for w, n in used[source].items() if n}
            want = sum(x * math.log(x * sum(corpus.values()) / corpus[w]) for w, x in p.items())
            assert got[source, replicate] == pytest.approx(want, abs=1e-9)
    assert len(got) == 18


def test_weights_are_poisson():
    weights = intervals.poisson_weights(np.random.default_rng(0).integers(-(2**63), 2**63, 5000), 50)
    share = np.bincount(weights.ravel(), minlength=5) / weights.size
    assert share[:5] == pytest.approx([math.exp(-1) / math.factorial(n) for n in range(5)], abs=0.005)
    assert np.abs(np.corrcoef(weights.T) - np.eye(50)).max() < 0.08


def test_intervals_cover_planted_divergences(spark):
    """Eighty outlets write from known distributions; about 95 % of the intervals must hold the true divergence."""
    rng = np.random.default_rng(4)
    shares = rng.dirichlet(np.full(12, 3.0), 80)
    rows = [
        (100 * s + i, None, "t", " ".join(f"w{w}" for w in rng.choice(12, 15, p=p)), f"s{s}", T0)
        for s, p in enumerate(shares)
        for i in range(60)
    ]
    corpus = shares.mean(axis=0)
    found = intervals.divergence_intervals(articles_frame(spark, rows)).collect()
    true = {f"s{s}": float((p * np.log(p / corpus)).sum()) for s, p in enumerate(shares)}
    assert len(found) == 80 and all(r.articles == 60 and r.low <= r.high for r in found)
    assert np.mean([r.low <= true[r.source] <= r.high for r in found]) > 0.87


def plain_tests(rows, event_days):
    held, wrote = defaultdict(set), defaultdict(set)
    for row in rows:
        if row[1] is None or row[4] is None:
            continue
        d, m, y = map(int, row[1].split("."))
        for event, day in event_days:
            away = (dt.date(y, m, d) - day).days
            if 1 <= abs(away) <= 7:
                wrote[row[4].strip('"'), event, away > 0].add(row[0])
                for word in tokens(row):
                    held[row[4].strip('"'), event, word, away > 0].add(row[0])
    found = {}
    for source, event, word in {k[:3] for k in held}:
        n = [len(wrote[source, event, side]) for side in (False, True)]
        if all(n):
            hits = [len(held[source, event, word, side]) for side in (False, True)]
            g = 0.0
            for seen in (hits, [a - b for a, b in zip(n, hits)]):
                g += 2 * sum(o * math.log(o / (sum(seen) * size / sum(n))) for o, size in zip(seen, n) if o)
            found[source, event, word] = (*hits, *n, math.erfc(math.sqrt(max(g, 0) / 2)))
    p = np.sort([v[-1] for v in found.values()])
    q = np.minimum.accumulate((len(p) * p / np.searchsorted(p, p + 1e-12, "right"))[::-1])[::-1]
    return {k: (*v, q[np.searchsorted(p, v[-1] - 1e-12)]) for k, v in found.items()}


def test_word_changes_match_plain_tests(spark):
    """One planted word comes up after an event only; the others don't change."""
    rows = some_articles(n=900)
    rows = [(*r[:3], f"{r[3]} planted", *r[4:]) if r[1] and r[3] and r[4] == "C" and int(r[1].split(".")[0]) > 10 else r for r in rows]
    event_list = events_frame(spark, [("e1", "2024-01-10"), ("e2", "2024-01-20"), ("e2", "2024-01-20"), ("far", "2020-01-01")])
    found = significance.significant_words(clean_articles(articles_frame(spark, rows)), events.event_calendar(read_events(event_list)))
    got = {(r.source, r.event_id, r.word): tuple(r)[3:] for r in found.collect()}
    want = plain_tests(rows, [("e1", dt.date(2024, 1, 10)), ("e2", dt.date(2024, 1, 20))])
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key] == pytest.approx(row, abs=1e-9), key
    assert [key for key, row in got.items() if row[-1] < 0.05] == [("C", "e1", "planted")]


def test_adjusted_p_values_over_many_partitions(spark):
    rng = np.random.default_rng(1)
    p = np.unique(np.round(rng.random(3000) ** 3, 4))
    n = rng.integers(1, 9, len(p))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        levels = spark.createDataFrame(list(zip(p.tolist(), n.tolist())), "p_value double, n long")
        got = {r.p_value: r.q_value for r in significance.adjusted_p_values(levels).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = np.minimum.accumulate((n.sum() * p / np.cumsum(n))[::-1])[::-1]
    assert [got[x] for x in p.tolist()] == pytest.approx(want.tolist())


def plain_bursts(rows):
    by_day, by_word = defaultdict(set), defaultdict(lambda: defaultdict(set))
    for row in rows:
        if row[1]:
            day = dt.datetime.strptime(row[1], "%d.%m.%Y").date()
            by_day[day].add(row[0])
            for word in tokens(row):
                by_word[word][day].add(row[0])
    days = sorted(by_day)
    total = sum(map(len, by_day.values()))
    for word, held in by_word.items():
        usual = sum(map(len, held.values())) / total
        if 2 * usual >= 1:
            continue
        cost = lambda day, p: -len(held[day]) * math.log(p) - (len(by_day[day]) - len(held[day])) * math.log(1 - p)
        best = {0: (0.0, 0, ()), 1: (math.inf, 0, ())}
        for day in days:
            start = (best[0][0] + math.log(len(days)), *best[0][1:])
            calm, busy = min(best[0], best[1]), min(best[1], start)
            best = {0: (calm[0] + cost(day, usual), calm[1], (*calm[2], 0)), 1: (busy[0] + cost(day, 2 * usual), busy[1] + 1, (*busy[2], 1))}
        states = (*min(best.values())[2], 0)
        first = None
        for i, state in enumerate(states):
            if state and first is None:
                first = i
            elif not state and first is not None:
                run = days[first:i]
                yield word, run[0], run[-1], sum(len(held[d]) for d in run), round(sum(cost(d, usual) - cost(d, 2 * usual) for d in run), 6)
                first = None


def test_bursts_match_plain_search(spark, monkeypatch):
    """Two planted bursts, the second up to the last day."""
    monkeypatch.setattr(bursts, "BATCH", 5)
    rows = some_articles(n=1500)
    burst = lambda r, days: r[1] and r[3] and int(r[1].split(".")[0]) in days
    rows = [(*r[:3], r[3] + " storm", *r[4:]) if burst(r, range(12, 16)) or burst(r, range(29, 32)) else r for r in rows]
    got = {(*tuple(r)[:4], round(r.weight, 6)) for r in bursts.word_bursts(clean_articles(articles_frame(spark, rows))).collect()}
    assert got == set(plain_bursts(rows))
    assert {(r[1].day, r[2].day) for r in got if r[0] == "storm"} == {(12, 15), (29, 31)}


def test_daily_counts_stay_in_arrays(spark, capsys):
    """As Python objects, the days of a batch of frequent words fill a worker's memory."""
    bursts.word_bursts(clean_articles(articles_frame(spark, some_articles()))).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "MapInPandas" not in plan


def test_nothing_dated(spark):
    none = clean_articles(articles_frame(spark, [(1, None, "t", "a b", "A", T0)]))
    assert bursts.word_bursts(none).collect() == []
    calendar = events.event_calendar(read_events(events_frame(spark, [("e", "2024-01-10")])))
    assert significance.significant_words(none, calendar).collect() == []


def test_totals_read_the_articles_once(spark, odd):
    plan = corpus_totals(spark.read.parquet(f"{odd}/articles.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
