"""The whole analysis from export lines to written reports, checked in the files themselves."""

from __future__ import annotations

import datetime as dt
import glob
import math
import random
from collections import Counter

import pandas as pd
import pytest

from corpuslens.operators import events
from corpuslens.plans import reports
from corpuslens.sources.events import read_events
from corpuslens.sources.tables import ARTICLE_LINES_SCHEMA
from fixtures import T0, events_frame

EVENTS = [("e1", "2024-01-10"), ("e2", "2024-01-20")]


def read_report(folder):
    (path,) = glob.glob(f"{folder}/part-*.csv")
    return pd.read_csv(path)


@pytest.fixture(scope="module")
def exported():
    """Made-up articles of the three newspapers and one more outlet, and their export lines."""
    rng = random.Random(9)
    words = [f"w{i}" for i in range(25)]
    articles = []
    for i in range(120):
        outlet = [*reports.NEWSPAPERS, "Inna"][i % 4]
        shifted = words[i % 4 :] + words[: i % 4]
        text = " ".join(rng.choices(shifted, weights=range(25, 0, -1), k=20))
        articles.append((dt.date(2024, 1, rng.randint(1, 30)), text, outlet))
    lines = ["date;title;text;source", *[f'"{d:%d.%m.%Y}";"t";"{text}";"{s}"' for d, text, s in articles], "cut short", ""]
    return articles, [("export.csv", i + 1, line, T0) for i, line in enumerate(lines)]


@pytest.fixture(scope="module")
def written(spark, exported, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("reports"))
    lines = spark.createDataFrame(exported[1], ARTICLE_LINES_SCHEMA)
    summary = reports.corpus_analysis_run(lines, events_frame(spark, EVENTS), out, max_iter=5)
    return out, {r.output: (r.path, r.rows) for r in summary.collect()}


def test_summary_counts_what_was_written(spark, written):
    _, summary = written
    assert {name: rows for name, (_, rows) in summary.items()} == {
        "articles": 120, "quarantine": 1, "topics": 3 * 8 * 15, "pca_loadings": 12, "divergence": 5,
    }
    assert spark.read.parquet(summary["articles"][0]).count() == 120


def test_divergence_file(written, exported):
    counts = {s: Counter() for s in {a[2] for a in exported[0]}}
    for _, text, source in exported[0]:
        counts[source].update(text.split())
    counts["corpus"] = sum(counts.values(), Counter())
    found = read_report(f"{written[0]}/divergence")
    assert set(zip(found["source_p"], found["source_q"])) == {(s, "corpus") for s in counts if s != "corpus"} | {reports.PAIR}
    for row in found.itertuples():
        p, q = counts[row.source_p], counts[row.source_q]
        n_p, n_q = sum(p.values()), sum(q.values())
        assert row.dkl == pytest.approx(sum(p[w] / n_p * math.log(p[w] * n_q / n_p / q[w]) for w in p if w in q))


def test_event_files(written, exported):
    days = [(f"{event}_{side}", dt.date.fromisoformat(day), sign) for event, day in EVENTS for side, sign in (("start", -1), ("end", 1))]
    use = Counter()
    for day, text, source in exported[0]:
        for window, event_day, sign in days:
            if 1 <= sign * (day - event_day).days <= 7 and source in reports.NEWSPAPERS:
                use.update((source, window, word) for word in text.split())
    loadings = read_report(f"{written[0]}/pca_loadings")
    assert set(loadings["names"]) == {f"{s}__{w}" for s, w, _ in use}
    assert (loadings[["x", "y"]] ** 2).sum().to_numpy() == pytest.approx([1, 1])
    top = pd.concat(map(pd.read_csv, glob.glob(f"{written[0]}/event_top_words/part-*.csv")))
    groups = {(s, w) for s, w, _ in use}
    want = {g: sorted((-n, w) for (s, e, w), n in use.items() if (s, e) == g)[:10] for g in groups}
    assert len(top) == 10 * len(groups)
    assert all(want[r.source, r.event][r.position - 1] == (-r.count, r.word) for r in top.itertuples(index=False))


def test_topic_files(written, exported):
    for source in reports.NEWSPAPERS:
        use = Counter(w for _, text, s in exported[0] if s == source for w in text.split())
        report = read_report(f"{written[0]}/topics/{source}")
        assert set(report["source"]) == {source} and len(report) == 8 * 15
        assert all(use[r.word] == r.count_all for r in report.itertuples())


def test_wide_matrix_has_a_column_for_each_group(spark, exported):
    rows = [(i, f"{d:%d.%m.%Y}", "t", text, s, T0) for i, (d, text, s) in enumerate(exported[0])]
    articles = spark.createDataFrame(rows, "doc_id long, pub_date string, title string, text string, source string, ingested_at timestamp")
    calendar = events.event_calendar(read_events(events_frame(spark, EVENTS)))
    cells = events.group_cells(events.event_term_counts(articles, calendar, reports.NEWSPAPERS))
    wide = events.event_term_matrix_wide(cells, events.group_names(cells)).toPandas().set_index("word")
    narrow = {(r.word, r.names): r["count"] for r in cells.collect()}
    assert wide.shape == (25, 12)
    assert all(wide.loc[word, name] == narrow.get((word, name), 0) for word in wide.index for name in wide.columns)
