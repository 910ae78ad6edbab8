"""Incremental jobs: stopping and restarting between batches changes nothing.

Deliveries are made up for the tests and land as Parquet files in a fresh
temporary folder, one stage at a time.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from corpuslens.operators import divergence as div
from corpuslens.operators import events as ev
from corpuslens.operators import terms
from corpuslens.sources.events import read_events
from corpuslens.streaming import common, jobs
from fixtures import articles_frame, events_frame
from helpers import normalize


def _deliveries():
    base = dt.datetime(2024, 1, 1, 8, 0, 0)
    rows = []
    for i in range(60):
        day = 1 + (i % 20)
        source = ["A", '"B"', "C", None][i % 4]
        text = " ".join(["kot", "pies", "dom", "las", "żuk"][(i + j) % 5] for j in range(1 + i % 7))
        rows.append((100 + i % 45, f"{day}.1.2024", "t", text, source, base + dt.timedelta(hours=i)))
    # exact repeats and a late delivery for an early day
    rows.append(rows[3])
    rows.append(rows[3])
    rows.append((999, "2.1.2024", "t", "kot kot", "A", base + dt.timedelta(days=90)))
    rows.append((100, "1.1.2024", "t", None, "A", base + dt.timedelta(days=91)))
    return rows


def _stage(spark, rows, stages=3):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    rows = sorted(rows, key=lambda r: r[5])
    step = -(-len(rows) // stages)
    for i in range(0, len(rows), step):
        yield landing, root, articles_frame(spark, rows[i:i + step])


def _run(spark, start):
    rows = _deliveries()
    for landing, root, part in _stage(spark, rows):
        part.write.mode("append").parquet(landing)
        start(common.article_stream(spark, landing, max_files_per_trigger=1), f"{root}/out", f"{root}/ckpt")
    return root, articles_frame(spark, rows)


def _same(a, b):
    assert normalize([tuple(r) for r in a.collect()]) == normalize([tuple(r) for r in b.select(*a.columns).collect()])


def test_streaming_source_term_counts(spark):
    root, arts = _run(spark, lambda s, o, c: jobs.start_source_term_counts(s, o, c))
    _same(jobs.current_source_term_counts(spark, f"{root}/out"), terms.source_term_counts(arts))


def test_streaming_event_counts_place_late_rows_by_publication_day(spark):
    calendar = ev.event_calendar(read_events(events_frame(spark, [("e1", "2024-01-05")])))
    root, arts = _run(spark, lambda s, o, c: jobs.start_event_term_counts(s, calendar, ["A", "B"], o, c))
    batch = ev.event_term_counts(arts, calendar, ["A", "B"]).groupBy("source", "event", "word").agg(
        F.sum("count").alias("count")
    )
    _same(jobs.current_event_term_counts(spark, f"{root}/out"), batch)


def test_streaming_kl_to_corpus(spark):
    root, arts = _run(spark, lambda s, o, c: jobs.start_kl_to_corpus(s, o, c, snapshot_every=2))
    got = {r["source_p"]: r["dkl"] for r in jobs.current_kl_to_corpus(spark, f"{root}/out").collect()}
    want = {r["source_p"]: r["dkl"] for r in div.kl_to_corpus(arts).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert abs(got[k] - want[k]) < 1e-12


def test_streaming_daily_volume(spark):
    root, arts = _run(spark, lambda s, o, c: jobs.start_daily_volume(s, o, c))
    _same(jobs.current_daily_volume(spark, f"{root}/out"), terms.daily_source_volume(arts))


def test_streaming_dedup(spark):
    root, arts = _run(spark, lambda s, o, c: jobs.start_redelivery_dedup(s, o, c))
    out = spark.read.parquet(f"{root}/out")
    _same(out, arts.select(*out.columns).distinct())


def test_rerun_without_new_files_changes_nothing(spark):
    root, arts = _run(spark, lambda s, o, c: jobs.start_source_term_counts(s, o, c))
    before = jobs.current_source_term_counts(spark, f"{root}/out")
    snapshot = normalize([tuple(r) for r in before.collect()])
    jobs.start_source_term_counts(common.article_stream(spark, f"{root}/landing"), f"{root}/out", f"{root}/ckpt")
    after = jobs.current_source_term_counts(spark, f"{root}/out")
    assert normalize([tuple(r) for r in after.collect()]) == snapshot


def test_unfinished_snapshots_are_ignored(spark, tmp_path):
    """A stop in the first snapshot write leaves a folder without data."""
    counts = spark.createDataFrame([("a", "w", 3)], "source string, word string, count long")
    common.write_batch(counts, f"{tmp_path}/counts", 0)
    os.makedirs(f"{tmp_path}/snapshots/batch_id=0/_temporary")
    now = jobs._current_counts(spark, f"{tmp_path}/counts", f"{tmp_path}/snapshots", 1)
    assert [(r.source, r.word, r["count"]) for r in now.collect()] == [("a", "w", 3)]
    common.write_batch(counts, f"{tmp_path}/snapshots", 0)
    now = jobs._current_counts(spark, f"{tmp_path}/counts", f"{tmp_path}/snapshots", 1)
    assert [(r.source, r.word, r["count"]) for r in now.collect()] == [("a", "w", 3)]
