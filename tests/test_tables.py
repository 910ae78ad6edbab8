"""Dense ids, current-article merges, CSV round trips and plan shape."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from corpuslens.operators import current, terms
from corpuslens.operators.cleaning import clean_articles
from corpuslens.operators.dense import dense_index
from corpuslens.sources import tables
from corpuslens.sources.csv_io import read_csv_report, write_csv_report
from helpers import normalize


def test_dense_ids_are_gap_free_and_stable(spark, odd):
    arts = tables.articles(spark, odd)
    base = {(r["source"], r["word"]): r["word_id"] for r in terms.vocabulary(terms.source_term_counts(arts)).collect()}
    shuffled = terms.vocabulary(terms.source_term_counts(arts.repartition(7)))
    again = {(r["source"], r["word"]): r["word_id"] for r in shuffled.collect()}
    assert base == again
    by_source: dict[str, list[int]] = {}
    for (s, _), i in base.items():
        by_source.setdefault(s, []).append(i)
    for ids in by_source.values():
        assert sorted(ids) == list(range(len(ids)))
    for s in by_source:
        words = sorted(w for (src, w) in base if src == s)
        assert [base[(s, w)] for w in words] == list(range(len(words)))


def test_document_index_orders_by_doc_and_delivery(spark, odd):
    idx = terms.index_documents(tables.articles(spark, odd)).toPandas()
    for _, g in idx.groupby("source"):
        g = g.sort_values("doc_index")
        assert list(g["doc_index"]) == list(range(len(g)))
        keys = list(zip(g["doc_id"], g["ingested_at"]))
        assert keys == sorted(keys)


def test_dense_index_with_tiny_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") % 3).cast("string").alias("g"), (F.col("id") * 7 % 1000).alias("k"))
    out = dense_index(df, ["g"], ["k"], "i", num_partitions=13).toPandas()
    for _, grp in out.groupby("g"):
        grp = grp.sort_values("k")
        assert list(grp["i"]) == list(range(len(grp)))


def test_merge_batches_equals_direct(spark, odd):
    arts = tables.articles(spark, odd)
    direct = normalize([tuple(r) for r in current.current_articles(arts).collect()])
    micros = F.unix_micros("ingested_at")
    qs = arts.select(micros.alias("t")).approxQuantile("t", [0.3, 0.7], 0.0)
    parts = [arts.where(micros < qs[0]), arts.where((micros >= qs[0]) & (micros < qs[1])), arts.where(micros >= qs[1])]
    root = tempfile.mkdtemp(prefix="merge-")
    version = 0
    for part in [*parts, parts[1], parts[2]]:
        current.merge_into_table(spark, root, part, version)
        version += 1
    merged = current.read_current_table(spark, root)
    assert normalize([tuple(r) for r in merged.collect()]) == direct
    replay = spark.read.parquet(f"{root}/version={version - 1}")
    assert replay.count() <= parts[2].select("doc_id").distinct().count()


def test_csv_round_trip_keeps_every_value(spark, odd):
    clean = clean_articles(tables.articles(spark, odd))
    # a made-up row with an empty title, quotes, separators and padding
    extra = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), "", ' a, "b"; c ', None, dt.datetime(2024, 1, 1, 0, 0, 0, 1))],
        clean.schema,
    )
    data = clean.unionByName(extra)
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv_report(data, path)
    write_csv_report(data, path)
    back = read_csv_report(spark, path, data.schema)
    assert normalize([tuple(r) for r in back.collect()]) == normalize([tuple(r) for r in data.collect()])


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counting_plans_stay_in_the_jvm(spark, sf001):
    arts = tables.articles(spark, sf001)
    for df in (terms.source_term_counts(arts), terms.corpus_totals(arts)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_source_filter_reaches_the_scan(spark, sf001):
    arts = tables.articles(spark, sf001)
    counts = terms.source_term_counts(arts, sources=["Gazeta_Codzienna"])
    text = counts._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(source)" in text
    assert "ReadSchema: struct<text:string,source:string>" in text


def _executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_words_use_partial_window_limit(spark, sf001):
    from corpuslens.plans import queries

    assert "WindowGroupLimit" in _executed(queries.top_source_words(spark, sf001))


def test_divergence_plans_have_no_nested_loops_and_tokenize_once(spark, sf001):
    from corpuslens.plans import queries

    for name in ("kl_to_corpus", "kl_between_sources", "monthly_divergence_to_corpus", "kl_all_source_pairs"):
        plan = _executed(getattr(queries, name)(spark, sf001))
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan, name
        final = plan.split("== Initial Plan ==")[0]
        assert final.count("Generate ") == 1, name


def test_csv_timestamps_are_utc_and_nul_text_survives(spark, tmp_path):
    df = spark.createDataFrame([("\x00", dt.datetime(2024, 5, 1, 12))], "text string, at timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
    try:
        write_csv_report(df, str(tmp_path / "r"))
        assert "Z" in "".join(p.read_text() for p in (tmp_path / "r").glob("part-*"))
        assert read_csv_report(spark, str(tmp_path / "r"), df.schema).collect() == df.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
