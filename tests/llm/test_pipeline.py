"""The corpus pipeline from a written table to encoded texts; all texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_copies_and_junk_go_and_clean_documents_stay(make_docs, spark, tmp_path):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(500)]
    text = lambda: " ".join(rng.choices(words, k=120))
    clean = [(i, text(), "en", f"s{i % 3}") for i in range(30)]
    copies = [(100 + i, clean[0][1], "en", "s1") for i in range(5)]
    junk = [(200, "# $ % & * " * 30), (201, "buy now " * 50), (202, "oh"), (203, None), (204, "")]
    make_docs(clean + copies + junk).write.parquet(f"{tmp_path}/documents.parquet")
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    taken = {r.doc_id for r in encoded.select("doc_id").collect()}
    assert taken <= set(range(30)) and len(taken) > 20
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in docs.select("doc_id").collect()) == list(range(30))
