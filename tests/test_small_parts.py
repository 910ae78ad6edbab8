"""Words are counted per article or day in parts of bounded size."""

from __future__ import annotations

import pytest

from corpuslens.operators import intervals, lead_lag, terms
from corpuslens.operators.cleaning import clean_articles
from fixtures import T0, articles_frame


class Counted(Exception):
    pass


def test_rows_with_equal_keys_share_a_part(spark):
    rows = terms.small_parts(spark.range(400).selectExpr("id % 100 AS doc_id"), "doc_id").rdd.glom().map(lambda part: {r.doc_id for r in part}).collect()
    assert sum(map(len, rows)) == 100 and len(rows) == 8 and min(map(len, rows)) > 0


@pytest.mark.parametrize(
    "module, job",
    [
        (terms, lambda rows: terms.doc_term_counts(rows)),
        (intervals, lambda rows: intervals.divergence_intervals(rows)),
        (lead_lag, lambda rows: lead_lag.lead_lag(clean_articles(rows))),
    ],
)
def test_texts_are_dealt_out_before_their_words_are_counted(spark, monkeypatch, module, job):
    dealt = []

    def parts(texts, *keys):
        dealt.append(small_parts(texts, *keys).rdd.getNumPartitions())
        raise Counted

    small_parts = terms.small_parts
    monkeypatch.setattr(module, "small_parts", parts)
    with pytest.raises(Counted):
        job(articles_frame(spark, [(i, "1.1.2024", "t", "a b", "P", T0) for i in range(9)]))
    assert dealt == [8]
