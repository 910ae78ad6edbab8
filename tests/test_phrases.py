"""Frequent phrases against plain counting, and vocabularies of date ranges within their error."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from corpuslens.operators import terms
from corpuslens.operators.cleaning import clean_articles
from corpuslens.plans import queries
from corpuslens.sources import tables


def test_range_vocabularies_stay_within_their_error(spark, sf001):
    clean = clean_articles(tables.articles(spark, sf001)).where("source is not null and pub_date is not null")
    exact = terms.term_counts(clean, ["source", "pub_date"]).toPandas()
    found = queries.date_range_vocabulary(spark, sf001).toPandas()
    groups = 0
    for first, last in queries.SUMMARY_RANGES:
        part = exact[exact["pub_date"].astype(str).between(first, last)]
        for source, counts in part.groupby("source"):
            groups += 1
            row = found[(found["source"] == source) & (found["from_day"].astype(str) == first) & (found["to_day"].astype(str) == last)].iloc[0]
            c = counts.groupby("word")["count"].sum().sort_values(ascending=False)
            assert row["tokens"] == c.sum()
            assert abs(row["distinct_words"] - len(c)) <= 0.05 * len(c)
            least, error = c.iloc[19] if len(c) >= 20 else 0, 0.001 * c.sum()
            listed = set(row["top_words"])
            assert len(listed) == len(row["top_words"]) == min(20, len(c))
            assert all(c[w] >= least - 2 * error for w in listed) and set(c[c > least + 2 * error].index) <= listed
    assert groups == len(found)
