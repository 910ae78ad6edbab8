"""Divergence by section: laws that tie it to the plain divergence from the corpus."""

from __future__ import annotations

from collections import defaultdict

import pytest

from corpuslens.operators import divergence
from corpuslens.sources import tables


@pytest.mark.parametrize("one_section", [True, False])
def test_parts_add_up_to_the_divergence(spark, sf001, one_section):
    articles = tables.articles(spark, sf001)
    sections = tables.article_sections(spark, sf001)
    if one_section:
        sections = sections.limit(0)
    parts = defaultdict(float)
    for row in divergence.divergence_by_section(articles, sections).collect():
        assert row.wording_part > -1e-9
        parts[row.source] += row.mix_part + row.wording_part
    whole = {r.source_p: r.dkl for r in divergence.kl_to_corpus(articles).collect()}
    assert parts.keys() == whole.keys()
    for source, dkl in whole.items():
        assert parts[source] >= dkl - 1e-9
        if one_section:
            assert parts[source] == pytest.approx(dkl)
