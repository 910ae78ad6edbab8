"""Licence notices in documents, found by diagonal voting.

Each notice is a template of words. Every run of two words in a document is
joined to the places where it stands in a template. A hit at word ``p`` of the
document and word ``t`` of the template votes for the diagonal ``p - t``, the
place where the whole template would start. Copies with a few words added or
left out vote on neighbouring diagonals, which are merged.

Every merged span that has enough votes is then compared with its template word
by word. Both are written with one letter for each different word of the
template, so the edit distance of these strings counts edited words.

The texts never leave the scan: only hits are shuffled, each with the few words
around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslens.llm.staging import row_key

# Phrases whose exact places are counted, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further names and notices. Those of EDITABLE words or more may differ in a quarter of their words.
NOTICES = {
    "all rights reserved": "all-rights-reserved",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "released into the public domain": "public-domain",
    "you may not use this file except in compliance with the license": "apache",
    "unless required by applicable law or agreed to in writing software distributed under the license "
    "is distributed on an as is basis without warranties or conditions of any kind": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "the above copyright notice and this permission notice shall be included in all copies "
    "or substantial portions of the software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "redistributions of source code must retain the above copyright notice this list of conditions "
    "and the following disclaimer": "bsd",
    "permission to use copy modify and or distribute this software for any purpose "
    "with or without fee is hereby granted": "isc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "public-domain",
}
EDITABLE = 8
MAX_EDITED = 0.25
# Documents are read in blocks of words, so that a hit finds its surroundings at a cost that no text length raises.
BLOCK = 256
MARGIN = 80
_WORDS = r"array_remove(split(lower(coalesce(text, '')), '[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+'), '')"


def template_pairs(spark: SparkSession, max_edited: float = MAX_EDITED) -> DataFrame:
    """One row for each word pair of each template; a few hundred rows, fixed by the lists above."""
    rows = []
    for exact, templates in ((True, PHRASES), (False, NOTICES)):
        for text, label in templates.items():
            words = text.split()
            edits = int(len(words) * max_edited) if len(words) >= EDITABLE and not exact else 0
            if len(words) + edits > MARGIN or len(words) > 64:
                raise ValueError(f"template too long: {text}")
            rows += [(text, label, exact, words, edits, t, " ".join(words[t : t + 2])) for t in range(len(words) - 1)]
    schema = "template string, label string, exact boolean, words array<string>, edits int, at int, pair string"
    return spark.createDataFrame(rows, schema).withColumn("pair_hash", F.xxhash64("pair"))


def _spelled(words: str) -> Column:
    """The array ``words`` with one character for each; words that the template lacks are blanks."""
    return F.expr(f"array_join(transform({words}, w -> char(32 + array_position(words, w))), '')")


def license_spans(docs: DataFrame, max_edited: float = MAX_EDITED) -> DataFrame:
    """``key, template, label, exact, start, coverage`` of every span found.

    Phrases and short names give a span for each place where all their words
    stand in a row. Longer notices give one for each group of neighbouring
    diagonals in which no more than ``max_edited`` of the words were added,
    left out or replaced; ``coverage`` is one less that share.
    """
    blocks = docs.select(row_key().alias("key"), F.expr(_WORDS).alias("all_words")).select(
        "key",
        F.explode(
            F.expr(
                f"""transform(sequence(0, size(all_words) div {BLOCK}), b -> struct(
                    b * {BLOCK} as first, greatest(b * {BLOCK} - {MARGIN}, 0) as low,
                    slice(all_words, greatest(b * {BLOCK} - {MARGIN}, 0) + 1, {BLOCK + 2 * MARGIN}) as around))"""
            )
        ).alias("block"),
    ).select("key", "block.*")
    pairs = blocks.select(
        "key",
        "low",
        "around",
        F.posexplode(
            F.expr(
                f"""transform(slice(around, first - low + 1, {BLOCK}), (w, i) ->
                    concat(w, ' ', coalesce(get(around, first - low + i + 1), '')))"""
            )
        ).alias("place", "pair"),
        "first",
    ).withColumn("pair_hash", F.xxhash64("pair"))
    votes = (
        pairs.join(F.broadcast(template_pairs(docs.sparkSession, max_edited)), ["pair_hash", "pair"])
        .withColumn("place", F.col("first") + F.col("place"))
        .withColumn("diagonal", F.col("place") - F.col("at"))
        .withColumn("from", F.greatest(F.col("diagonal") - F.col("edits"), "low"))
        .withColumn("around", F.expr("slice(around, from - low + 1, diagonal + size(words) + edits - from)"))
        .groupBy("key", "template", "label", "exact", "edits", "diagonal")
        .agg(
            F.expr("bit_or(shiftleft(1L, at))").alias("found"),
            F.max(F.struct(_spelled("around").alias("text"), _spelled("words").alias("wanted"))).alias("seen"),
        )
    )
    along = Window.partitionBy("key", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.col("edits")
    merged = (
        votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy("key", "template", "label", "exact", "edits", "span")
        .agg(
            F.bit_count(F.expr("bit_or(found)")).alias("hits"),
            F.max(F.struct(F.bit_count("found").alias("votes"), "diagonal", "seen")).alias("best"),
        )
        .select("*", "best.diagonal", "best.seen.*", F.length("best.seen.wanted").alias("n"))
        # An edited word spoils two pairs at most.
        .where("hits >= n - 1 - 2 * edits")
    )
    # The span may begin and end up to ``edits`` words beside the diagonal that has most votes.
    edited = F.expr(
        """array_min(transform(sequence(0, 2 * edits), skipped -> array_min(transform(sequence(n - edits, n + edits),
            taken -> levenshtein(substring(text, skipped + 1, taken), wanted)))))"""
    )
    return (
        merged.withColumn("edited", edited)
        .where("edited <= edits")
        .withColumn("start", F.greatest("diagonal", F.lit(0)))
        .withColumn("coverage", 1 - F.col("edited") / F.col("n"))
        .select("key", "template", "label", "exact", "start", "coverage")
    )


def scan_licenses(docs: DataFrame, max_edited: float = MAX_EDITED) -> DataFrame:
    """The licence notices of every row of ``docs (doc_id, text)``.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score``. ``n_base`` counts the places of the exact phrases;
    ``first_word`` and ``last_word`` are the first and last of their starts,
    counted from 0. Label lists are sorted and joined with commas, empty where
    nothing was found. ``score`` is the largest coverage of any span. NULL
    texts count as empty. Repeated rows give repeated results.
    """
    base = F.col("exact")
    found = (
        license_spans(docs, max_edited)
        .groupBy("key")
        .agg(
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("start"))).cast("bigint").alias("first_word"),
            F.max(F.when(base, F.col("start"))).cast("bigint").alias("last_word"),
            F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
            F.max("coverage").alias("score"),
        )
    )
    words = docs.select("doc_id", row_key().alias("key"), F.expr(f"size({_WORDS})").cast("bigint").alias("n_words"))
    return words.join(found, "key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("bigint").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
