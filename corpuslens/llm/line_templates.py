"""Removal of boilerplate lines by log-template parsing.

Lines such as "Posted on 3 May by anna" are one template with variable fields.
Each line is parsed down a tree of fixed depth: first its number of tokens,
then its leading tokens. Below that, the rest of the line is cut into
``SEGMENTS`` equal parts, and the line enters one leaf with all parts and one
leaf for each part left out, so lines that differ in one field meet in a leaf
whatever the field holds. Lines too short for that, such as bylines, leave out
one token at a time. That is weaker evidence, so such lines go only where other
text remains. Tokens with a digit or an ``@`` are variable from the start.

A template recurs if enough documents share it that are not copies of each
other. Copied documents share all their lines, and removing those would destroy
the text instead of its boilerplate. Lines are compared by their openings,
which most small edits leave alone. A document whose other text mostly opens
like no other document's counts as itself, however much boilerplate it shares.
The rest are copies. They are told apart by another line, the one with the
smallest hash among those about as common as the document's typical shared
text, so a header shared by several groups of copies does not merge them.

Everything runs as Spark SQL expressions, aggregations and joins. Line rows
hold hashes and positions, never text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.llm.staging import row_key, staged

MIN_DOCUMENTS = 10
LEADING_TOKENS = 3
SEGMENTS = 4
OPENING_TOKENS = 6

# A whole token that holds a digit or an @; possessive, so one pass over any token.
_VARIABLE_TOKEN = r"(?<![^ \t\x0B\f\r\n])[^ \t\x0B\f\r\n0-9@]*+[0-9@][^ \t\x0B\f\r\n]*+"
_TOKEN = r"[^ \t\x0B\f\r\n]"
_BLANKS = r"[ \t\x0B\f\r]+"


def line_leaves(docs: DataFrame, leading_tokens: int = LEADING_TOKENS) -> DataFrame:
    """``key, line, size, opening, part, leaf`` of every line with a token.

    ``key`` names the document and ``line`` its 0-based line. ``part`` 0 is the
    whole template. In lines with at least ``2 * SEGMENTS`` tokens after the
    leading ones, parts 1 to ``SEGMENTS`` leave out one segment; in shorter
    lines, each further part leaves out one token after the leading ones.
    ``size`` counts the line's tokens, ``opening`` is the hash of the first ones.
    """
    lines = docs.where("text is not null").select(
        row_key().alias("key"), F.posexplode(F.split("text", "\n")).alias("line", "words")
    )
    variable = F.col("words").rlike("[0-9@]")
    masked = F.when(variable, F.regexp_replace("words", _VARIABLE_TOKEN, "0")).otherwise(F.col("words"))
    lines = lines.select("key", "line", F.array_remove(F.split(masked, _BLANKS), "").alias("tokens"))
    n = F.size("tokens")
    rest = F.greatest(n - leading_tokens, F.lit(0))
    cuts = [leading_tokens + F.floor(rest * i / SEGMENTS).cast("int") for i in range(SEGMENTS + 1)]
    # Every token is hashed once; leaves combine the hashes of the parts.
    parts = [F.xxhash64(F.slice("tokens", cuts[i] + 1, cuts[i + 1] - cuts[i])).alias(f"part{i}") for i in range(SEGMENTS)]
    lead = F.xxhash64(n, F.slice("tokens", 1, leading_tokens)).alias("lead")
    opening = F.xxhash64(F.slice("tokens", 1, OPENING_TOKENS)).alias("opening")
    without_one = F.transform(
        F.sequence(F.lit(leading_tokens + 1), n),
        lambda i: F.xxhash64(i, n, F.concat(F.slice("tokens", 1, i - 1), F.slice("tokens", i + 1, n))),
    )
    long = rest >= 2 * SEGMENTS
    singles = F.when(~long & (rest > 0), without_one).otherwise(F.array().cast("array<bigint>")).alias("singles")
    hashed = lines.where(n > 0).select("key", "line", n.alias("size"), opening, long.alias("long"), lead, *parts, singles)
    whole, *leaves = [
        F.xxhash64(F.lit(gap), "lead", *[f"part{i}" for i in range(SEGMENTS) if i != gap - 1])
        for gap in range(SEGMENTS + 1)
    ]
    return hashed.select(
        "key",
        "line",
        "size",
        "opening",
        F.posexplode(
            F.when(F.col("long"), F.array(whole, *leaves)).otherwise(F.concat(F.array(whole), "singles"))
        ).alias("part", "leaf"),
    )


def document_marks(leaves: DataFrame) -> DataFrame:
    """``key, total, own, marks``: what tells each document from others.

    Of its ``total`` tokens, ``own`` stand in lines that open like no other
    document's. ``marks`` are up to two openings that its copies share.
    """
    openings = staged(leaves.where("part = 0").groupBy("key", "opening").agg(F.sum("size").alias("size")), "line-openings")
    held = staged(openings.groupBy("opening").agg(F.count("*").alias("n")).where("n > 1"), "shared-openings")
    documents = openings.join(held, "opening", "left").groupBy("key").agg(
        F.sum("size").alias("total"),
        F.sum(F.when(F.col("n").isNull(), F.col("size")).otherwise(0)).alias("own"),
        F.percentile_approx("n", 0.5).alias("usual"),
        F.collect_list(F.when(F.col("n").isNotNull(), F.struct("opening", "n"))).alias("held"),
    )
    alike = F.filter("held", lambda x: (x.n <= 2 * F.col("usual")) & (2 * x.n >= F.col("usual")))
    return documents.select("key", "total", "own", F.slice(F.array_sort(alike.opening), 1, 2).alias("marks"))


def recurring_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, leading_tokens: int = LEADING_TOKENS
) -> DataFrame:
    """``key, lines, sure``: the positions of each document's lines whose template recurs.

    ``sure`` leaves out short lines that recur only with one token left out.
    Documents without such lines have no row.
    """
    leaves = staged(line_leaves(docs, leading_tokens), "line-leaves")
    frequent = staged(
        leaves.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents).select("leaf"),
        "frequent-leaves",
    )
    shared = staged(leaves.join(frequent, "leaf"), "shared-lines")
    context = shared.join(staged(document_marks(leaves), "document-marks"), "key").select(
        "leaf",
        F.when(2 * F.col("own") >= F.col("total") - F.col("size"), F.col("key"))
        .otherwise(F.coalesce(F.expr("get(filter(marks, m -> m != opening), 0)"), "key"))
        .alias("context"),
    )
    templates = (
        context.distinct().groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents).select("leaf")
    )
    sure = (F.col("part") == 0) | (F.col("size") >= leading_tokens + 2 * SEGMENTS)
    return (
        shared.join(staged(templates, "line-templates"), "leaf")
        .groupBy("key")
        .agg(
            F.array_sort(F.collect_set("line")).alias("lines"),
            F.array_sort(F.collect_set(F.when(sure, F.col("line")))).alias("sure"),
        )
    )


def drop_recurring_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, leading_tokens: int = LEADING_TOKENS
) -> DataFrame:
    """``docs`` with the lines removed whose template recurs in ``min_documents`` documents.

    Every row and column of the input is returned; only ``text`` changes, and
    ``n_chars`` with it where the table has that column. NULL and empty texts
    stay as they are, a text of boilerplate alone becomes empty, except for short
    lines that recur only with one token left out. Lines are separated by
    ``\\n``; blank lines are never boilerplate.
    """
    found = staged(recurring_lines(docs, min_documents, leading_tokens), "recurring-lines")
    # Merged at every size: the rows grow with the documents, so they are never broadcast.
    found = found.select(F.col("key").alias("_key"), F.col("lines").alias("_lines"), F.col("sure").alias("_sure")).hint("merge")
    joined = docs.withColumn("_row", row_key()).join(found, F.col("_row") == F.col("_key"), "left")
    without = lambda lines: F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(lines, i)), "\n")
    rest = without(F.col("_lines"))
    some_left = (F.size("_lines") == F.size("_sure")) | rest.rlike(_TOKEN)
    columns = {
        "text": F.when(F.col("_lines").isNull(), F.col("text")).when(some_left, rest).otherwise(without(F.col("_sure")))
    }
    out = joined.withColumns(columns)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_lines").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("bigint")))
    return out.select(docs.columns)
