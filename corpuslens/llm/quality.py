"""Document quality rules, evaluated as a short-circuit cascade.

Every rule rejects a document on one measure of its whole text. A document is
kept if no rule rejects it, so the order of the rules never changes the result;
it only decides how much work a rejected document costs. The order is found on
a sample: each rule is timed alone, its share of rejected rows is counted, and
rules are sorted by rejections per second of work. The cascade is one ``CASE``
expression, which Spark stops evaluating at the first rule that rejects, so a
rejected document never pays for the rules behind it.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.llm.staging import staged

SAMPLE_ROWS = 300
MIN_WORDS = 50

_WORDS = r"array_remove(split(text, '[\\x20\\x09-\\x0D]+'), '')"
_LINES = r"filter(split(text, '\\n'), line -> line rlike '[^\\x20\\x09-\\x0D]')"
# Each 3-word window becomes its hash, rounded down to a multiple of the number of
# words, plus its position. Sorting these numbers puts equal windows side by side.
# The rounding costs hash bits in long texts, so the words of such neighbours are
# compared. The fold then adds up the words that the positions found cover.
# transform(array(x), v -> f(v))[0] computes x once, however often f uses it.
_REPEATED = """
if(size(words) < 4, 0L,
  transform(array(sort_array(transform(
      sequence(0, size(words) - 3),
      i -> shiftrightunsigned(xxhash64(words[i], words[i + 1], words[i + 2]), 2) div size(words) * size(words) + i))),
    windows -> aggregate(
      sort_array(flatten(transform(
        filter(sequence(1, size(windows) - 1), k -> windows[k] div size(words) = windows[k - 1] div size(words)
          and slice(words, int(windows[k] % size(words)) + 1, 3) = slice(words, int(windows[k - 1] % size(words)) + 1, 3)),
        k -> array(windows[k - 1] % size(words), windows[k] % size(words))))),
      struct(0L as n, 0L as upto),
      (seen, i) -> struct(seen.n + i + 3 - greatest(i, seen.upto) as n, i + 3 as upto),
      seen -> seen.n))[0])
"""

# Measures reported for every document; SQL over `text`, which is never NULL here, and its `words`.
REPORTED = {
    "n_words": "size(words)",
    "word_chars": "length(array_join(words, ''))",
    "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
    "n_dup_lines": f"transform(array({_LINES}), lines -> size(lines) - size(array_distinct(lines)))[0]",
    "n_repeat_words": _REPEATED,
}
# Measures that only the cascade reads, for the documents that reach them.
MEASURES = REPORTED | {
    "n_lines": f"size({_LINES})",
    "n_letter_words": r"size(filter(words, word -> word rlike '\\p{L}'))",
    "n_cut_lines": r"regexp_count(text, '(?m)(\\.\\.\\.|\u2026)[\\x20\\x09\\r]*$')",
    "n_list_lines": r"regexp_count(text, '(?m)^[\\x20\\x09]*[-*\u2022\u25cf][\\x20\\x09]')",
}

# Rejecting conditions over the measures, after the published rules for web corpora.
RULES = {
    "too_few_words": "n_words < min_words",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "few_letters": "100 * n_letter_words < 50 * n_words",
    "cut_lines": "100 * n_cut_lines > 30 * n_lines",
    "list_lines": "100 * n_list_lines > 90 * n_lines",
}
BASE_RULES = ("too_few_words", "repeated_words")


def _with_words(sql: str) -> Column:
    """SQL over ``text`` and ``words``, with the text split once."""
    return F.expr(f"transform(array({_WORDS}), words -> {sql})[0]")


def _condition(rule: str, min_words: int, known: str | None = None) -> str:
    """A rule's SQL with its measures written out in place, or read from the struct ``known`` where that has them."""
    terms = {name: f"({sql})" for name, sql in MEASURES.items()} | {"min_words": str(int(min_words))}
    if known:
        terms |= {name: f"{known}.{name}" for name in REPORTED}
    return " ".join(terms.get(term, term) for term in RULES[rule].split())


def cascade(order: Sequence[str], min_words: int = MIN_WORDS, known: str | None = None) -> str:
    """SQL that is true if no rule rejects; a rule is evaluated only while none before it has.

    The measures are written out in place, so that those of skipped rules are
    never computed.
    """
    return "case " + " ".join(f"when {_condition(rule, min_words, known)} then false" for rule in order) + " else true end"


def rule_order(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, min_words: int = MIN_WORDS) -> list[str]:
    """Rule names by rejections per second of work on at most ``sample_rows`` rows, best first.

    What a job costs without any rule is subtracted from each rule's time.
    """
    sample = staged(docs.where("text is not null").select("text").limit(sample_rows), "quality-sample")

    def timed(rejects: Column) -> tuple[int, float]:
        seconds = []
        for _ in range(2):  # the first run also compiles the expression
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rejects)).first()[0]
            seconds.append(time.perf_counter() - began)
        return rejected, min(seconds)

    _, idle = timed(_with_words("words is null"))
    worth = {}
    for rule in RULES:
        rejected, seconds = timed(~_with_words(cascade([rule], min_words)))
        worth[rule] = rejected / max(seconds - idle, 0.001)
    return sorted(RULES, key=lambda rule: -worth[rule])


def _measures_at_hand(rule: str) -> bool:
    return not any(term in MEASURES and term not in REPORTED for term in RULES[rule].split())


def judge_documents(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row of measures and verdicts for each row of ``docs (doc_id, text)``.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words`` (longs), ``base_failed`` (too few words, or over half of
    the words stand in repeated 3-word windows) and ``kept``. Rules that need
    only these measures come first in the cascade; the others are evaluated
    for the documents still in. A NULL text counts as an empty one and is not
    kept. Rows with a NULL or repeated doc_id are judged like any other.
    """
    order = sorted(rule_order(docs, sample_rows), key=lambda rule: not _measures_at_hand(rule))
    fields = ", ".join(f"bigint({sql}) as {name}" for name, sql in REPORTED.items())
    base = " or ".join(_condition(rule, MIN_WORDS, "found") for rule in BASE_RULES)
    judged = (
        f"transform(array(struct({fields})), found -> "
        f"struct(found, {base} as base_failed, {cascade(order, known='found')} as kept))[0]"
    )
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .select("doc_id", _with_words(judged).alias("judged"))
        .select("doc_id", "judged.found.*", "judged.base_failed", "judged.kept")
    )


def keep_good_documents(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, min_words: int = MIN_WORDS) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns; NULL texts go."""
    order = rule_order(docs, sample_rows, min_words)
    return docs.where("text is not null").where(_with_words(cascade(order, min_words)))
