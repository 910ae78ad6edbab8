"""Event windows: word use in the days before and after dated events.

An event on day D gets a calendar of ``2 * width`` rows: D-width .. D-1 in
phase ``start`` (event label ``<id>_start``) and D+1 .. D+width in phase
``end`` (``<id>_end``); D itself is in neither, and every calendar day
counts. Expanding windows to days keeps the article join an equi-join on
the day (a range condition would plan a nested loop). The calendar has at
most ``2 * width`` rows per event row, so Spark broadcasts it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.operators.cleaning import clean_articles, filter_sources
from corpuslens.operators.terms import term_counts, top_words

WIDTH = 7


def event_calendar(events: DataFrame, width: int = WIDTH) -> DataFrame:
    """``(event_id, event_date, phase, event, day_offset, day)`` for typed events.

    ``events`` has ``event_id`` and ``event_date`` (see
    :func:`corpuslens.sources.events.read_events`). Repeated event rows give
    their days again, and overlapping windows of different events both keep
    their days.
    """
    if width < 1:
        raise ValueError("window width must be at least 1")
    offsets = events.select(
        "event_id", "event_date", F.explode(F.sequence(F.lit(-width), F.lit(width))).alias("day_offset")
    ).where(F.col("day_offset") != 0)
    phase = F.when(F.col("day_offset") < 0, F.lit("start")).otherwise(F.lit("end"))
    return offsets.select(
        "event_id",
        "event_date",
        phase.alias("phase"),
        F.concat(F.col("event_id"), F.lit("_"), phase).alias("event"),
        F.col("day_offset").cast("int").alias("day_offset"),
        F.date_add(F.col("event_date"), F.col("day_offset")).alias("day"),
    )


def join_event_windows(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each cleaned article once per calendar row covering its publication day.

    Articles without a valid day match nothing; an article in two
    overlapping windows, or under a repeated event row, appears again.
    """
    dated = clean.where(F.col("pub_date").isNotNull())
    return dated.join(
        calendar.select("event_id", "phase", "event", "day"), dated["pub_date"] == calendar["day"]
    ).drop("day")


def articles_as_of(articles: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each event window's articles as they stood at midnight UTC after its last day.

    An article's state is its latest delivery before that moment. It is in the
    window if its own publication day is. Returns ``(event, closed_at, doc_id,
    ingested_at, pub_date, source, text)``.

    A delivery knows when the next one of its doc_id replaced it, so windows meet
    articles by day, and no delivery is compared with others. Only keys are sorted.
    """
    key = ["doc_id", "ingested_at"]
    following = F.lead("ingested_at").over(Window.partitionBy("doc_id").orderBy("ingested_at"))
    replaced = articles.select(*key).distinct().withColumn("replaced_at", following)
    closing = Window.partitionBy("event", "event_date")
    end = F.unix_date(F.max("day").over(closing)) + 1
    windows = calendar.select("event", "event_date", "day").distinct()
    windows = windows.select("event", "day", F.timestamp_seconds(end * 86_400).alias("closed_at"))
    dated = clean_articles(articles).withColumnRenamed("pub_date", "day")
    near = dated.join(F.broadcast(windows), "day").where(F.col("ingested_at") < F.col("closed_at"))
    states = near.join(replaced, key).where(F.isnull("replaced_at") | (F.col("replaced_at") >= F.col("closed_at")))
    return states.dropDuplicates(["event", "closed_at", "doc_id"]).select(
        "event", "closed_at", *key, F.col("day").alias("pub_date"), "source", "text"
    )


def event_term_counts(
    articles: DataFrame,
    calendar: DataFrame,
    sources: Sequence[str] | None,
    mode: str = "whitespace",
) -> DataFrame:
    """``(source, event_id, phase, event, word, count)`` per event window.

    ``articles`` are raw article rows; they are cleaned, restricted to
    ``sources`` (all non-NULL sources when None) and joined to the calendar
    on the publication day. The source filter runs before the join and the
    tokenizer, and is pushed into the scan.
    """
    clean = clean_articles(articles)
    clean = filter_sources(clean, sources) if sources is not None else clean.where(
        F.col("source").isNotNull()
    )
    joined = join_event_windows(clean.select("source", "pub_date", "text"), calendar)
    return term_counts(joined, ["source", "event_id", "phase", "event"], mode)


def group_label(source: str = "source", event: str = "event") -> F.Column:
    """The group label ``<source>__<event>``."""
    return F.concat(F.col(source), F.lit("__"), F.col(event))


def group_cells(counts: DataFrame) -> DataFrame:
    """``(word, names, count)``: event counts keyed by group label.

    Counts of identical labels (two calendar rows that name the same window)
    are added together.
    """
    return counts.groupBy("word", group_label().alias("names")).agg(
        F.sum("count").cast("bigint").alias("count")
    )


def group_names(cells: DataFrame) -> list[str]:
    """Sorted distinct group labels."""
    return sorted(r[0] for r in cells.select("names").distinct().collect())


def event_term_matrix(cells: DataFrame) -> DataFrame:
    """Zero-filled long matrix ``(word, names, count)``: every word x every group.

    Each word's non-zero cells are gathered into a map (bounded by the
    number of groups) and the word is expanded over all group labels, so the
    zero cells are generated without a join against a cartesian grid. ``cells``
    is read twice.
    """
    labels = cells.agg(F.collect_set("names")).scalar()
    per_word = cells.groupBy("word").agg(
        F.map_from_entries(F.collect_list(F.struct("names", "count"))).alias("_m")
    )
    return per_word.select("word", F.explode(labels).alias("names"), "_m").select(
        "word", "names", F.coalesce(F.col("_m")[F.col("names")], F.lit(0)).cast("bigint").alias("count")
    )


def event_term_matrix_wide(cells: DataFrame, names: Sequence[str]) -> DataFrame:
    """Wide matrix: ``word`` plus one zero-filled bigint column per group label."""
    wide = cells.groupBy("word").pivot("names", list(names)).agg(F.sum("count"))
    return wide.select(
        "word", *[F.coalesce(F.col(f"`{n}`"), F.lit(0)).cast("bigint").alias(n) for n in names]
    )


def top_event_words(counts: DataFrame, n: int = 10) -> DataFrame:
    """``(source, event, word, count, position)``: top ``n`` words per group.

    Ordered by count descending, ties by word; only words that occur.
    """
    per_group = counts.groupBy("source", "event", "word").agg(
        F.sum("count").cast("bigint").alias("count")
    )
    return top_words(per_group, ["source", "event"], n).select(
        "source", "event", "word", "count", "position"
    )


def _phase_pivot(counts: DataFrame) -> DataFrame:
    return counts.groupBy("source", "event_id", "word").agg(
        F.sum(F.when(F.col("phase") == "start", F.col("count")).otherwise(0)).cast("bigint").alias("count_start"),
        F.sum(F.when(F.col("phase") == "end", F.col("count")).otherwise(0)).cast("bigint").alias("count_end"),
    )


def event_word_shift(counts: DataFrame, n: int = 10) -> DataFrame:
    """Per source and event, the ``n`` words whose count rose most after it.

    ``change = count_end - count_start`` (0 where absent); only rising words,
    ordered by change descending and then by word.
    """
    pivot = _phase_pivot(counts).withColumn("change", F.col("count_end") - F.col("count_start"))
    rising = pivot.where(F.col("change") > 0)
    w = Window.partitionBy("source", "event_id").orderBy(F.col("change").desc(), F.col("word").asc())
    ranked = rising.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
    return ranked.select(
        "source",
        "event_id",
        F.col("position").cast("int").alias("position"),
        "word",
        "count_start",
        "count_end",
        "change",
    )


def event_window_divergence(counts: DataFrame) -> DataFrame:
    """Divergence of the week after each event from the week before it.

    Per (source, event_id) with tokens in both windows: P is the ``end``
    window's distribution and Q the ``start`` window's; ``dkl`` sums
    ``P ln(P/Q)`` over words in both (NULL if none). One aggregation per
    key gives the totals and the shared sums::

        dkl = sum c_e (ln c_e - ln c_s) / N_e + (ln N_s - ln N_e) * sum c_e / N_e
    """
    ce, cs = F.col("count_end"), F.col("count_start")
    both = (ce > 0) & (cs > 0)
    sums = _phase_pivot(counts).groupBy("source", "event_id").agg(
        F.sum(ce).cast("double").alias("_ne"),
        F.sum(cs).cast("double").alias("_ns"),
        F.sum(F.when(both, ce * (F.ln(ce) - F.ln(cs)))).alias("_a"),
        F.sum(F.when(both, ce)).cast("double").alias("_m"),
        F.count(F.when(both, 1)).alias("shared_words"),
    ).where((F.col("_ne") > 0) & (F.col("_ns") > 0))
    ne, ns = F.col("_ne"), F.col("_ns")
    dkl = F.col("_a") / ne + (F.ln(ns) - F.ln(ne)) * F.col("_m") / ne
    return sums.select(
        "source",
        "event_id",
        F.when(F.col("shared_words") > 0, dkl).alias("dkl"),
        F.col("shared_words").cast("bigint").alias("shared_words"),
        F.coalesce(F.col("_m") / ne, F.lit(0.0)).alias("shared_mass"),
    )


def event_window_divergence_to_corpus(counts: DataFrame, corpus: DataFrame) -> DataFrame:
    """Divergence of each (source, event window) from the whole corpus.

    ``counts`` are event-window counts and ``corpus`` is ``(word, prob)`` over
    all articles, so every word of a window has a probability. One join on the
    word, then one aggregation per window::

        dkl = sum c (ln c - ln q) / N - ln N
    """
    c = F.col("count")
    groups = counts.groupBy("source", "event", "word").agg(F.sum("count").alias("count"))
    sums = groups.join(corpus, "word").groupBy("source", "event").agg(
        F.sum(c * (F.ln(c) - F.ln("prob"))).alias("_a"), F.sum(c).cast("bigint").alias("tokens")
    )
    n = F.col("tokens")
    return sums.select("source", "event", (F.col("_a") / n - F.ln(n)).alias("dkl"), "tokens")
