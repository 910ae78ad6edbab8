"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. Within a source, longer documents are
taken more often: the expected number of copies of a document grows with the
order of magnitude of its length, up to a limit, so that the expected words add
up to the target. Whole expected copies are certain. The fraction left over is
the document's inclusion odds in a sample without replacement that fills the
rest of the target.

For the sample every document draws a uniform number from a hash of its id, and
documents are ranked by the odds of that number divided by their inclusion odds.
The first ranks are taken until the source's words are reached.

The cut is found without sorting a source in one task. Word sums over coarse
ranges of the ranks show in which range a source's budget ends. That range is cut
into finer ones until it holds the single rank that decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.llm.staging import staged
from corpuslens.operators.dense import dense_index

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_COPIES = 2
_RANK_BITS = 48
_DIGIT_BITS = 12
_WORDS = r"size(array_remove(split(text, '[\\x20\\x09-\\x0D]+'), ''))"


def _source_key() -> Column:
    """Source labels in code-point order, NULL last, as one non-NULL sortable key."""
    return F.concat(F.when(F.col("source").isNull(), "1").otherwise("0"), F.coalesce("source", F.lit("")))


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, share: float = SHARE, max_copies: int = MAX_COPIES
) -> DataFrame:
    """Add ``target double`` to ``sizes (key, source_size)``, one row per source.

    Sources take the weights in turn, in key order. Together they share ``share``
    times all words by weight. A source stops at ``max_copies`` times its size;
    the excess goes to the others by weight until none is above its limit.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = dense_index(sizes.withColumn("all", F.lit(0)), ["all"], ["key"], "position")
    sources = staged(
        ranked.select(
            "key",
            "source_size",
            F.get(cycle, (F.col("position") % len(weights)).cast("int")).alias("weight"),
            (F.col("source_size") * float(max_copies)).alias("limit"),
        ),
        "mixture-sources",
    )
    words = (sources.agg(F.sum("source_size")).first()[0] or 0) * float(share)
    level = 0.0
    while True:  # each pass stops at least one more source at its limit
        full = F.col("limit") <= F.col("weight") * level
        stopped, open_weight = sources.agg(
            F.coalesce(F.sum(F.when(full, F.col("limit"))), F.lit(0.0)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not open_weight or (words - stopped) / open_weight <= level:
            break
        level = (words - stopped) / open_weight
    return sources.select("key", "source_size", F.least("limit", F.col("weight") * level).alias("target"))


def _measured(docs: DataFrame, *kept: Column | str) -> DataFrame:
    """The columns ``kept`` of ``docs`` with each row's source ``key``, ``size``, ``magnitude`` and ``draw``.

    ``magnitude`` is the number of binary digits of the size, 0 for no words.
    ``draw`` is a fixed pseudo-random number between 0 and 1.
    """
    seeded = F.xxhash64(F.lit("mixture"), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    draw = (F.shiftrightunsigned(seeded, 64 - _RANK_BITS) + 0.5) / float(1 << _RANK_BITS)
    size = F.coalesce(F.expr(_WORDS), F.lit(0)).cast("bigint")
    return docs.select(*kept, _source_key().alias("key"), size.alias("size"), draw.alias("draw")).withColumn(
        "magnitude", F.when(F.col("size") > 0, F.length(F.bin("size"))).otherwise(0)
    )


def expected_copies(groups: DataFrame, targets: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``source_size, target, certain, fraction`` to ``groups (key, magnitude, words)``.

    A document's expected copies, ``certain + fraction``, are its magnitude times
    a level that all documents of its source share, at most ``max_copies``.
    """
    limit = float(max_copies)
    # At most 64 magnitudes of one source meet in a window.
    longer = Window.partitionBy("key").orderBy(F.desc("magnitude")).rowsBetween(Window.unboundedPreceding, -1)
    others = Window.partitionBy("key").orderBy("magnitude").rowsBetween(Window.unboundedPreceding, 0)
    joined = groups.join(targets, "key")
    # The level if all longer documents stop at the limit and the others share what is left.
    levels = joined.where("words > 0").select(
        "key",
        "magnitude",
        (
            (F.col("target") - limit * F.coalesce(F.sum("words").over(longer), F.lit(0)))
            / F.sum(F.col("words") * F.col("magnitude")).over(others)
        ).alias("level"),
    )
    fits = F.col("level") * F.col("magnitude") <= limit * (1 + 1e-9)
    level = levels.where(fits).groupBy("key").agg(F.max_by("level", "magnitude").alias("level"))
    copies = F.round(F.least(F.lit(limit), F.coalesce("level", F.lit(0.0)) * F.col("magnitude")), 9)
    return (
        joined.join(level, "key", "left")
        .withColumn("certain", F.floor(copies))
        .withColumn("fraction", copies - F.col("certain"))
        .drop("level")
    )


def _rank() -> Column:
    """Odds of the draw over the inclusion odds, mapped in order onto whole numbers below ``2**48``."""
    late = F.col("draw") * (1 - F.col("fraction"))
    early = (1 - F.col("draw")) * F.col("fraction")
    return F.least(F.floor(late / (late + early) * float(1 << _RANK_BITS)), F.lit((1 << _RANK_BITS) - 1))


def _last_ranks(sampled: DataFrame, budgets: DataFrame) -> DataFrame:
    """``key, last_rank``: the largest rank that each source's sampled words reach.

    ``sampled (key, rank, size)`` are the documents that can be drawn and
    ``budgets (key, left)`` the words to fill. A radix search finds the cut:
    sums for each digit of the rank, then the same inside the digit in which the
    budget runs out. A budget that all documents together do not reach takes all.
    """
    found = budgets.where("left >= 1").select("key", F.lit(0).cast("bigint").alias("prefix"), "left")
    size = 1 << _DIGIT_BITS
    for shift in range(_RANK_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        inside = F.shiftright("rank", shift + _DIGIT_BITS) == F.col("prefix")
        sums = (
            sampled.join(found, "key")
            .where(inside)
            .groupBy("key", "left", F.shiftright("rank", shift).alias("digit"))
            .agg(F.sum("size").alias("words"))
        )
        # At most 4096 digits of one source meet in a window.
        upto = F.sum("words").over(Window.partitionBy("key").orderBy("digit"))
        before = sums.withColumn("before", upto - F.col("words")).where("before < left")
        found = staged(
            before.groupBy("key").agg(F.max_by(F.struct("digit", (F.col("left") - F.col("before")).alias("left")), "digit").alias("cut")),
            "mixture-cuts",
        ).select("key", F.col("cut.digit").alias("prefix"), F.col("cut.left").alias("left"))
    return found.select("key", F.col("prefix").alias("last_rank"))


def _plan(sized: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """What decides a document's copies: one row for each source and magnitude of ``sized``."""
    groups = staged(sized.groupBy("key", "magnitude").agg(F.sum("size").alias("words")), "mixture-groups")
    targets = source_targets(groups.groupBy("key").agg(F.sum("words").alias("source_size")), weights, share, max_copies)
    plan = staged(expected_copies(groups, targets, max_copies), "mixture-plan")
    sampled = sized.join(plan.where("fraction > 0"), ["key", "magnitude"]).select("key", "size", _rank().alias("rank"))
    certain = F.sum(F.col("certain") * F.col("words"))
    budgets = plan.groupBy("key").agg((F.first("target") - certain).alias("left"))
    return staged(plan.join(_last_ranks(sampled, budgets), "key", "left").drop("words"), "mixture-cut-plan")


def _with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's columns and ``copies`` to rows of :func:`_measured`."""
    drawn = (F.col("fraction") > 0) & (_rank() <= F.col("last_rank"))
    copies = F.col("certain") + F.coalesce(drawn, F.lit(False)).cast("int")
    return sized.join(plan, ["key", "magnitude"]).withColumn("copies", copies.cast("int"))


def mix_documents(
    docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, share: float = SHARE, max_copies: int = MAX_COPIES
) -> DataFrame:
    """How often the mix takes each row of ``docs (doc_id, text, source)``.

    Returns ``doc_id, size, source_size, target, taken, copies``. ``size`` is the
    number of words, ``taken`` is ``copies * size``. The same input always gives
    the same mix. Rows that repeat a doc_id share their draw. NULL and empty
    texts have size 0 and are never taken. Documents without a source are a
    source of their own, the last one.
    """
    sized = staged(_measured(docs, "doc_id"), "document-sizes")
    return _with_copies(sized, _plan(sized, weights, share, max_copies)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def write_out_mix(
    docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, share: float = SHARE, max_copies: int = MAX_COPIES
) -> DataFrame:
    """``docs`` as mixed: each row as often as :func:`mix_documents` takes it, with all its columns.

    Only the plan, a row for each source and order of magnitude, is joined to
    the texts, so rows without a doc_id are mixed like any other.
    """
    plan = _plan(staged(_measured(docs), "document-sizes"), weights, share, max_copies)
    rows = _with_copies(_measured(docs, F.struct(*docs.columns).alias("row")), plan).where("copies > 0")
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
