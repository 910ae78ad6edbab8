"""Repairs conversations whose turns are lost, repeated, empty, cut short or out of order.

A conversation becomes a signature, one sign for the role and fault of each
turn. The distinct signatures of all conversations form an automaton built from
their ends, in which equal endings are one node. For each node and each state of
the role grammar, the cheapest way to the end and its first edit are worked out
once. A conversation's repair is read off by following the edits from its start.

Turns always pass in order, conversation by conversation, and a task holds one
sign for each turn of one conversation at a time, never their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.llm.staging import staged

# A sign is the letter at 4 * fault + role.
SIGNS = "abcdefghijklmnop"
ROLES = "sua"  # first letters of system, user and assistant; any other role comes fourth
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
REROLE, DELETE, INSERT, LEFT_TRUNCATED = 3, 4, 3, 3
# Conversations are (s?(ua)+)?. The grammar's states, and where each role leads.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, 0): SYSTEM, (START, 1): USER, (SYSTEM, 1): USER, (USER, 2): ASSISTANT, (ASSISTANT, 1): USER}
WANTED = (1, 1, 2, 1)  # the role, user or assistant, that can follow each state
NAMES = (None, "user", "assistant")
# What is left to do, in cost and first edit for each state, when no turn follows.
END = ((0, 2 * INSERT, INSERT, 0), ("", "I", "I", ""))

SPACE = " \t\n\x0b\f\r"


@cache
def edits_before(sign: str, after: tuple[int, ...]) -> tuple[int, tuple[int, ...], tuple[str, ...]]:
    """The cheapest edits from a turn on, for each grammar state, given the costs ``after`` it.

    Returns the least cost, the costs above it, and the first edits. Costs are
    passed without their common part, so few cases ever occur. Of edits that
    cost the same, the first by letter is taken; two edits that are possible in
    one state never have the same letter, so this gives the first audit by letter.
    """
    fault, role = divmod(SIGNS.index(sign), 4)
    options: list[dict[str, int]] = []
    for state in range(4):
        ways = {"D": DELETE + after[state]}
        if fault in (SOUND, TRUNCATED):
            stays = LEFT_TRUNCATED * (fault == TRUNCATED)
            ways["R"] = REROLE + stays + after[NEXT[state, WANTED[state]]]
            if (state, role) in NEXT:
                ways["K"] = stays + after[NEXT[state, role]]
        options.append(ways)
    best = [min(ways.values()) for ways in options]
    for _ in range(2):  # more than two inserted turns in a row lead back to the same state
        for state, ways in enumerate(options):
            ways["I"] = INSERT + best[NEXT[state, WANTED[state]]]
            best[state] = min(best[state], ways["I"])
    least = min(best)
    first = tuple(min(edit for edit, cost in ways.items() if cost == best[state]) for state, ways in enumerate(options))
    return least, tuple(cost - least for cost in best), first


def solve_signature(signature: str, path: list[tuple]) -> tuple[int, str]:
    """Least cost of repairing ``signature``, and its audit.

    ``path`` holds the nodes of the signature solved before, from its end
    backwards, and is changed to those of this one. What both share is kept, so
    signatures with equal endings should follow each other.
    """
    shared = 0
    while shared < min(len(path), len(signature)) and path[shared][0] == signature[-1 - shared]:
        shared += 1
    del path[shared:]
    _, total, costs, _ = path[-1] if path else ("", 0, *END)
    for sign in reversed(signature[: len(signature) - shared]):
        least, costs, first = edits_before(sign, costs)
        total += least
        path.append((sign, total, costs, first))
    state, left, audit = START, len(path), []
    while edit := (path[left - 1][3] if left else END[1])[state]:
        audit.append(edit)
        if edit == "K":
            state = NEXT[state, SIGNS.index(path[left - 1][0]) % 4]
        elif edit != "D":
            state = NEXT[state, WANTED[state]]
        left -= edit != "I"
    return total + costs[START], "".join(audit)


def describe_signature(signature: str) -> tuple[int, int, int, int]:
    """Blank, duplicate and truncated turns, and neighbours whose roles may not follow each other."""
    faults = [sum(map(signature.count, SIGNS[4 * fault : 4 * fault + 4])) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    roles = signature.translate(str.maketrans(SIGNS, (ROLES + "-") * 4))
    return *faults, max(0, len(roles) - 1) - sum(map(roles.count, ("su", "ua", "au")))


def turn_order() -> list[Column]:
    """Turns by number, those without one first; then by role and by a digest of the text."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def turn_signs(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, digest, signs`` with one sign for each of the equal turns that a row stands for."""
    last = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    fault = F.when(last == "", BLANK).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    alike = staged(
        turns.groupBy("conv_id", "turn", "role", "digest", fault.alias("fault")).agg(F.count(F.lit(1)).cast("int").alias("n")), "turns"
    )
    place = F.struct(F.isnotnull("turn").alias("numbered"), "turn")
    first = alike.groupBy("conv_id", "role", "digest").agg(F.min(place).alias("first")).toDF("conv", "said_by", "said", "first")
    seen = (F.col("conv_id").eqNullSafe(F.col("conv"))) & (F.col("role") == F.col("said_by")) & (F.col("digest") == F.col("said"))
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    sign = lambda fault: F.substring(F.lit(SIGNS), (4 * fault + role + 1).cast("int"), F.lit(1))
    again = F.when(F.col("fault") == BLANK, BLANK).otherwise(DUPLICATE)
    here = F.when(F.col("first") == place, F.col("fault")).otherwise(again)
    return alike.join(first, seen).select(
        "conv_id", "turn", "role", "digest", F.concat(sign(here), F.repeat(sign(again), F.col("n") - 1)).alias("signs")
    )


def conversation_signatures(turns: DataFrame) -> DataFrame:
    """``conv_id, gaps, signature`` of every conversation; ``gaps`` counts the turn numbers missing between its first and last."""

    def join_signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, signs, turns, first, last = None, None, 0, None, None
        for batch in batches:
            rows = []
            for conv_id, turn, sign in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "signs"))):
                if signs is None or conv_id != conv:
                    if signs is not None:
                        rows.append((conv, last - first + 1 - turns if turns else 0, signs.decode()))
                    conv, signs, turns, first, last = conv_id, bytearray(), 0, None, None
                signs += sign.encode()
                if turn is not None and turn != last:
                    first, last, turns = turn if first is None else first, turn, turns + 1
            yield as_batch(rows)
        if signs is not None:
            yield as_batch([(conv, last - first + 1 - turns if turns else 0, signs.decode())])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["conv_id", "gaps", "signature"]
        )

    ordered = turn_signs(turns).repartition("conv_id").sortWithinPartitions("conv_id", *turn_order())
    return ordered.select("conv_id", "turn", "signs").mapInArrow(join_signs, "conv_id long, gaps long, signature string")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit`` of every conversation."""

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path: list[tuple] = []
        for batch in batches:
            rows = [(s, *describe_signature(s), *solve_signature(s, path)) for s in batch["signature"]]
            yield pd.DataFrame(rows, columns=columns)

    columns = ["signature", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    conversations = staged(conversation_signatures(turns), "conversation-signatures")
    backwards = F.reverse("signature")
    solved = (
        conversations.select("signature")
        .distinct()
        .repartitionByRange(backwards)
        .sortWithinPartitions(backwards)
        .mapInPandas(solve, "signature string, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    )
    return conversations.join(solved, "signature").select("conv_id", "gaps", *columns[1:])


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, role, text`` of the repaired turns, in order and conversation by conversation."""

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv = audit = None
        at = state = 0
        for batch in batches:
            rows: list[tuple] = []

            def insert() -> None:
                nonlocal at, state
                while at < len(audit) and audit[at] == "I":
                    rows.append((conv, NAMES[WANTED[state]], ""))
                    at, state = at + 1, NEXT[state, WANTED[state]]

            for conv_id, edits, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text"))):
                if edits is not None:
                    conv, audit, at, state = conv_id, edits, 0, START
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        kind = ROLES.index(role[0]) if edit == "K" else WANTED[state]
                        rows.append((conv, role if edit == "K" else NAMES[kind], text))
                        state = NEXT[state, kind]
                insert()
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()))], ["conv_id", "role", "text"]
            )

    # A conversation's audit comes before its turns.
    heads = plans.select("conv_id", "audit")
    rows = heads.unionByName(turns, allowMissingColumns=True).repartition("conv_id")
    ordered = rows.sortWithinPartitions("conv_id", F.isnull("audit"), *turn_order())
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(repair, "conv_id long, role string, text string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of ``turns`` as :func:`apply_repairs` returns them, written ``role:text`` and joined by newlines."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv = running = None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if running is None or conv_id != conv:
                    if running is not None:
                        done.append((conv, running.hexdigest()))
                    conv, running = conv_id, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array([c for c, _ in done], pa.int64()), "sha256": pa.array([d for _, d in done], pa.string())})
        if running is not None:
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array([conv], pa.int64()), "sha256": pa.array([running.hexdigest()])})

    return turns.mapInArrow(digest, "conv_id long, sha256 string")


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest repair of every conversation in ``conversations (conv_id, turn, role, text)``.

    A turn is blank without a visible character, duplicate if the same role said
    the same before, and truncated if it doesn't end in ``.``, ``!`` or ``?``; its
    first fault counts. Blank and duplicate turns are deleted. A repaired
    conversation is empty, or one system turn at most and then user and assistant
    in turns. Turns can be kept (K), given another role (R), deleted (D) or, with
    empty text, inserted (I).

    Returns the plans ``conv_id, gaps, blank, duplicate, truncated, illegal, cost,
    audit`` and the repaired turns (see :func:`apply_repairs`). ``audit`` has the
    edits in order, ``illegal`` counts neighbours that may not follow each other.
    Turns without a number come first; turns with the same number are ordered by
    role and a digest of their text. A NULL role or text counts as one space, and
    rows without a conv_id are one conversation. No rows give no rows.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    ).withColumn("digest", F.md5("text"))
    plans = staged(plan_repairs(turns), "conversation-repairs")
    return plans, apply_repairs(turns, plans)
