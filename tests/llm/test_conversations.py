"""Conversation repair against a search over all edits. The chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from corpuslens.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string, signs string, n long"
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
WANTED = {0: "user", 1: "user", 2: "assistant", 3: "user"}


def cheapest(turns):
    """Least cost, first audit by letter, and repaired turns, by trying edits in order of cost and audit."""
    waiting, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, at, state, out = heapq.heappop(waiting)
        if at == len(turns) and state in (0, 3):
            return cost, audit, out
        if (at, state) in done:
            continue
        done.add((at, state))
        name = WANTED[state]
        heapq.heappush(waiting, (cost + 3, audit + "I", at, NEXT[state, name[0]], (*out, (name, ""))))
        if at == len(turns):
            continue
        role, text, fault = turns[at]
        heapq.heappush(waiting, (cost + 4, audit + "D", at + 1, state, out))
        if fault in ("", "truncated"):
            more = cost + 3 * (fault == "truncated")
            heapq.heappush(waiting, (more + 3, audit + "R", at + 1, NEXT[state, name[0]], (*out, (name, text))))
            if (state, role[:1]) in NEXT:
                heapq.heappush(waiting, (more, audit + "K", at + 1, NEXT[state, role[:1]], (*out, (role, text))))


def plain_repairs(rows):
    found = {}
    for conv_id in {r[0] for r in rows}:
        turns = [(t, *(" " if x is None else x for x in (role, text))) for c, t, role, text in rows if c == conv_id]
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.md5(t[2].encode()).hexdigest()))
        seen, judged = set(), []
        for _, role, text in turns:
            body = text.rstrip(" \t\n\x0b\f\r")
            fault = "blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated"
            seen.add((role, text))
            judged.append((role, text, fault))
        numbers = {t for t, _, _ in turns if t is not None}
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        cost, audit, repaired = cheapest(judged)
        counts = [sum(f == fault for _, _, f in judged) for fault in ("blank", "duplicate", "truncated")]
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
        found[conv_id] = ((gaps, *counts, illegal, cost, audit), digest if repaired else None)
    return found


def check(spark, rows):
    frame = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA)
    plans, turns = conversations.repair_conversations(frame)
    digests = {r.conv_id: r.sha256 for r in conversations.conversation_digests(turns).collect()}
    got = {r.conv_id: (tuple(r)[1:], digests.get(r.conv_id)) for r in plans.collect()}
    assert got == plain_repairs(rows)


def test_repairs_match_a_search_over_all_edits(spark):
    rng = random.Random(2)
    texts = ["Hello there.", "Why?", "cut off", "", " \t\n", "Yes! \n", "."] + [f"Line {i}." for i in range(12)]
    rows = []
    for conv_id in [*range(300), None]:
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None])
            row = (conv_id, rng.choice([turn, turn + 3, None]), role, rng.choice([*texts, None]))
            rows += [row] * rng.choice([1, 1, 1, 2, 3])
    check(spark, rows)


def test_one_conversation_holds_most_turns(spark):
    rng = random.Random(3)
    rows = [(1, i, rng.choice(["user", "assistant"]), f"Turn {i}" + rng.choice([".", ""])) for i in range(20_000)]
    check(spark, rows + [(2, 0, "user", "Hi."), (3, 0, "system", "Hi.")])


def test_no_conversations(spark):
    plans, turns = conversations.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert plans.collect() == [] and turns.collect() == []
