"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

from corpuslens.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def plain_variants(counts, ratio=5):
    form, rows = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if near and counts[best] >= ratio * n else None
        rows[word] = (n, len(near), counts[form[word]] if form[word] else None)
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        yield (word, form[word], root, *rows[word])


def variants(spark, occurrences):
    return spelling.spelling_variants(spark.createDataFrame([(w,) for w in occurrences], "word string"))


def test_variants_match_comparison_of_all_words(spark):
    """Made-up words over few letters, so that many are near each other, some beyond the Latin letters."""
    rng = random.Random(11)
    words = {"".join(rng.choices("abcéżя", k=rng.randint(5, 8))) for _ in range(600)} | {"a" * 3000, "a" * 3001}
    occurrences = [w for w in sorted(words) for _ in range(rng.choice([1, 5, 6, 30, 200]))] + [None, None]
    counts = {w: n for w, n in Counter(occurrences).items() if w and len(w) >= 6 and n >= 5}
    got = {tuple(r) for r in variants(spark, occurrences).collect()}
    assert got == set(plain_variants(counts))


def test_forms_lead_to_their_root(spark):
    """Each of these is a letter away from the next and five times rarer."""
    chain = ["letter" + "abcdefg"[:i] for i in range(5)]
    got = {r.word: r.root for r in variants(spark, [w for i, w in enumerate(chain) for _ in range(5 ** (i + 1))]).collect()}
    assert got == dict.fromkeys(chain, chain[-1])


def test_words_of_documents(make_docs, odd_rows):
    rows = [*odd_rows, (200, "ÉCOLE École O'Neil x1y", "fr", "s1")]
    lower = lambda w: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w)
    want = Counter((r[0], lower(w)) for r in rows for w in re.findall("[A-Za-zÀ-ÿ]+", r[1] or ""))
    assert Counter(map(tuple, spelling.document_words(make_docs(rows)).collect())) == want


def test_vocabulary_is_never_broadcast(spark, capsys):
    """However small the files: a vocabulary of a few MB on disk fills the driver once it is read."""
    spelling.near_words(spark.createDataFrame([("letter", 5), ("letters", 6)], "word string, n long"), 4).explain()
    variants(spark, ["letter"] * 5 + ["letters"] * 30).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 2 and "Broadcast" not in plans


def test_no_words(spark):
    assert variants(spark, []).collect() == []
