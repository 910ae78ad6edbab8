"""Small document tables; all texts here are made up for the tests."""

from __future__ import annotations

import random

import pytest

# The extra columns have names that the operators also use for their own.
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "key long, fp long, n long, size long, words string, lines string, copies int"
)


def _row(doc_id, text, lang="en", source="web"):
    return (doc_id, text, lang, source, len(text or ""), 1, 2, 3, 4, "w", "l", 5)


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(rows):
        return spark.createDataFrame([_row(*r) for r in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Texts with copies, small edits, ties, repeated rows, NULLs and blanks, and one very long text."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(1, 8))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    rows = [(i, text(rng.randint(1, 300)), "en", f"s{i % 4}") for i in range(60)]
    long = text(4000)
    for i in range(60, 90):
        words = long.split(" ")
        words[rng.randrange(len(words))] = "edited"
        rows.append((i, " ".join(words), "en", "s0"))
    rows += [(90, rows[3][1], "en", None), (91, None, None, None), (92, "", "en", "s1"), (93, " \t\n ", "en", "s1")]
    rows += [(94, "One", "en", "s1"), (95, "Ünï  cödé\n\n😀 x\x00y", "de", "s2"), (96, text(60_000), "en", "s3")]
    rows += [rows[5], (None, "no id here at all", "en", "s1"), (None, None, None, None)]
    return rows
