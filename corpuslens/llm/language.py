"""Language identification by cross-parsing.

A text is parsed into the longest phrases that occur in a language's sample
text. The better the sample predicts the text, the longer the phrases and the
fewer are needed; the language with the fewest normalised phrases wins.

For each language a suffix automaton of its sample finds longest matches in one
step per letter. The automaton is turned into a table that also says where a
phrase ends and the next one begins, so parsing is a chain of table lookups.
Texts are cut into segments that are parsed side by side, with one NumPy lookup
per letter position for all segments of an Arrow batch. Cutting costs at most
one extra phrase per segment, the same for every language.

Chinese, Japanese and Korean have thousands of letters. Letters from U+3000 on
are spelled as three base-64 digits, which keeps the tables narrow.

Only the sample is bounded, by ``SAMPLE_DOCS`` documents and ``SAMPLE_LETTERS``
letters or digits per language; every text is parsed whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_DOCS = 60
SAMPLE_LETTERS = 40_000
SEGMENT = 512
UNKNOWN = "und"
_END, _GAP = 0, 1  # letter classes: past the end of a text; anything but a letter
_SPELLED = 0x3000  # letters from here on are spelled in digits
_LAST_CODE = 0x3FFFF  # no letters from here on


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that never serves as sample text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def sample_texts(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> dict[str, list[str]]:
    """At most ``sample_docs`` labelled texts per language, chosen by a hash of their ids."""
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = docs.where("lang is not null and text is not null and doc_id is not null").where(
        ~held_out(F.col("doc_id"))
    )
    chosen = labelled.select("doc_id", "lang").withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= sample_docs)
    texts: dict[str, list[str]] = {}
    for row in labelled.join(F.broadcast(chosen.select("doc_id", "nth")), "doc_id").orderBy("lang", "nth").collect():
        texts.setdefault(row.lang, []).append(row.text)
    return texts


class PhraseTables:
    """Letter classes and, for each language, a phrase-parsing table."""

    def __init__(self, texts: dict[str, list[str]], sample_letters: int = SAMPLE_LETTERS):
        samples = {}
        for lang, parts in sorted(texts.items()):
            share = sample_letters // max(1, len(parts)) + 1
            samples[lang] = " ".join(p[:share].lower() for p in parts)
        found = {c for text in samples.values() for c in text if c.isalpha()}
        letters = sorted(c for c in found if ord(c) < _SPELLED)
        digits = sorted({ord(c) >> shift & 63 for c in found if ord(c) >= _SPELLED for shift in (12, 6, 0)})
        other = len(letters) + len(digits) + 2
        self.classes = np.array([other if chr(code).isalpha() else _GAP for code in range(_LAST_CODE + 1)], np.uint16)
        for i, c in enumerate(letters):
            self.classes[ord(c)] = i + 2
            if len(c.upper()) == 1 and ord(c.upper()) < _SPELLED:
                self.classes[ord(c.upper())] = i + 2
        self.digits = np.full(64, other, np.uint16)
        self.digits[digits] = np.arange(len(digits)) + len(letters) + 2
        self.n_classes = other + 1
        self.langs = list(samples)
        encoded = [self.encode(text)[: max(sample_letters, len(text))] for text in samples.values()]
        self.tables = [phrase_table(sample, self.n_classes) for sample in encoded]
        self.cost = np.array([np.log2(max(2, len(sample))) for sample in encoded])

    def encode(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        codes = np.minimum(codes, _LAST_CODE)
        out = self.classes[codes]
        spelled = (codes >= _SPELLED) & (out > _GAP)
        if spelled.any():
            width = np.where(spelled, 3, 1)
            first = (np.cumsum(width) - width)[spelled]
            out = np.repeat(out, width)
            for k, shift in enumerate((12, 6, 0)):
                out[first + k] = self.digits[codes[spelled] >> shift & 63]
        return out

    def count_phrases(self, codes: np.ndarray) -> np.ndarray:
        """Phrases of each column of ``codes`` (letters by segments) in each language."""
        out = np.empty((len(self.langs), codes.shape[1]), np.int64)
        for k, table in enumerate(self.tables):
            state = np.zeros(codes.shape[1], np.int64)
            phrases = np.zeros(codes.shape[1], np.int64)
            for letters in codes:
                step = table.take(state * self.n_classes + letters)
                phrases += step & 3
                state = step >> 2
            out[k] = phrases
        return out


def phrase_table(sample: np.ndarray, n_classes: int) -> np.ndarray:
    """``next state * 4 + phrases ended`` for each state of the sample's suffix automaton and letter.

    A letter that cannot follow ends the phrase and starts the next one from
    the root; a letter that the sample lacks is a phrase of its own.
    """
    follow, link, length = [{}], [-1], [0]
    last = 0
    for c in sample.tolist():
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at != -1 and c not in follow[at]:
            follow[at][c] = new
            at = link[at]
        if at != -1:
            old = follow[at][c]
            if length[old] == length[at] + 1:
                link[new] = old
            else:
                copy = len(follow)
                follow.append(dict(follow[old]))
                length.append(length[at] + 1)
                link.append(link[old])
                while at != -1 and follow[at].get(c) == old:
                    follow[at][c] = copy
                    at = link[at]
                link[old] = link[new] = copy
        last = new
    restart = np.full(n_classes, 2, np.int32)
    for c, state in follow[0].items():
        restart[c] = state * 4 + 1
    table = np.tile(restart, (len(follow), 1))
    table[0] = np.where(restart & 1, restart - 1, 1)  # at the root no phrase is open
    states = np.repeat(np.arange(len(follow)), [len(f) for f in follow])
    letters = np.fromiter((c for f in follow for c in f), np.int64, len(states))
    table[states, letters] = np.fromiter((s for f in follow for s in f.values()), np.int32, len(states)) * 4
    table[:, _END] = np.arange(len(follow)) * 4
    return table.ravel()


def identify_batch(texts: pd.Series, model: PhraseTables) -> pd.DataFrame:
    """``lang_pred, score`` for each text of a batch."""
    codes = [model.encode(t) if t else np.empty(0, np.uint16) for t in texts]
    sizes = np.array([len(c) for c in codes], np.int64)
    segments = -(-sizes // SEGMENT)
    grid = np.zeros((int(segments.sum()), SEGMENT), np.uint16)
    first = np.cumsum(segments) - segments
    flat = grid.reshape(-1)
    for c, at in zip(codes, first * SEGMENT):
        flat[at : at + len(c)] = c
    owner = np.repeat(np.arange(len(codes)), segments)
    letters = np.bincount(owner, (grid > _GAP).sum(1), len(codes))
    found = model.count_phrases(np.ascontiguousarray(grid.T))
    rates = np.stack([np.bincount(owner, f, len(codes)) * c for f, c in zip(found, model.cost)], 1)
    rates = (rates + 1e-9) / np.maximum(sizes, 1)[:, None]
    best = rates.argmin(1)
    order = np.sort(rates, 1)
    second = order[:, 1] if order.shape[1] > 1 else order[:, 0] * 2
    known = letters > 0
    return pd.DataFrame(
        {
            "lang_pred": np.where(known, np.array(model.langs, object)[best], UNKNOWN),
            "score": np.where(known, 1 - order[:, 0] / second, 0.0),
        }
    )


def identify_languages(
    docs: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_letters: int = SAMPLE_LETTERS
) -> DataFrame:
    """The language of every row of ``docs (doc_id, text, lang)``.

    Returns ``doc_id, held_out, lang_pred, score``. ``lang`` is read only to
    collect the sample texts, which come from documents that are not held out;
    predictions depend on the text alone. ``score`` is the share of phrases
    saved against the second-best language, from 0 to 1. NULL texts, texts
    without a letter and tables without any labelled text give ``und`` and 0.
    A NULL doc_id is not held out. Repeated rows give repeated results.
    """
    model = PhraseTables(sample_texts(docs, sample_docs), sample_letters)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            if shared.value.langs:
                yield identify_batch(texts, shared.value)
            else:
                yield pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": [0.0] * len(texts)})

    return docs.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), identify("text").alias("found")
    ).select("doc_id", "held_out", "found.*")
