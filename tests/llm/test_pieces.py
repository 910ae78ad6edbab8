"""Piece encoding against the SentencePiece library, and exact round trips."""

from __future__ import annotations

import pytest
import sentencepiece

from corpuslens.llm import pieces


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Pieces(pieces.default_model())


def test_same_ids_as_the_library(vocabulary, odd_rows, spark, sf001):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    # made-up corner cases: runs of spaces, letters without a piece, one letter many times
    texts += [" a", "a ", "  ", "x" + " " * 37 + "y", "a\tb\n\nc", "\x00", "😀  😀", "日本語", "a" * 3000, "=-" * 50]
    texts += [r[1] or "" for r in odd_rows]
    found = pieces.Encoder(vocabulary).encode(texts)
    assert [f.tolist() for f in found] == library.encode(texts)
    assert [pieces.decode(f, vocabulary) for f in found] == texts


def test_documents(make_docs, odd_rows):
    rows = pieces.encode_documents(make_docs(odd_rows)).collect()
    assert sorted(map(str, ((r.doc_id, r.decoded) for r in rows))) == sorted(str((r[0], r[1])) for r in odd_rows)
    assert all((r.pieces is None) == (r.decoded is None) for r in rows)
    assert pieces.encode_documents(make_docs([])).collect() == []


def test_words_of_earlier_batches(vocabulary, monkeypatch):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    monkeypatch.setattr(pieces, "KEPT_PIECES", 12)
    encoder = pieces.Encoder(vocabulary)
    for texts in (["one two", None], ["two  three one"], [], ["", "four two two"], ["seventeen further words 😀"], ["one  four"]):
        assert [f.tolist() for f in encoder.encode(texts)] == [library.encode(t) if t else [] for t in texts]
