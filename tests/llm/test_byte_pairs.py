"""Byte-level BPE against the tiktoken library, and the way back to the text."""

from __future__ import annotations

import random

import numpy as np
import tiktoken

from corpuslens.llm import byte_pairs


def library_encoding(ranks):
    return tiktoken.Encoding("test", pat_str=byte_pairs.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(make_docs, odd_rows):
    ranks = byte_pairs.read_ranks(byte_pairs.default_ranks())
    library = library_encoding(ranks)
    got = byte_pairs.encode_documents(make_docs(odd_rows)).collect()
    assert len(got) == len(odd_rows)
    want = sorted((str(r[0]), library.encode_ordinary(r[1] or ""), (r[1] or "").encode()) for r in odd_rows)
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in got) == want


def test_joined_tokens_and_long_words():
    """Parts of tokens side by side, where merges can make pairs of lower rank, and texts longer than a batch."""
    ranks = byte_pairs.read_ranks(byte_pairs.default_ranks())
    library, encoder, rng = library_encoding(ranks), byte_pairs.Encoder(ranks), random.Random(5)
    tokens = list(ranks)
    texts = [b"".join(rng.choices(tokens, k=6)).decode("utf-8", "ignore").replace(" ", "") for _ in range(2000)]
    texts += ["".join(rng.choices("ab c\n\t'st0é😀.", k=40)) for _ in range(2000)]
    texts += ["a" * 20_000, " " * 3000 + "x", "word  \n" * (byte_pairs.BATCH_LETTERS // 3)]
    got = encoder.encode(texts)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [library.encode_ordinary(t) for t in texts]


def test_no_documents(make_docs):
    assert byte_pairs.encode_documents(make_docs([])).collect() == []


def test_short_words_are_merged_in_passes():
    """All words at once give the ids that each word gives alone, also where a byte is no token itself."""
    ranks = {b"a": 0, b"b": 1, b"ab": 3, b"abab": 2, b"ba": 4, b"cb": 5}
    words = [b"ababa", b"b", b"bab", b"acb", b"aaab", b"babab"]
    found = byte_pairs.PairTable(ranks).merge(words)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == byte_pairs.replay_merges(words, ranks)
