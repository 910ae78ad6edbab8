"""Byte-level BPE encoding and decoding by replaying merges over many texts at once.

The distinct words of a batch of texts are laid out side by side. In each pass
every word that still has a pair merges its first pair of lowest rank, so there
are as many passes as the longest word has merges. Long words would need too
many. For them an index maps the rank of every pair of neighbouring tokens to
the places where it stands. Ranks are taken in order; each merge touches only
its own neighbours, whose new pairs join the index. A word is encoded once for
as long as a task remembers it.

Texts never leave their task, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Collection, Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How texts are cut into words before merging: English contractions; letters,
# digits or signs, each with one space before them; white space.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Letters worked on together, and letters of words that a task remembers.
BATCH_LETTERS = 2_000_000
REMEMBERED_LETTERS = 20_000_000
# Bytes of a word that is merged in passes, at most.
SHORT_WORD = 48
_NO_PAIR = 1 << 30
# No word crosses from a non-space to a space, so long texts are cut there.
_SLICE = regex.compile(rf"(?s).{{1,{BATCH_LETTERS}}}\s*\S*")


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks() -> str:
    """``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def replay_merges(words: list[bytes], ranks: dict[bytes, int]) -> list[list[int]]:
    """Token ids of each word, merging the pair of lowest rank first, then from the left."""
    # A gap byte stands before, between and after the words. No token starts there: its end is 0.
    data = b"\0" + b"".join(word + b"\0" for word in words)
    end, before = list(range(1, len(data) + 1)), list(range(-1, len(data) - 1))
    starts, at = [], 1
    end[0] = 0
    for word in words:
        starts.append(at)
        at += len(word) + 1
        end[at - 1] = 0
    pair: list[int | None] = [None] * len(data)
    index: dict[int, list[int]] = {}
    waiting: list[int] = []

    def note(place: int) -> None:
        # The pair that starts here reaches to the end of the next token; a gap makes it empty.
        rank = pair[place] = ranks.get(data[place : end[end[place]]])
        if rank is not None:
            if rank not in index:
                index[rank] = []
                heappush(waiting, rank)
            heappush(index[rank], place)

    for place in range(1, len(data) - 1):
        if end[place]:
            note(place)
    while waiting:
        rank = waiting[0]
        places = index[rank]
        # A merge can make a pair of lower rank, which then goes first.
        while places and waiting[0] == rank:
            place = heappop(places)
            if pair[place] != rank:
                continue
            gone = end[place]
            pair[gone] = None
            end[place] = end[gone]
            if end[end[place]]:
                before[end[place]] = place
            note(place)
            if end[before[place]]:
                note(before[place])
        if not places and waiting[0] == rank:
            heappop(waiting)
            del index[rank]
    found = []
    for place in starts:
        ids = []
        while end[place]:
            ids.append(ranks[data[place : end[place]]])
            place = end[place]
        found.append(ids)
    return found


class PairTable:
    """The rank of every two tokens that make a token together."""

    def __init__(self, ranks: dict[bytes, int]):
        # Bytes that are no token get numbers too, as they may be part of one.
        self.end = max(ranks.values(), default=-1) + 1
        ids = {bytes([b]): self.end + b for b in range(256)} | ranks
        self.bytes = np.array([ids[bytes([b])] for b in range(256)], np.int64)
        found = {
            ids[token[:i]] << 32 | ids[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ids and token[i:] in ids
        }
        # The last entry is larger than any pair's key.
        self.keys = np.array(sorted(found) + [1 << 62], np.int64)
        self.ranks = np.array([found.get(key, _NO_PAIR) for key in self.keys.tolist()], np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs; ``_NO_PAIR`` where two tokens make none."""
        keys = left << 32 | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at], _NO_PAIR)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each non-empty word, as :func:`replay_merges` finds them, in little-endian 32-bit integers."""
        if not words:
            return []
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        ids = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        pair = np.full(len(ids), _NO_PAIR)
        pair[:-1] = np.where(word[:-1] == word[1:], self.find(ids[:-1], ids[1:]), _NO_PAIR)
        done = []
        while len(ids):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            # The lowest rank of each word and, among equal ones, the first place.
            best = np.minimum.reduceat(pair << 32 | np.arange(len(ids)), starts)
            more = best >> 32 != _NO_PAIR
            places = best[more] & 0xFFFFFFFF
            ids[places] = pair[places]
            open_ = np.repeat(more, np.diff(starts, append=len(ids)))
            done.append((word[~open_], ids[~open_]))
            open_[places + 1] = False
            # Where the merged tokens stand once the second halves and the finished words are gone.
            places = np.cumsum(open_)[places] - 1
            word, ids, pair = word[open_], ids[open_], pair[open_]
            pair[places] = _NO_PAIR
            for left in (places, places - 1):
                left = left[(left >= 0) & (left < len(ids) - 1)]
                left = left[word[left] == word[left + 1]]
                pair[left] = self.find(ids[left], ids[left + 1])
        word, ids = map(np.concatenate, zip(*done))
        if ids.max() >= self.end:
            raise KeyError(f"byte {ids.max() - self.end} is no token")
        order = np.argsort(word, kind="stable")
        data = ids[order].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        return [data[a:z] for a, z in zip([0, *ends], ends)]


class Encoder:
    """Encodes texts, remembering words between batches."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = WORD_PATTERN):
        self.ranks, self.words = ranks, regex.compile(pattern)
        self.pairs = PairTable(ranks)
        self.known: dict[str, bytes] = {}
        self.letters = 0

    def encode(self, texts: Collection[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        found: list[list[bytes]] = [[] for _ in texts]
        block: list[tuple[int, str]] = []
        size = 0
        for i, text in enumerate(texts):
            for part in _SLICE.findall(text):
                block.append((i, part))
                size += len(part)
                if size >= BATCH_LETTERS:
                    self._encode_block(block, found)
                    block, size = [], 0
        self._encode_block(block, found)
        return [b"".join(parts) for parts in found]

    def _encode_block(self, block: list[tuple[int, str]], found: list[list[bytes]]) -> None:
        split = [self.words.findall(part) for _, part in block]
        if self.letters > REMEMBERED_LETTERS:
            self.known, self.letters = {}, 0
        self._learn(set().union(*split) - self.known.keys())
        for (i, _), words in zip(block, split):
            found[i].append(b"".join(map(self.known.__getitem__, words)))

    def _learn(self, words: set[str]) -> None:
        short: dict[str, bytes] = {}
        long: dict[str, bytes] = {}
        for word in words:
            self.letters += len(word)
            data = word.encode()
            # A word that is a token is that token, however its merges would run.
            if (rank := self.ranks.get(data)) is not None:
                self.known[word] = rank.to_bytes(4, "little")
            else:
                (short if 0 < len(data) <= SHORT_WORD else long)[word] = data
        self.known.update(zip(short, self.pairs.merge([*short.values()])))
        for word, ids in zip(long, replay_merges([*long.values()], self.ranks)):
            self.known[word] = np.array(ids, "<u4").tobytes()


def decode(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    """The bytes that ``ids``, as :meth:`Encoder.encode` returns them, stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, ranks_path: str | None = None, pattern: str = WORD_PATTERN) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``docs (doc_id, text)``.

    ``ids`` holds the token ids of the whole text as little-endian unsigned
    32-bit integers, ``decoded`` the bytes made from them again, which are the
    text in UTF-8. Both are binary. NULL texts count as empty. Repeated rows
    give repeated results. Special tokens are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path or default_ranks()))

    @F.pandas_udf("ids binary, decoded binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(shared.value, pattern)
        tokens = {rank: token for token, rank in shared.value.items()}
        for texts in batches:
            ids = encoder.encode(texts)
            yield pd.DataFrame({"ids": ids, "decoded": [decode(i, tokens) for i in ids]})

    found = docs.select("doc_id", encode(F.coalesce("text", F.lit(""))).alias("found"))
    return found.select("doc_id", "found.ids", "found.decoded")
