"""SentencePiece encoding and decoding of whole batches of texts.

The pieces of a BPE model are matched against all words of a batch at once. The
batch's different words are concatenated and indexed by a suffix array; every
piece of the vocabulary is found in it by binary search, and each occurrence is
an edge from one letter position to a later one. Edges are sorted by where they
end and relaxed in that order: an edge extends the encoding of what stands
before it if byte-pair merging would leave that boundary alone. Exactly one edge
survives for each position, so the result equals merging pair by pair, without
a merge loop for each word.

No piece continues after a space, so words are encoded independently, and a word
that an earlier batch had is looked up instead of encoded again.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import islice

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
BLOCK_LETTERS = 1 << 17  # letters of different words in one suffix array
BATCH_LETTERS = 1 << 21  # letters of text encoded together; bounds a task's memory
KEPT_PIECES = 1 << 20  # pieces of words remembered from earlier batches
_CACHE_SLOTS = 1 << 21
_PACK = 4  # letters in a 64-bit sort key


def default_model() -> str:
    """The public model below the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class Pieces:
    """A BPE vocabulary with the tables that encoding needs. Immutable once built."""

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        self.text = [model.id_to_piece(i) for i in ids]
        self.unknown = model.unk_id()
        self.byte_ids = np.zeros(256, np.int32)
        usable = []
        for i in ids:
            if model.is_byte(i):
                self.byte_ids[int(self.text[i][1:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                usable.append(i)
        words = [i for i in usable if set(self.text[i]) != {SPACE} or len(self.text[i]) == 1]
        self.space_runs = {len(self.text[i]): i for i in usable if set(self.text[i]) == {SPACE}}
        self.run_scores = {n: model.get_score(i) for n, i in self.space_runs.items()}
        self.id_of = {self.text[i]: i for i in words}
        self.longest = max(len(self.text[i]) for i in words)
        if any(SPACE in self.text[i][1:] for i in words):
            raise ValueError("this model has pieces that continue after a space")
        # Merge order: single letters are there from the start, then better scores first.
        self.rank = np.full(len(self.text) + 1, -1, np.int64)
        merged = sorted((i for i in words if len(self.text[i]) > 1), key=lambda i: -model.get_score(i))
        self.rank[merged] = np.arange(len(merged))
        self._find_merges(merged)
        letters = sorted({c for i in words for c in self.text[i]})
        self.letters = {c: n + 1 for n, c in enumerate(letters)}
        self.ids = np.array(words, np.int32)
        self.sizes = np.array([len(self.text[i]) for i in words], np.int64)
        self.bytes = [self._bytes(i) for i in ids]

    def _bytes(self, i: int) -> bytes:
        text = self.text[i]
        at = np.flatnonzero(self.byte_ids == i)
        return bytes([at[0]]) if len(at) else text.replace(SPACE, " ").encode("utf-8")

    def _find_merges(self, merged: list[int]) -> None:
        """All pairs that merge into a piece, and the last merge that forms each piece."""
        self.merge_rank: dict[int, int] = {}
        self.left = np.arange(len(self.text) + 1)
        self.right = np.arange(len(self.text) + 1)
        self.formed = self.rank < 0
        for i in merged:
            text = self.text[i]
            halves = [(self.id_of.get(text[:k]), self.id_of.get(text[k:])) for k in range(1, len(text))]
            for a, b in halves:
                if a is not None and b is not None:
                    self.merge_rank[self.pair(a, b)] = int(self.rank[i])
        for i in merged:
            text = self.text[i]
            for k in range(1, len(text)):
                a, b = self.id_of.get(text[:k]), self.id_of.get(text[k:])
                if a is None or b is None or not (self.formed[a] and self.formed[b]):
                    continue
                if max(self.rank[a], self.rank[b]) < self.rank[i] and self.holds(np.array([a]), np.array([b]), int(self.rank[i]))[0]:
                    self.left[i], self.right[i], self.formed[i] = a, b, True
                    break

    def pair(self, a, b):
        return a * (len(self.text) + 1) + b

    @cached_property
    def merge_table(self) -> tuple[np.ndarray, np.ndarray]:
        keys = np.array(sorted(self.merge_rank), np.int64)
        return keys, np.array([self.merge_rank[k] for k in keys.tolist()], np.int64)

    def holds(self, a: np.ndarray, b: np.ndarray, limit: int | None = None) -> np.ndarray:
        """Whether merging leaves the boundary between pieces ``a`` and ``b`` alone.

        Merges are undone from the last one backwards. At each moment the two
        pieces that touch the boundary must not have a merge that would have
        come first; between equal merges the left one comes first.
        """
        good = np.ones(len(a), bool)
        at = np.arange(len(a))
        limits = np.full(len(a), np.iinfo(np.int64).max if limit is None else limit)
        a, b = a.astype(np.int64), b.astype(np.int64)
        while len(at):
            if limit is None:
                keys, ranks = self.merge_table
                spot = np.minimum(np.searchsorted(keys, self.pair(a, b)), len(keys) - 1)
                merge = np.where(keys[spot] == self.pair(a, b), ranks[spot], np.iinfo(np.int64).max)
            else:
                merge = np.array([self.merge_rank.get(k, np.iinfo(np.int64).max) for k in self.pair(a, b).tolist()])
            bad = merge < limits
            good[at[bad]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            undo_a = rank_a > rank_b
            limits = np.where(undo_a, rank_a, rank_b + 1)
            going = ~bad & (np.maximum(rank_a, rank_b) >= 0)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            at, a, b, limits = at[going], a[going], b[going], limits[going]
        return good


class _WordNumbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Encoder:
    """Encodes batches of texts; keeps what it learned about words and piece pairs between batches."""

    def __init__(self, pieces: Pieces):
        self.p = pieces
        self.other = len(pieces.text)  # stands for a letter without a piece
        self.seen = np.full(_CACHE_SLOTS, -1, np.int64)
        self.verdict = np.zeros(_CACHE_SLOTS, bool)
        self.space_runs: dict[int, np.ndarray] = {}
        self._forget_words()
        codes = np.zeros((len(pieces.ids), -(-pieces.longest // _PACK) * _PACK), np.uint64)
        for row, i in enumerate(pieces.ids):
            codes[row, : len(pieces.text[i])] = [pieces.letters[c] for c in pieces.text[i]]
        inside = np.arange(codes.shape[1]) < pieces.sizes[:, None]
        self.low = _packed(codes)
        self.high = _packed(np.where(inside, codes, 0xFFFF))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; NULL and empty texts have none."""
        if len(self.flat) > KEPT_PIECES:
            self._forget_words()
        known = self.known
        seen = len(known)
        rows = []
        for text in texts:
            words = text.replace(SPACE, " ").split(" ") if text else []
            rows.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
        fresh, fresh_ends = self.encode_words(list(islice(known, seen, None)))
        self.ends = np.concatenate([self.ends, fresh_ends + len(self.flat)])
        self.flat = np.concatenate([self.flat, fresh])
        flat, ends = self.flat, self.ends
        starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        blank = known.get("")
        out = []
        for row in rows:
            if blank is not None and len(row) and (row == blank).any():
                out.append(self._with_space_runs(row, blank, flat, starts, ends))
                continue
            sizes = ends[row] - starts[row]
            shift = np.cumsum(sizes) - sizes
            out.append(flat[np.repeat(starts[row] - shift, sizes) + np.arange(sizes.sum())])
        return out

    def _forget_words(self) -> None:
        self.known = _WordNumbers()
        self.flat, self.ends = np.empty(0, np.int32), np.empty(0, np.int64)

    def _with_space_runs(self, row, blank, flat, starts, ends) -> np.ndarray:
        """A text with several spaces in a row, or at its ends: runs merge after all words have."""
        out, spaces = [], 0
        lone = self.p.id_of[SPACE]
        for word in row.tolist():
            if word == blank:
                spaces += 1
                continue
            ids = flat[starts[word] : ends[word]]
            if spaces and ids[0] == lone:
                spaces, ids = spaces + 1, ids[1:]
            out += [self._space_run(spaces), ids]
            spaces = 0
        return np.concatenate([*out, self._space_run(spaces)]).astype(np.int32)

    def _space_run(self, n: int) -> np.ndarray:
        if n not in self.space_runs:
            self.space_runs[n] = np.array([self.p.space_runs[k] for k in merge_spaces(n, self.p.run_scores)], np.int32)
        return self.space_runs[n]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and where each word ends. Each word follows a space."""
        sizes = np.array([len(w) + 1 for w in words], np.int64)
        block = np.cumsum(sizes) // BLOCK_LETTERS
        cuts = np.flatnonzero(np.diff(block, prepend=-1)) if len(words) else []
        parts = [self._encode_block(words[a:b]) for a, b in zip(cuts, [*cuts[1:], len(words)])]
        if not parts:
            return np.empty(0, np.int32), np.empty(0, np.int64)
        return np.concatenate([ids for ids, _ in parts]), np.cumsum(np.concatenate([n for _, n in parts]))

    def _encode_block(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = SPACE + SPACE.join(words)
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        sizes = np.array([len(w) + 1 for w in words], np.int64)
        first = np.cumsum(sizes) - sizes
        distinct, letter = np.unique(points, return_inverse=True)
        codes = np.array([self.p.letters.get(chr(c), 0) for c in distinct.tolist()], np.uint64)[letter]
        start, piece = self._edges(codes)
        odd = np.flatnonzero(codes == 0)
        start, piece = np.concatenate([start, odd]), np.concatenate([piece, np.full(len(odd), self.other)])
        length = np.append(self.p_sizes, 1)[piece]
        word = np.repeat(np.arange(len(words)), sizes)
        offset = np.arange(len(points)) - first[word]
        last = self._relax(start, piece, length, offset, len(points))
        return self._trace(last, first + sizes, words, points)

    @cached_property
    def p_sizes(self) -> np.ndarray:
        sizes = np.ones(len(self.p.text), np.int64)
        sizes[self.p.ids] = self.p.sizes
        return sizes

    def _edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece of every occurrence, by binary search in the suffix array.

        Suffixes are sorted by as many letters as the longest piece has.
        """
        width = self.low.shape[1]
        padded = np.concatenate([codes, np.zeros(width * _PACK, np.uint64)])
        four = sum(padded[i : len(padded) - _PACK + 1 + i] << np.uint64(16 * (_PACK - 1 - i)) for i in range(_PACK))
        keys = np.stack([four[_PACK * i : _PACK * i + len(codes)] for i in range(width)], 1)
        suffixes = np.lexsort(keys.T[::-1])
        keys = keys[suffixes]
        begin, end = _search(keys, self.low, False), _search(keys, self.high, True)
        counts = end - begin
        shift = np.cumsum(counts) - counts
        found = suffixes[np.repeat(begin - shift, counts) + np.arange(counts.sum())]
        return found, np.repeat(self.p.ids, counts)

    def _relax(self, start, piece, length, offset, n: int) -> np.ndarray:
        """For each position the piece that ends there in the encoding of its word up to there."""
        usable = np.append(self.p.formed[:-1], True)[piece]
        start, piece, length = start[usable], piece[usable], length[usable]
        reach = offset[start] + length
        order = np.argsort(reach, kind="stable")
        start, piece, length, reach = start[order], piece[order], length[order], reach[order]
        last = np.full(n + 1, -1, np.int64)
        fresh = offset[start] == 0
        groups = np.flatnonzero(np.diff(reach, prepend=-1))
        for a, b in zip(groups, [*groups[1:], len(reach)]):
            s, p, new = start[a:b], piece[a:b], fresh[a:b]
            before = last[s]
            good = new | (before >= 0)
            ask = np.flatnonzero(good & ~new & (before != self.other) & (p != self.other))
            good[ask] = self._holds(before[ask], p[ask])
            last[s[good] + length[a:b][good]] = p[good]
        return last

    def _holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = self.p.pair(a, b)
        slot = (key * 0x9E3779B1 >> 7) & (_CACHE_SLOTS - 1)
        missing = np.flatnonzero(self.seen[slot] != key)
        if len(missing):
            fresh, back = np.unique(key[missing], return_inverse=True)
            base = len(self.p.text) + 1
            answers = self.p.holds(fresh // base, fresh % base)
            result = self.verdict[slot]
            result[missing] = answers[back]
            at = (fresh * 0x9E3779B1 >> 7) & (_CACHE_SLOTS - 1)
            self.seen[at], self.verdict[at] = fresh, answers
            # Two new pairs may share a slot; what the slot says must match its key.
            self.verdict[at] = answers[np.searchsorted(fresh, self.seen[at])]
            return result
        return self.verdict[slot]

    def _trace(self, last, ends, words, points) -> tuple[np.ndarray, np.ndarray]:
        """Follow the surviving pieces from each word's end to its start."""
        at, left = ends.copy(), np.array([len(w) + 1 for w in words], np.int64)
        owner, ids, place = [], [], []
        active = np.arange(len(words))
        sizes = np.append(self.p_sizes, 1)
        while len(active):
            piece = last[at[active]]
            owner.append(active)
            ids.append(piece)
            place.append(at[active])
            at[active] -= sizes[piece]
            left[active] -= sizes[piece]
            active = active[left[active] > 0]
        owner, ids, place = map(np.concatenate, (owner, ids, place))
        order = np.argsort(place, kind="stable")
        owner, ids, place = owner[order], ids[order], place[order]
        odd = np.flatnonzero(ids == self.other)
        if len(odd):  # letters without a piece are spelled in UTF-8 bytes
            spelled = [self.p.byte_ids[list(chr(points[i - 1]).encode("utf-8", "replace"))] for i in place[odd]]
            repeats = np.ones(len(ids), np.int64)
            repeats[odd] = [len(s) for s in spelled]
            owner, ids = np.repeat(owner, repeats), np.repeat(ids, repeats)
            ids[ids == self.other] = np.concatenate(spelled)
        return ids.astype(np.int32), np.bincount(owner, minlength=len(words))


def _packed(codes: np.ndarray) -> np.ndarray:
    """Rows of 16-bit letters as rows of 64-bit words that sort alike."""
    quads = codes.astype(np.uint64).reshape(len(codes), -1, _PACK)
    return sum(quads[:, :, i] << np.uint64(16 * (_PACK - 1 - i)) for i in range(_PACK))


def _search(keys: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
    """Binary search of all ``wanted`` rows in the sorted rows ``keys``, side by side."""
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(keys))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        row = keys[np.minimum(middle, len(keys) - 1)]
        less, equal = np.zeros(len(wanted), bool), np.ones(len(wanted), bool)
        for i in range(keys.shape[1]):
            less |= equal & (row[:, i] < wanted[:, i])
            equal &= row[:, i] == wanted[:, i]
        right = open_ & (less | equal if after else less)
        low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
    return low


def merge_spaces(n: int, scores: dict[int, float]) -> list[int]:
    """Lengths of the pieces into which ``n`` spaces merge: best score first, then from the left."""
    size, before, after = [1] * n, list(range(-1, n - 1)), [*range(1, n), -1]
    waiting: list[tuple[float, int, int, int]] = []

    def offer(a: int, b: int) -> None:
        if a >= 0 and b >= 0 and (total := size[a] + size[b]) in scores:
            heapq.heappush(waiting, (-scores[total], a, b, total))

    for i in range(n - 1):
        offer(i, i + 1)
    while waiting:
        _, a, b, total = heapq.heappop(waiting)
        if size[a] and size[b] and size[a] + size[b] == total:
            size[a], size[b], after[a] = total, 0, after[b]
            if after[a] >= 0:
                before[after[a]] = a
            offer(before[a], a)
            offer(a, after[a])
    return [s for s in size if s]


def decode(ids: np.ndarray, pieces: Pieces) -> str:
    """The text of a sequence of piece ids, without the space that encoding puts first."""
    return b"".join(map(pieces.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id, pieces, n_pieces, decoded`` for every row of ``docs (doc_id, text)``.

    ``pieces`` are the ids that the model gives the whole text and ``decoded``
    is the text made from them again. It equals the input, except that U+2581,
    the model's own sign for a space, comes back as a space. NULL texts have
    NULL results, empty ones an empty list. Repeated rows give repeated results.
    """
    pieces = Pieces(model_path or default_model())
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    @F.pandas_udf("pieces array<int>, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(shared.value)
        for batch in batches:
            block = batch.str.len().fillna(0).cumsum() // BATCH_LETTERS
            for _, texts in batch.groupby(block.to_numpy()):
                ids = encoder.encode([t if isinstance(t, str) else None for t in texts])
                yield pd.DataFrame({"pieces": ids, "decoded": [decode(i, shared.value) for i in ids]})

    return (
        docs.select("doc_id", "text", encode("text").alias("found"))
        .select("doc_id", *[F.when(F.col("text").isNotNull(), F.col(f"found.{c}")).alias(c) for c in ("pieces", "decoded")])
        .select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), "decoded")
    )
