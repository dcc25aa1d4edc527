"""Byte-level BPE encoding and decoding by a rank queue over a hierarchical bitmap."""

from __future__ import annotations

import base64
import functools
from collections.abc import Callable, Iterator, Sequence
from heapq import heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from .word_names import PATTERN, cut, split, words_of

#: Words whose ids a Python worker remembers.
REMEMBERED = 900_000
#: Bytes of the texts that are encoded together.
TOGETHER = 8 << 20
#: Bytes of new words that are encoded together; merging them needs several arrays of 8-byte numbers.
SOME_WORDS = 1 << 18
#: Ids that are decoded at a time; their bytes need several arrays of 8-byte numbers.
SOME_IDS = 1 << 18
#: Bytes up to which pieces are merged side by side.
SHORT = 256
#: Positions up to which a queue takes them one by one, which then costs less than sorting them.
FEW = 200


class RankQueue:
    """Positions by merge rank; hands out those of the lowest rank.

    Each rank has a bucket of positions.  A bitmap marks the ranks in use, and
    a second one the words of the first that are not zero, so the next rank is
    two find-first-set steps away however many ranks there are.
    """

    def __init__(self):
        self._top = 0
        self._words: dict[int, int] = {}
        self._buckets: dict[int, list[int]] = {}

    def _bucket(self, rank: int) -> list[int]:
        if rank not in self._buckets:
            self._buckets[rank] = []
            word = rank >> 8
            self._words[word] = self._words.get(word, 0) | 1 << (rank & 255)
            self._top |= 1 << word
        return self._buckets[rank]

    def push(self, rank: int, position: int) -> None:
        heappush(self._bucket(rank), position)

    def push_many(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """For a queue that is emptied by whole buckets."""
        if len(ranks) <= FEW:
            buckets = self._buckets
            for rank, position in zip(ranks.tolist(), positions.tolist()):
                (buckets.get(rank) or self._bucket(rank)).append(position)
            return
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order].tolist()
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        for rank, start, end in zip(ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(ranks)]):
            self._bucket(rank).extend(positions[start:end])

    def _next(self) -> int:
        word = (self._top & -self._top).bit_length() - 1
        bits = self._words[word]
        return word << 8 | (bits & -bits).bit_length() - 1

    def pop(self) -> tuple[int, int] | None:
        """The lowest rank and its leftmost position."""
        if not self._top:
            return None
        rank = self._next()
        bucket = self._buckets[rank]
        if len(bucket) == 1:
            return rank, self.pop_bucket()[1][0]
        return rank, heappop(bucket)

    def pop_bucket(self) -> tuple[int, list[int]] | None:
        """The lowest rank and all its positions, in any order."""
        if not self._top:
            return None
        rank = self._next()
        word = rank >> 8
        self._words[word] &= self._words[word] - 1
        if not self._words[word]:
            self._top &= self._top - 1
        return rank, self._buckets.pop(rank)


def some_texts(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Consecutive texts, about ``size`` bytes at a time; a longer text stays whole."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // size, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(texts)]):
        yield texts.slice(start, end - start)


class TextEncoder:
    """Encodes many texts at a time, every distinct word once.

    Texts are cut into words where byte-level BPE cuts too (see ``cut``); one that
    spells out an ``added`` token is a single word.  ``encode_words`` gives the ids
    of words as bytes, which are joined as they are.

    Words and their ids are remembered in Arrow arrays, which take a fraction of
    the memory of as many Python strings.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]], added: Sequence[str] = (),
                 together: int | None = None, remembered: int | None = None):
        self._encode_words, self._added = encode_words, added
        self._together, self._remembered = together or TOGETHER, remembered or REMEMBERED
        self._names, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def _remember(self, names: pa.Array, ids: pa.Array) -> None:
        short = pc.less_equal(pc.binary_length(names), 64)
        self._names = pa.concat_arrays([self._names, names.filter(short)])
        self._ids = pa.concat_arrays([self._ids, ids.filter(short)])

    def _ids_of(self, names: pa.Array) -> pa.Array:
        """The ids of distinct words."""
        ids = self._ids.take(pc.index_in(names, value_set=self._names))
        unknown = ids.is_null()
        new = names.filter(unknown)
        found = pa.array((word for some in some_texts(new, SOME_WORDS) for word in self._encode_words(words_of(some.to_pylist()))), pa.binary())
        ids = pc.replace_with_mask(ids, unknown, found)
        if len(self._names) + len(new) > self._remembered:
            # Start again from the words in use, among them the frequent ones.
            self._names, self._ids, new, found = self._names[:0], self._ids[:0], names, ids
        self._remember(new, found)
        return ids

    def encode(self, texts: pa.Array | list[str | None]) -> Iterator[bytes]:
        """The ids of each text, as ``encode_words`` gives them."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        for some in some_texts(texts, self._together):
            # Several workers share an executor, so what earlier work has freed goes back to it.
            pa.default_memory_pool().release_unused()
            names, ends, order = cut(some.cast(pa.string()).fill_null(""), self._added)
            names = names.dictionary_encode()
            _, cuts, data = self._ids_of(names.dictionary).take(names.indices).buffers()
            cuts, data = np.frombuffer(cuts, np.int32)[ends].tolist(), memoryview(data or b"")
            for at in np.argsort(order).tolist():
                yield bytes(data[cuts[at]:cuts[at + 1]])


class Vocabulary:
    """Ranks of a byte-level BPE vocabulary, read from the text of a rank file:
    a base64 token and its rank on each line."""

    def __init__(self, lines: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        tokens = dict(sorted((rank, token) for token, rank in self.ranks.items()))
        self._data = np.frombuffer(b"".join(tokens.values()), dtype=np.uint8)
        self._length = np.zeros(max(tokens) + 1, dtype=np.int64)
        self._length[list(tokens)] = list(map(len, tokens.values()))
        self._start = np.cumsum(self._length) - self._length
        self.texts = TextEncoder(self.encode_words)

    @functools.cached_property
    def _merges(self) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of tokens that makes a token, as one ascending number, and that token."""
        rank, n = self.ranks.get, len(self._length) + 1
        made = {rank(t[:i]) * n + rank(t[i:]): r for t, r in self.ranks.items() for i in range(1, len(t))
                if t[:i] in self.ranks and t[i:] in self.ranks}
        pairs = np.array([*sorted(made), np.iinfo(np.int64).max])
        return pairs, np.array([*map(made.get, pairs[:-1].tolist()), -1])

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of a run of ids, and where each id's bytes end in them."""
        length = self._length[ids]
        ends = np.cumsum(length)
        at = np.repeat(self._start[ids] - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)
        return self._data[at], ends

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as little-endian 32-bit integers."""
        # Letters after at most one space are a single piece.
        pieces = [[word] if word.removeprefix(" ").isalpha() else split(word) for word in words]
        each = list(set(chain.from_iterable(pieces)))
        ids = dict(zip(each, self.encode_pieces(each)))
        return [b"".join(map(ids.__getitem__, of)) for of in pieces]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece, as little-endian 32-bit integers."""
        data = [piece.encode() for piece in pieces]
        out = {d: np.array([self.ranks[d]], "<i4").tobytes() for d in data if d in self.ranks}
        short = [d for d in data if d not in out and len(d) <= SHORT]
        out.update(zip(short, self.merge_short(short)))
        return [out[d] if d in out else np.array(self.merge(d), "<i4").tobytes() for d in data]

    def merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of many pieces that share one queue, as little-endian 32-bit integers.

        A step merges the lowest rank of all, in each piece at its leftmost
        position, so every piece sees its own merges in order of rank.
        """
        if not pieces:
            return []
        length = np.array(list(map(len, pieces)))
        ends, n, none = np.cumsum(length), int(length.sum()), len(self._length)
        piece = np.repeat(np.arange(len(pieces)), length)
        single = np.array([self.ranks.get(bytes([b]), none) for b in range(256)])
        # Position n stands for no token.
        token = np.append(single[np.frombuffer(b"".join(pieces), np.uint8)], none)
        after, before = np.minimum(np.arange(1, n + 2), n), np.arange(-1, n)
        after[ends - 1], before[ends - length] = n, n
        due, live = np.full(n + 1, -1), np.ones(n + 1, dtype=bool)
        pairs, made = self._merges
        queue = RankQueue()

        def offer(at: np.ndarray) -> None:
            pair = token[at] * (none + 1) + token[after[at]]
            found = pairs.searchsorted(pair)
            due[at] = rank = np.where(pairs[found] == pair, made[found], -1)
            some = rank >= 0
            queue.push_many(rank[some], at[some])

        offer(np.arange(n))
        while (entry := queue.pop_bucket()) is not None:
            rank, at = entry
            at = np.array(at)
            at = at[due[at] == rank]
            if len(at) > 1:
                at.sort()
                of = piece[at]
                later = np.append(False, of[1:] == of[:-1])
                if later.any():
                    queue.push_many(np.full(later.sum(), rank), at[later])
                    at = at[~later]
            gone = after[at]
            token[at], due[gone], live[gone] = rank, -1, False
            after[at] = after[gone]
            before[after[at]] = at
            offer(np.concatenate([at, before[at]]))
        live[n] = False
        ids = token[live].astype("<i4").tobytes()
        cuts = [0, *(4 * np.cumsum(np.bincount(piece[live[:n]], minlength=len(pieces)))).tolist()]
        return [ids[a:b] for a, b in pairwise(cuts)]

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece of any length: the lowest-ranked adjacent pair merges first, the leftmost of equals."""
        ranks = self.ranks
        n = len(piece)
        end = list(range(1, n + 1))     # where the token that starts here ends
        before = list(range(-1, n - 1))  # where the token before it starts
        due = [-1] * n                  # rank of its merge with the next; else a queue entry is stale
        queue = RankQueue()

        def offer(start: int) -> None:
            stop = end[start]
            rank = ranks.get(piece[start:end[stop]]) if stop < n else None
            due[start] = -1 if rank is None else rank
            if rank is not None:
                queue.push(rank, start)

        for i in range(n - 1):
            offer(i)
        while (entry := queue.pop()) is not None:
            rank, start = entry
            if due[start] != rank:
                continue
            gone = end[start]
            end[start], due[gone] = end[gone], -1
            if end[start] < n:
                before[end[start]] = start
            offer(start)
            if start:
                offer(before[start])
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i:end[i]]])
            i = end[i]
        return out


@functools.lru_cache(maxsize=2)
def _vocabulary(lines: bytes) -> Vocabulary:
    return Vocabulary(lines)


def vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """The rank file at ``path``, a local file where the application starts, for all tasks."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def _ids(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    rows = list(vocabulary.texts.encode(texts))
    ends = np.cumsum([0, *map(len, rows)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(rows), "<i4")))


def _data(vocabulary: Vocabulary, ids: pa.ListArray, together: int | None = None) -> pa.Array:
    together = together or SOME_IDS
    rows = ids.offsets.to_numpy() - ids.offsets[0].as_py()
    flat, cuts, parts, size = ids.flatten().to_numpy(), np.zeros(len(rows), np.int32), [], 0
    for start in range(0, len(flat), together):
        part, ends = vocabulary.decode(flat[start:start + together])
        here = slice(*np.searchsorted(rows, [start, start + len(ends)], side="right"))
        cuts[here] = size + ends[rows[here] - start - 1]
        parts.append(part)
        size += len(part)
    return pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(cuts), pa.py_buffer(b"".join(parts))])


def _in_parts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The texts, some at a time, so that neither side holds the ids of a whole Arrow batch."""
    for column in columns:
        yield from some_texts(column, TOGETHER)


def encode(ranks: Broadcast, text: str):
    """A column: the token ids of the whole text as array<int>; null and empty texts have none.

    Each piece of the split pattern is encoded on its own, without special
    tokens.  Words seen before come from memory; a piece costs time in
    proportion to its length, so very long ones are no problem.
    """
    @F.arrow_udf("array<int>")
    def ids(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _in_parts(columns):
            yield _ids(_vocabulary(ranks.value), texts)

    return ids(F.col(text))


def decode(ranks: Broadcast, ids: str):
    """A column: the bytes of a column of token ids; a null list gives no bytes."""
    @F.arrow_udf("binary")
    def data(column: pa.Array) -> pa.Array:
        return _data(_vocabulary(ranks.value), pa.array(column).fill_null([]))

    return data(F.col(ids))


def round_trip(ranks: Broadcast, text: str):
    """A column: the ``ids`` of the whole text, as ``encode`` gives them, and the
    ``data`` they decode to.  ``decode`` on an encoded column that is kept as well
    would have Spark encode every text twice."""
    @F.arrow_udf("ids array<int>, data binary")
    def both(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _in_parts(columns):
            ids = _ids(_vocabulary(ranks.value), texts)
            yield pa.StructArray.from_arrays([ids, _data(_vocabulary(ranks.value), ids)], ["ids", "data"])

    return both(F.col(text))
