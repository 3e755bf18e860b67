"""Vectorised word hashing over whole Arrow batches of texts.

Words are maximal runs of bytes other than the ASCII white space 0x20 and 0x09-0x0D, with A-Z
lower-cased. Because every separator is one ASCII byte, all of this works on UTF-8 bytes
without decoding. One NumPy pass hashes every word of a slice of documents; slices are cut by
size, so memory stays bounded however many rows a batch holds.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000
SLICE_ROWS = 2**16

_BASE = 0x9E3779B97F4A7C15 | 1
_SEPARATORS = [0x20, *range(0x09, 0x0E)]


def _byte_table() -> np.ndarray:
    """A fixed random 64-bit value per byte; separators count as nothing, A-Z as a-z."""
    table = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
    table[_SEPARATORS] = 0
    table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    return table


_TABLE = _byte_table()
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[_SEPARATORS] = False
_powers: dict[str, np.ndarray] = {}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for at least ``n`` positions."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES)
        inverse = pow(_BASE, -1, 2**64)
        for name, base in (("up", _BASE), ("down", inverse)):
            values = np.full(size, base, dtype=np.uint64)
            values[0] = 1
            _powers[name] = np.cumprod(values, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finaliser), so that every output bit is usable."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class TextSlice:
    """Some consecutive texts of a batch: ``data[offsets[i]:offsets[i+1]]`` is text ``i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """64-bit hashes of all words in order, and where each text's words begin and end."""
        if not len(self.data):
            return np.zeros(0, np.uint64), np.zeros(self.rows + 1, np.int64)
        starts = self.word_starts()
        return self.hashes(starts), np.searchsorted(starts, self.offsets)

    def hashes(self, starts: np.ndarray, table: np.ndarray = _TABLE) -> np.ndarray:
        """64-bit hashes of the words that begin at ``starts``, each up to the next start.

        ``table`` has a value for each byte; those of value 0 don't count.
        """
        if not len(starts):
            return np.zeros(0, np.uint64)
        up, down = _power(len(self.data))
        sums = np.add.reduceat(table[self.data] * up[:len(self.data)], starts)
        return mix(sums * down[starts])

    def word_starts(self) -> np.ndarray:
        inside = _IS_WORD[self.data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        first = self.offsets[:-1][self.offsets[:-1] < self.offsets[1:]]
        begins[first] = inside[first]
        return np.flatnonzero(begins)


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a column of texts (null counts as empty) into slices of about ``slice_bytes``.

    No slice has more than ``SLICE_ROWS`` texts.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + SLICE_ROWS, len(texts))
        yield TextSlice(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words of each text, and where each text's runs begin.

    A text with fewer words gives its whole word sequence as one run; a text without words none.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(bounds[:-1] - out[:-1], runs) + np.arange(out[-1])
    length = np.repeat(np.minimum(counts, size), runs)
    total = np.zeros(out[-1], np.uint64)
    for k in range(size):
        used = np.flatnonzero(length > k) if (length <= k).any() else slice(None)
        total[used] = mix(total[used] * np.uint64(_BASE) + words[first[used] + k])
    return total, out


def returns_memory(run: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Let a generator over a task's batches give freed memory back to the system when it ends.

    Python workers stay for later tasks and would keep it from the executor meanwhile.
    """
    @functools.wraps(run)
    def wrapped(batches: Iterator) -> Iterator:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
            if trim:
                trim(0)
    return wrapped


def spans(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All positions of the spans that begin at ``begin`` and hold ``count`` places."""
    before = np.cumsum(count) - count
    return np.repeat(begin - before, count) + np.arange(count.sum())


class WordIds:
    """Remembers the token ids of words by 64-bit keys, the most used ones when it is full.

    ``learn`` gives the ids of new words, one after another, and where each word's begin and how
    many it has.
    """

    def __init__(self, learn: Callable[..., tuple[np.ndarray, np.ndarray, np.ndarray]], most: int = 400_000) -> None:
        self._learn, self._most = learn, most
        self._keys = np.zeros(0, np.uint64)
        self._begin, self._count, self._used = (np.zeros(0, np.int64) for _ in range(3))
        self._ids = np.zeros(0, np.uint32)

    def _forget(self) -> None:
        keep = np.sort(np.argsort(-self._used, kind="stable")[:self._most // 2])
        self._ids = self._ids[spans(self._begin[keep], self._count[keep])]
        self._keys, self._count, self._used = self._keys[keep], self._count[keep], self._used[keep] // 2
        self._begin = np.cumsum(self._count) - self._count

    def find(self, keys: np.ndarray, words: Callable[[np.ndarray], tuple]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words and how many each has; ``words`` gives what to learn some of them from."""
        distinct, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        if len(self._keys) > self._most:
            self._forget()
        at = np.searchsorted(self._keys, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self._keys)
        new[inside] = self._keys[at[inside]] != distinct[inside]
        if new.any():
            ids, begin, count = self._learn(*words(first[new]))
            where = at[new]
            self._keys = np.insert(self._keys, where, distinct[new])
            self._begin = np.insert(self._begin, where, begin + len(self._ids))
            self._count = np.insert(self._count, where, count)
            self._used = np.insert(self._used, where, 0)
            self._ids = np.concatenate([self._ids, ids])
            at = np.searchsorted(self._keys, distinct)
        self._used[at] += 1
        at = at[inverse]
        return self._ids[spans(self._begin[at], self._count[at])], self._count[at]
