"""Packing tokenised documents into fixed windows by best-fit decreasing.

A document longer than a window is first cut into full windows, which need no search. The
remaining pieces are placed longest first, each into the open window with the least room that
still holds it; a segment tree over remaining capacities finds that window.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.llm import textbatch
from plinth.session import scratch_path

WINDOW = 2048
END_ID = 1
#: Pieces that are packed together. Larger groups save no measurable padding.
PIECES_PER_GROUP = 20_000
_WHITE = b" \t\n\v\f\r"
_SPACE, _STOP, _ALNUM = (np.isin(np.arange(256), np.frombuffer(chars, np.uint8)) for chars in (
    _WHITE, b".,", b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))


class _WordEncoder:
    """Token ids of texts, encoded one distinct word at a time.

    The tokenizer lower-cases, drops white space and never joins tokens across it, so a text's
    ids are those of its words in order. A last comma or full stop after a letter or digit is a
    token of its own and counts as a word here.
    """

    def __init__(self, tokenizer_path: str) -> None:
        # Tasks already use all cores; threads in each would only hold more memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._known = textbatch.WordIds(self._ids_of)

    @staticmethod
    def _starts(part: textbatch.TextSlice) -> np.ndarray:
        data = part.data
        begins = np.zeros(len(data) + 1, bool)
        begins[part.word_starts()] = True
        # A text's end counts as white space, and its first character begins no second word.
        last = np.append(_SPACE[data[1:]], True)
        last[part.offsets[1:][part.offsets[1:] > 0] - 1] = True
        marks = np.flatnonzero(_STOP[data] & last)
        marks = marks[_ALNUM[data[marks - 1]] & ~begins[marks]]
        begins[marks] = True
        return np.flatnonzero(begins[:-1])

    def _ids_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of new words, one after another, and how many each has."""
        ids, counts = [], np.zeros(len(words), np.int64)
        plain = np.array([w.isalpha() for w in words], bool)
        groups = [g for g in np.array_split(np.flatnonzero(plain), max(1, plain.sum() // 500)) if len(g)]
        joined = self._tokenizer.encode_batch_fast([" ".join([words[i] for i in g]) for g in groups],
                                                   add_special_tokens=False)
        single, at = list(np.flatnonzero(~plain)), []
        for group, encoded in zip(groups, joined):
            # Words of letters only each end with the only word-ending token they have.
            own = np.array(encoded.ids, np.uint32)
            ends = np.flatnonzero(self._ends_word[own]) + 1
            if len(ends) == len(group) and ends[-1] == len(own):
                ids.append(own)
                counts[group] = np.diff(ends, prepend=0)
                at.append(group)
            else:
                single += list(group)
        encoded = self._tokenizer.encode_batch_fast([words[i] for i in single], add_special_tokens=False)
        ids += [np.array(e.ids, np.uint32) for e in encoded]
        counts[single] = [len(e.ids) for e in encoded]
        order = np.concatenate([*at, np.array(single, np.int64)])
        begin = np.zeros(len(words), np.int64)
        begin[order] = np.cumsum(counts[order]) - counts[order]
        return np.concatenate(ids) if ids else np.zeros(0, np.uint32), begin, counts

    def encode(self, part: textbatch.TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a slice, and where each text's ids begin and end."""
        starts = self._starts(part)
        data = part.data.tobytes()

        def words(some: np.ndarray) -> tuple[list[str]]:
            ends = np.append(starts, len(data))[some + 1]
            return ([data[a:b].strip(_WHITE).decode("utf-8") for a, b in zip(starts[some].tolist(), ends.tolist())],)

        ids, counts = self._known.find(part.hashes(starts), words)
        return ids, np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, part.offsets)]


_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Cut every document's token ids, with ``end_id`` last, into pieces of at most ``window``.

    Returns each piece's place in its document and the CRC-32 of its ids as little-endian
    32-bit integers. A null text counts as empty and gives a piece of ``end_id`` alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    @textbatch.returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Of the task alone, so that idle Python workers hold no known words.
        encoder = _WordEncoder(tokenizer_path)
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for part in textbatch.slices(batch.column("text")):
                rows = []
                all_ids, bounds = encoder.encode(part)
                all_ids, bounds = all_ids.astype("<u4").tobytes(), (4 * bounds).tolist()
                for row in range(part.rows):
                    ids = all_ids[bounds[row]:bounds[row + 1]] + end
                    total = len(ids) // 4
                    for start in range(0, total, window):
                        piece = ids[4 * start:4 * (start + window)]
                        rows.append((doc_ids[part.first + row], start, len(piece) // 4, zlib.crc32(piece), total))
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, _PIECES)


class CapacityTree:
    """Open windows by remaining capacity, with a segment tree to find the tightest fit."""

    def __init__(self, window: int) -> None:
        self._leaves = 1 << window.bit_length()
        self._open = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, capacity: int, window: int) -> None:
        self._windows[capacity].append(window)
        self._change(capacity, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return the window with the least capacity of at least ``needed``."""
        node = needed + self._leaves
        if not self._open[node]:
            while node > 1 and (node & 1 or not self._open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node + (not self._open[2 * node])
        capacity = node - self._leaves
        self._change(capacity, -1)
        return capacity, self._windows[capacity].pop()

    def _change(self, capacity: int, by: int) -> None:
        node = capacity + self._leaves
        while node:
            self._open[node] += by
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The window and the offset in it of every length; all lengths are at most ``window``."""
    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, windows = CapacityTree(window), 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        found = tree.take(length) if length < window else None
        if found is None:
            found, windows = (window, windows), windows + 1
        capacity, where[i] = found
        offset[i] = window - capacity
        if capacity > length:
            tree.add(capacity - length, int(where[i]))
    return where, offset


def pack(pieces: DataFrame, window: int = WINDOW, pieces_per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``doc_id``, ``start``, ``length``, ...).

    Pieces are dealt at random, but always alike, into groups of about ``pieces_per_group`` that
    are packed independently, so no task sees more than one group. ``pieces`` is read twice.
    """
    groups = max(1, math.ceil(pieces.count() / pieces_per_group))
    schema = pieces.withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long")).schema

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
        where, offset = best_fit_decreasing(group["length"].to_numpy(), window)
        return group.drop(columns="group").assign(sequence_id=where * groups + key[0], offset=offset)

    return (pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
            .groupBy("group").applyInPandas(run, schema))


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Tokenise all ``docs`` once and pack every token into windows."""
    path = scratch_path(docs.sparkSession, "token-pieces")
    token_pieces(docs, tokenizer_path, window, end_id).write.parquet(path)
    return pack(docs.sparkSession.read.parquet(path), window)
