"""SentencePiece byte-pair encoding with seeded merge-dropout, and decoding.

Each word starts as single characters. An agenda holds the merges of neighbours that the vocabulary
has, best score first, and equal ones from left to right. Each neighbours' merge has one turn, at which
it is skipped if a hash of the key, the text, the word's place in it and the number of the turn falls under
the dropout rate. So every occurrence of a word is cut on its own, equal texts are cut alike under the same
key, and every segmentation decodes to the text itself. Characters without a piece become bytes.

All words of a slice of texts have their turns at once, as the rows of a table. Only very long words have an
agenda each, kept in a heap.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.llm import textbatch

#: Widths of the tables of words, in characters; longer words are cut one by one.
WIDTHS = [*range(2, 17), 24, 32, 48, 64]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_NONE = 2**31 - 1
_TABLE = np.random.default_rng(31).integers(1, 2**63, 256, dtype=np.uint64)


class Segmenter:
    """Pieces of a SentencePiece BPE model, and the ids of texts under a key and dropout rate.

    A character without a piece has its code point after the ids of all pieces, until it becomes bytes.
    """

    def __init__(self, model_path: str, key: int, dropout: float) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        self._size = model.vocab_size()
        self._bytes, self.raw, pieces = np.zeros(256, np.int32), [], {}
        for i in range(self._size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self._bytes[int(piece[3:5], 16)] = i
                self.raw.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.raw.append(b"")
            else:
                pieces[piece.replace("▁", " ")] = i
                self.raw.append(piece.replace("▁", " ").encode())
        self._character = np.arange(self._size, self._size + 0x110000, dtype=np.int32)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self._character[ord(piece)] = i
        scores = {i: -model.get_score(i) for i in pieces.values()}
        ranks = {score: rank for rank, score in enumerate(sorted(set(scores.values())))}
        merges = []
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                left, right = (int(self._character[ord(x)]) if len(x) == 1 else pieces.get(x, -1) for x in (piece[:cut], piece[cut:]))
                if left >= 0 and right >= 0:
                    merges.append((left << 32 | right, ranks[scores[i]], i))
        pairs, rank, merged = (np.array(column, np.int64) for column in zip(*sorted(merges)))
        self._pairs, self._rank, self._merged = np.append(pairs, 2**62), np.append(rank, _NONE).astype(np.int32), np.append(merged, 0).astype(np.int32)
        self._seed = textbatch.mix(np.array([key % 2**64], np.uint64))
        self._least = np.uint64(int(dropout * 2**32))
        self._length = np.array([len(r) for r in self.raw])
        self._begin = np.cumsum(self._length) - self._length
        self._text = np.frombuffer(b"".join(self.raw), np.uint8)

    def _merges(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each two neighbours' merge, the best first and none last, and the piece it makes."""
        pair = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self._pairs, pair)
        return np.where(self._pairs[at] == pair, self._rank[at], _NONE), self._merged[at]

    def _skips(self, keys: np.ndarray, turn: int) -> np.ndarray:
        """Whether the occurrences with these keys skip the merge whose turn it is."""
        return textbatch.mix(keys + np.array([turn], np.uint64) * _STEP) >> np.uint64(32) < self._least

    def _cut(self, ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Merge the characters of words, one a row that ends with -1, until no merge is left."""
        out, row, turn = ids.copy(), np.arange(len(ids)), 0
        columns = np.arange(ids.shape[1])
        rank, merged = self._merges(ids[:, :-1], ids[:, 1:])
        while True:
            at = rank.argmin(axis=1)
            left = rank[np.arange(len(row)), at] < _NONE
            out[row[~left]] = ids[~left]
            row, ids, keys, rank, merged, at = row[left], ids[left], keys[left], rank[left], merged[left], at[left]
            if not len(row):
                return out
            turn += 1
            each = np.arange(len(row))
            rank[each, at] = _NONE
            each = each[~self._skips(keys, turn)]
            at = at[each]
            # What follows a merged pair moves up one place.
            source = np.minimum(columns + (columns > at[:, None]), len(columns) - 1)
            moved = np.take_along_axis(ids[each], source, axis=1)
            moved[:, -1] = -1
            moved[np.arange(len(each)), at] = merged[each, at]
            ids[each] = moved
            for table, empty in ((rank, _NONE), (merged, 0)):
                table[each, :-1] = np.take_along_axis(table[each], source[:, :-2], axis=1)
                table[each, -1] = empty
            for first in (at - 1, at):
                some = (first >= 0) & (first < len(columns) - 1)
                i, j = each[some], first[some]
                rank[i, j], merged[i, j] = self._merges(ids[i, j], ids[i, j + 1])

    def _cut_long(self, ids: np.ndarray, key: np.uint64) -> np.ndarray:
        """Merge the characters of one word."""
        rank, merged = (m.tolist() for m in self._merges(ids[:-1], ids[1:]))
        ids = ids.tolist()
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        agenda = [(r, i) for i, r in enumerate(rank) if r < _NONE]
        heapq.heapify(agenda)
        turn = 0
        while agenda:
            r, i = heapq.heappop(agenda)
            if rank[i] != r:
                continue
            turn += 1
            rank[i] = _NONE
            if self._skips(np.array([key]), turn)[0]:
                continue
            j = after[i]
            ids[i], ids[j], rank[j:j + 1] = merged[i], -1, [_NONE]
            k = after[i] = after[j]
            if k >= 0:
                before[k] = i
            for first, second in ((before[i], i), (i, k)):
                if first >= 0 and second >= 0:
                    found, piece = self._merges(np.array(ids[first]), np.array(ids[second]))
                    rank[first], merged[first] = int(found), int(piece)
                    if found < _NONE:
                        heapq.heappush(agenda, (rank[first], first))
        return np.array([i for i in ids if i >= 0], np.int32)

    def encode(self, part: textbatch.TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that begin with a space, and where each text's begin and end."""
        points = np.frombuffer(part.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        offsets = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])[part.offsets]
        # Pieces hold a space at their start only and no line break, so words end before either.
        starts = np.flatnonzero((points == 32) | (points == 10))
        bounds, length = np.searchsorted(starts, offsets), np.diff(np.append(starts, len(points)))
        place = textbatch.spans(np.zeros(part.rows, np.int64), np.diff(bounds)).astype(np.uint64)
        texts = textbatch.mix(part.hashes(part.offsets[:-1], _TABLE) ^ self._seed)
        keys = textbatch.mix(np.repeat(texts, np.diff(bounds)) + place * _STEP)
        ids, count = self._character[points], np.minimum(length, 1)
        for least, width in zip([1, *WIDTHS], WIDTHS):
            some = np.flatnonzero((length > least) & (length <= width))
            for at in range(0, len(some), 2**14):
                rows = some[at:at + 2**14]
                columns = starts[rows, None] + np.arange(width)
                inside = np.arange(width) < length[rows, None]
                cut = self._cut(np.where(inside, ids[np.minimum(columns, len(ids) - 1)], -1), keys[rows])
                count[rows] = (cut >= 0).sum(axis=1)
                ids[columns[cut >= 0]] = cut[cut >= 0]
        for i in np.flatnonzero(length > WIDTHS[-1]):
            cut = self._cut_long(ids[starts[i]:starts[i] + length[i]], keys[i])
            count[i] = len(cut)
            ids[starts[i]:starts[i] + len(cut)] = cut
        ids = ids[textbatch.spans(starts, count)]
        bounds = np.concatenate([[0], np.cumsum(count)])[bounds]
        # Characters without a piece become bytes.
        alone = ids >= self._size
        point = ids[alone] - self._size
        size = np.ones(len(ids), np.int64)
        size[alone] += (point > 0x7F).astype(np.int64) + (point > 0x7FF) + (point > 0xFFFF)
        ids = np.repeat(ids, size)
        ids[np.repeat(alone, size)] = self._bytes[np.frombuffer(point.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)]
        return ids, np.concatenate([[0], np.cumsum(size)])[bounds]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ids stand for, with the space before the first word."""
        return self._text[textbatch.spans(self._begin[ids], self._length[ids])]


_segmenters: dict[tuple, Segmenter] = {}


def encode(docs: DataFrame, model_path: str, key: int = 0, dropout: float = 0.1) -> DataFrame:
    """Replace ``text`` of ``docs`` by ``ids``, and by ``restored``: whether they decode to the text.

    What is skipped follows from the key and the text's content, so equal texts are cut alike. A null text counts as
    empty, which has the one id of the space before a text.
    """
    kept = [f for f in docs.schema if f.name not in ("text", "ids", "restored")]
    names = [*(f.name for f in kept), "ids", "restored"]

    @textbatch.returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = (model_path, key, dropout)
        if name not in _segmenters:
            _segmenters[name] = Segmenter(*name)
        segmenter = _segmenters[name]
        for batch in batches:
            for part in textbatch.slices(batch.column("text")):
                ids, bounds = segmenter.encode(part)
                back = segmenter.decode(ids)
                after = np.concatenate([[0], np.cumsum(segmenter._length[ids])])[bounds]
                same = np.diff(after) == np.diff(part.offsets)
                if same.all():
                    wrong = np.concatenate([[0], np.cumsum(back != part.data)])
                    same = np.diff(wrong[part.offsets]) == 0
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(f.name).slice(part.first, part.rows) for f in kept),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32))), pa.array(same)], names)

    schema = T.StructType([*kept, T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("restored", T.BooleanType())])
    spaced = F.concat(F.lit(" "), F.coalesce("text", F.lit(""))).alias("text")
    return docs.select(*(f"`{f.name}`" for f in kept), spaced).mapInArrow(run, schema)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Replace ``ids`` of ``encoded`` by the ``text`` they stand for; null ids give a null text."""
    kept = [f for f in encoded.schema if f.name not in ("text", "ids")]

    @textbatch.returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw = Segmenter(model_path, 0, 0).raw
        for batch in batches:
            texts = [None if ids is None else b"".join([raw[i] for i in ids])[1:].decode("utf-8", "replace")
                     for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(texts, pa.string())],
                                             [*(f.name for f in kept), "text"])

    return encoded.select(*(f"`{f.name}`" for f in kept), "ids").mapInArrow(run, T.StructType([*kept, T.StructField("text", T.StringType())]))
