"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams (one to three letters, with
word borders), counted over every training text. A document's own most frequent n-grams are
compared with each profile by the out-of-place distance: the sum over its n-grams of how far
the n-gram's rank is from its rank in the profile, or the profile's length where it is missing.
The nearest profile wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plinth.llm import textbatch

UNDETERMINED = "und"
#: N-grams of a language profile and of a document that are compared.
PROFILE_SIZE = 300
#: Labelled texts that the usual likeness of a text length is taken from at least, if there are as many.
_ENOUGH = 200
_BORDER = 0
_ABSENT = 1023
_LENGTH_CLASSES = 32
_letters: list[np.ndarray] = []


def _letter_codes() -> np.ndarray:
    """A ten-bit code per code point: 0 if it is no letter, else one of its lower-case form.

    Latin letters have codes of their own; letters of other scripts share the upper codes.
    """
    if not _letters:
        table = np.zeros(0x110000, np.uint16)
        for point in range(0x30000):
            char = chr(point)
            if char.isalpha():
                low = ord(char.lower()[0])
                table[point] = low if low < 0x250 else 0x250 + low % (_ABSENT - 0x250)
        _letters.append(table)
    return _letters[0]


def ngram_keys(part: textbatch.TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of a slice as ``text index << 30 | n-gram``, and the letters per text."""
    lead = (part.data & 0xC0) != 0x80
    points = np.frombuffer(part.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    where = np.concatenate([[0], np.cumsum(lead)])[part.offsets]
    codes = _letter_codes()[points]
    text = np.repeat(np.arange(part.rows, dtype=np.uint64), np.diff(where))
    letters = np.bincount(text[codes > 0].astype(np.int64), minlength=part.rows)
    # One border before each text, and one for every run of other characters.
    codes = np.insert(codes, where[:-1], _BORDER)
    text = np.insert(text, where[:-1], np.arange(part.rows, dtype=np.uint64))
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] > 0) | (codes[:-1] > 0) | (text[1:] != text[:-1])
    codes, text = codes[keep].astype(np.uint64), text[keep] << np.uint64(30)
    ten, absent = np.uint64(10), np.uint64(_ABSENT)
    real = codes > 0
    one = (text | (absent << np.uint64(20)) | (absent << ten) | codes)[real]
    same = text[1:] == text[:-1]
    two = (text[1:] | (absent << np.uint64(20)) | (codes[:-1] << ten) | codes[1:])[same]
    same = text[2:] == text[:-2]
    three = (text[2:] | (codes[:-2] << np.uint64(20)) | (codes[1:-1] << ten) | codes[2:])[same]
    return np.concatenate([one, two, three]), letters


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of ``keys`` and how often each occurs."""
    keys = np.sort(keys)
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.diff(np.append(starts, len(keys)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts per language of one task's texts."""
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        langs = batch.column("lang").to_numpy(zero_copy_only=False)
        for part in textbatch.slices(batch.column("text")):
            keys, _ = ngram_keys(part)
            own = langs[part.first:part.first + part.rows]
            names, index = np.unique(own.astype(str), return_inverse=True)
            text = (keys >> np.uint64(30)).astype(np.int64)
            grams, counts = _runs((index.astype(np.uint64)[text] << np.uint64(30)) | (keys & np.uint64(2**30 - 1)))
            for i, name in enumerate(names):
                mine = (grams >> np.uint64(30)) == i
                new = grams[mine] & np.uint64(2**30 - 1), counts[mine]
                old = totals.get(name)
                if old is not None:
                    both, at = np.unique(np.concatenate([old[0], new[0]]), return_inverse=True)
                    new = both, np.bincount(at, np.concatenate([old[1], new[1]])).astype(np.int64)
                totals[name] = new
    for name, (grams, counts) in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(counts.astype(np.int64))],
            ["lang", "gram", "n"])


def train_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each language in ``docs`` (text, lang), best first.

    Every text is counted; only the profiles, one short list per language, reach the driver.
    Rows without a language or text teach nothing. Equal counts are ordered by n-gram.
    """
    counts = (docs.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
              .mapInArrow(_count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    best = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in sorted(best.select("lang", "gram", "rank").collect(), key=lambda r: (r.lang, r.rank)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


class _Matcher:
    """Out-of-place distances of many texts to all profiles at once."""

    def __init__(self, profiles: dict[str, list[int]], size: int) -> None:
        self.langs = sorted(profiles)
        self.size = size
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.uint64))
        self.ranks = np.full((len(self.grams) + 1, len(self.langs)), -1, np.int32)
        for column, lang in enumerate(self.langs):
            self.ranks[np.searchsorted(self.grams, np.array(profiles[lang], np.uint64)), column] = \
                np.arange(len(profiles[lang]))

    def match(self, part: textbatch.TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest profile, likeness (0 to 1) and number of letters of each text."""
        keys, letters = ngram_keys(part)
        grams, counts = _runs(keys)
        text = grams >> np.uint64(30)
        # Most frequent first within each text, equal counts by n-gram.
        rare = np.uint64(2**18) - np.minimum(counts, 2**18 - 1).astype(np.uint64)
        order = np.sort((text << np.uint64(48)) | (rare << np.uint64(30)) | (grams & np.uint64(2**30 - 1)))
        text = (order >> np.uint64(48)).astype(np.int64)
        begin = np.searchsorted(text, np.arange(part.rows))
        rank = np.arange(len(order)) - begin[text]
        top = rank < self.size
        text, rank, grams = text[top], rank[top], order[top] & np.uint64(2**30 - 1)
        at = np.searchsorted(self.grams, grams)
        at[at == len(self.grams)] = 0
        at = np.where(self.grams[at] == grams, at, len(self.grams))
        known = self.ranks[at]
        far = np.where(known < 0, self.size, np.abs(known - rank[:, None]))
        total = np.stack([np.bincount(text, far[:, i], part.rows) for i in range(len(self.langs))], axis=1)
        worst = np.bincount(text, minlength=part.rows) * self.size
        best = total.argmin(axis=1)
        likeness = 1 - total[np.arange(part.rows), best] / np.maximum(worst, 1)
        return best, np.clip(likeness, 0, 1), letters


def identify(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE,
             keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to the columns ``keep`` (default ``doc_id``) of ``docs``.

    A null text or one without letters is ``und`` with score 0, as is every text when there are
    no profiles. Kept columns of these two names are replaced. The score is 1 for a text whose n-grams rank exactly as in the profile and 0
    for one that shares none of them. Equally near languages resolve to the first by name.
    """
    keep = [c for c in keep or ["doc_id"] if c not in ("lang_pred", "lang_score")]
    text = next(name for name in (f"text {i}" for i in range(len(keep) + 1)) if name not in keep)

    @textbatch.returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _Matcher(profiles, size) if profiles else None
        for batch in batches:
            names, scores = [], []
            for part in textbatch.slices(batch.column(text), textbatch.SLICE_BYTES // 2):
                if matcher is None:
                    names += [UNDETERMINED] * part.rows
                    scores.append(np.zeros(part.rows))
                    continue
                best, likeness, letters = matcher.match(part)
                names += [matcher.langs[b] if n else UNDETERMINED for b, n in zip(best, letters)]
                scores.append(np.where(letters > 0, likeness, 0.0))
            score = np.concatenate(scores) if scores else np.zeros(0)
            columns = [batch.column(c) for c in keep]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(names, pa.string()), pa.array(score, pa.float64())],
                                             [*keep, "lang_pred", "lang_score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return (docs.select(*keep, F.col("text").alias(text))
            .mapInArrow(run, f"{fields}, lang_pred string, lang_score double"))


def length_class(text: Column) -> Column:
    """The class of a text's length, from 0; each holds texts of up to twice the length of the one before."""
    return F.floor(F.log2(F.coalesce(F.length(text), F.lit(0)) + 1)).cast("int")


def usual_likeness(labelled: DataFrame) -> list[float]:
    """The median ``lang_score`` of identified texts by ``length_class``, to two decimals.

    ``labelled`` has the columns ``length_class`` and ``lang_score``. Classes with few texts also
    count those of the classes around them. Only counts by class and score reach the driver.
    """
    counts = np.zeros((_LENGTH_CLASSES, 101), np.int64)
    for row in labelled.groupBy("length_class", F.round(F.col("lang_score") * 100).cast("int").alias("score")).count().collect():
        counts[row.length_class, row.score] = row["count"]
    usual = []
    for at in range(_LENGTH_CLASSES):
        around = next((n for n in range(_LENGTH_CLASSES) if counts[max(at - n, 0):at + n + 1].sum() >= _ENOUGH), _LENGTH_CLASSES)
        below = np.cumsum(counts[max(at - around, 0):at + around + 1].sum(axis=0))
        usual.append(float(np.searchsorted(below, below[-1] / 2)) / 100)
    return usual
