"""Text quality without labels: overlapping heuristics, reconciled and distilled into a scorer.

Several rough labellers look at a text's layout; each calls it junk, clean or abstains.
Expectation-maximisation over the counts of their vote patterns estimates how often each labeller is
right, which gives every pattern a probability of junk. These soft labels train a logistic scorer
over hashed features, pairs of neighbouring bytes and the votes themselves, which then judges every
text, also where labellers disagree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.llm import textbatch

#: Texts, chosen by a hash of their words, that the scorer learns from; all texts are counted.
SAMPLE = 3000
FEATURES = 2048
ABSTAIN, CLEAN, JUNK = 0, 1, 2
_UPPER, _LETTER, _SYMBOL, _BAR, _BANG, _END, _PROSE = (np.isin(np.arange(256), list(chars)) for chars in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", [*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)],
    b"#$%&*@^~<>{}[]\\_=+", b"|", b"!", b".!?",
    [*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 \t\n\r.,;:?'\"()-", *range(128, 256)]))
#: Of each labeller: what it counts, per what, and the shares up to which a text is clean and from which it is junk.
_LABELLERS = [(_UPPER, _LETTER, 0.12, 0.4), (_SYMBOL, None, 0.05, 0.3), (_BANG, None, 0.05, 0.3), (_BAR, None, 0.02, 0.2),
              (~_PROSE, None, 0.1, 0.4)]
#: How often labellers abstain from clean texts, and call them clean and junk, before any is seen.
_CLEAN_PRIOR = np.array([0.05, 0.949, 0.001])
LABELLERS = len(_LABELLERS) + 3


def _per_text(values: np.ndarray, part: textbatch.TextSlice) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(total[part.offsets])


def votes(part: textbatch.TextSlice) -> np.ndarray:
    """One row for each text with the vote of every labeller; texts without words get no votes."""
    hashes, bounds = part.words()
    words = np.diff(bounds)
    out = np.zeros((part.rows, LABELLERS), np.int8)

    def vote(column: int, share: np.ndarray, clean: float, junk: float) -> None:
        out[:, column] = np.where(share <= clean, CLEAN, np.where(share >= junk, JUNK, ABSTAIN))

    for column, (counted, base, clean, junk) in enumerate(_LABELLERS):
        per = words if base is None else _per_text(base[part.data], part)
        vote(column, _per_text(counted[part.data], part) / (per + 4), clean, junk)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    vote(-3, np.diff(np.concatenate([[0], np.cumsum(again)])[bounds]) / (words + 4), 0.1, 0.4)
    # Words without a sentence end: long runs are lists, very short ones fragments.
    vote(-2, np.abs(np.log2((words + 1) / (_per_text(_END[part.data], part) + 1) / 12)), 1.5, 3)
    text = np.repeat(np.arange(part.rows, dtype=np.uint64), words)
    both = np.sort((text << np.uint64(48)) | (hashes >> np.uint64(16)))
    new = np.ones(len(both), bool)
    new[1:] = both[1:] != both[:-1]
    distinct = np.bincount((both[new] >> np.uint64(48)).astype(np.int64), minlength=part.rows)
    # Far fewer distinct words than a text of its length has.
    vote(-1, np.log2(np.maximum(words, 1) / np.maximum(distinct, 1)) / np.log2(words + 2), 0.25, 0.6)
    out[words == 0] = ABSTAIN
    return out


def reconcile(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability of junk of each vote pattern, by expectation-maximisation.

    Labellers vote independently given the class. At first, a text that any of them calls junk is.
    The prior, which weighs a tenth of all texts, has labellers seldom call clean texts junk; kinds
    of junk that only one labeller knows would otherwise pass for its errors.
    """
    junk = np.where((patterns == JUNK).any(axis=1), 0.99, 0.01)
    one_hot = np.stack([patterns == v for v in (ABSTAIN, CLEAN, JUNK)], 2).astype(float)
    for _ in range(rounds):
        logs = []
        for weight, prior in ((counts * junk, 0.1), (counts * (1 - junk), counts.sum() / 10 * _CLEAN_PRIOR)):
            seen = np.einsum("p,plv->lv", weight, one_hot) + prior
            chance = np.log(seen / seen.sum(1, keepdims=True))
            logs.append(np.log(weight.sum() + 1) + np.einsum("plv,lv->p", one_hot, chance))
        junk = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return junk


def _features(part: textbatch.TextSlice, found: np.ndarray) -> np.ndarray:
    """Hashed features of each text: the square root of each byte pair's share, and 1 for each vote."""
    out = np.zeros((part.rows, FEATURES), np.float32)
    pairs = part.data[:-1].astype(np.uint32) * np.uint32(256) + part.data[1:]
    slot = _SLOTS[pairs]
    for i, (a, b) in enumerate(zip(part.offsets[:-1], part.offsets[1:] - 1)):
        if b > a:
            out[i] = np.bincount(slot[a:b], minlength=FEATURES)
            out[i] = np.sqrt(out[i] / (b - a))
    for labeller, column in enumerate(found.T):
        np.add.at(out, (np.arange(part.rows), _SLOTS[3 * labeller + column]), 1)
    return out


_SLOTS = (textbatch.mix(np.arange(2**16, dtype=np.uint64)) % np.uint64(FEATURES)).astype(np.int16)


def _fit(x: np.ndarray, junk: np.ndarray, steps: int = 300) -> np.ndarray:
    """Logistic regression on soft labels by gradient descent with momentum; the bias comes last."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    w, speed = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        speed = 0.9 * speed - 0.3 * (x.T @ (p - junk) / len(x) + 1e-5 * w)
        w += speed
    return w


def train_scorer(docs: DataFrame) -> np.ndarray:
    """Learn the weights of the scorer from ``text`` of ``docs``; without texts they are zeros.

    The votes on all texts are counted. Only the counts of patterns, at most 3 to the power of
    ``LABELLERS``, and the features of ``SAMPLE`` texts reach the driver.
    """
    @textbatch.returns_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(3**LABELLERS, np.int64)
        for batch in batches:
            for part in textbatch.slices(batch.column("text")):
                found = votes(part)
                found = found[found.any(axis=1)]
                total += np.bincount(found @ 3**np.arange(LABELLERS), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pattern", "n"])

    @textbatch.returns_memory
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbatch.slices(batch.column("text")):
                found = votes(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found @ 3**np.arange(LABELLERS)),
                     pa.array([row.tobytes() for row in _features(part, found)], pa.binary())], ["pattern", "features"])

    rows = (docs.select("text").mapInArrow(count, "pattern long, n long")
            .groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").collect())
    if not rows:
        return np.zeros(FEATURES + 1, np.float32)
    codes = np.array([r.pattern for r in rows])
    junk = reconcile(codes[:, None] // 3**np.arange(LABELLERS) % 3, np.array([r.n for r in rows]))
    texts = docs.select("text", F.xxhash64("text").alias("hash")).where(F.length(F.trim("text")) > 0)
    least = texts.select("hash").distinct().orderBy("hash").limit(SAMPLE).agg(F.max("hash").alias("hash")).first().hash
    sample = (texts.where(F.col("hash") <= least).groupBy("hash").agg(F.first("text").alias("text")).select("text")
              .mapInArrow(features, "pattern long, features binary").collect()) if least is not None else []
    known = dict(zip(codes.tolist(), junk))
    sample = sorted((r for r in sample if r.pattern in known), key=lambda r: r.features)
    if not sample:
        return np.zeros(FEATURES + 1, np.float32)
    return _fit(np.stack([np.frombuffer(r.features, np.float32) for r in sample]),
                np.array([known[r.pattern] for r in sample], np.float32))


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``quality`` (0 to 1) and ``accepted`` (quality of at least 0.5) to ``docs``.

    A text that is null or has no words has quality 0.
    """
    @textbatch.returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0)]
            for part in textbatch.slices(batch.column("text")):
                value = _features(part, votes(part)) @ weights[:-1] + weights[-1]
                quality = 1 / (1 + np.exp(np.clip(value.astype(float), -30, 30)))
                found.append(np.where(np.diff(np.searchsorted(part.word_starts(), part.offsets)) > 0, quality, 0.0))
            quality = np.concatenate(found)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(quality), pa.array(quality >= 0.5)],
                                             [*batch.schema.names, "quality", "accepted"])

    kept = docs.select([c for c in docs.columns if c not in ("quality", "accepted")])
    schema = T.StructType([*kept.schema, T.StructField("quality", T.DoubleType()), T.StructField("accepted", T.BooleanType())])
    return kept.mapInArrow(run, schema)
