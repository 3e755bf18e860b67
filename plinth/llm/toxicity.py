"""Toxic texts, found by a small convolutional network over hashed words.

Every word is a row of a hashed embedding table. Filters of several widths slide over the words,
each keeps its largest value, and a logistic layer weighs these. The table starts with how much more
often toxic than clean texts hold a word, counted over all labelled texts. These are dealt into shares;
a task trains the network on each in NumPy, from the same start, and the weights' means are the result.
The score is shifted for each language, which is told by common words of the text itself, so that 0.5
is the best threshold in every one.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.llm import textbatch
from plinth.llm.components import likely_in
from plinth.session import scratch_path

#: Labelled texts that one task learns from, about, and blocks in which the tasks' weights are averaged.
SHARE, BLOCKS = 8000, 64
SLOTS = 2**18
WIDTH = 6
FILTER_SIZES = (1, 2, 3)
FILTERS = 6
#: Common words by which a text's language is told.
COMMON_WORDS = {"en": "the of and that with", "de": "der die und das den", "fr": "les des une que dans",
                "es": "los del las por para"}


def _coded(part: textbatch.TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of all words, where each text's begin, and each text's language (0: none told)."""
    words, bounds = part.words()
    counts = np.zeros((part.rows, len(COMMON_WORDS) + 1), np.int64)
    for column, common in enumerate(COMMON_WORDS.values(), 1):
        listed = next(textbatch.slices(pa.array([common]))).words()[0]
        counts[:, column] = np.diff(np.concatenate([[0], np.cumsum(np.isin(words, listed))])[bounds])
    return (words >> np.uint64(20)).astype(np.int64) % SLOTS, bounds, counts.argmax(axis=1)


class Network:
    """The network's weights; ``thresholds`` holds the logit that means 0.5 in each language."""

    def __init__(self, seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        self.table = np.zeros((SLOTS, WIDTH), np.float32)
        self.known = np.zeros(SLOTS, bool)
        self.filters = [rng.normal(0, 0.2, (size, WIDTH, FILTERS)).astype(np.float32) for size in FILTER_SIZES]
        self.biases = [np.zeros(FILTERS, np.float32) for _ in FILTER_SIZES]
        self.out = np.append(rng.normal(0, 0.1, len(FILTER_SIZES) * FILTERS), 0).astype(np.float32)
        self.thresholds = np.zeros(len(COMMON_WORDS) + 1)

    def _values(self, k: int, vectors: np.ndarray, words: int) -> np.ndarray:
        """Values of the filters of size ``k`` at each word; ``vectors`` runs past the last word."""
        return sum(vectors[i:i + words] @ self.filters[k][i] for i in range(FILTER_SIZES[k])) + self.biases[k]

    def logits(self, slots: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """One logit for each text; a filter that fits nowhere in a text counts as 0."""
        if not len(slots):
            return np.full(len(bounds) - 1, float(self.out[-1]))
        best = np.zeros((len(bounds) - 1, len(FILTER_SIZES) * FILTERS), np.float32)
        vectors = np.concatenate([self.table[slots], np.zeros((max(FILTER_SIZES), WIDTH), np.float32)])
        full = np.flatnonzero(np.diff(bounds))
        left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(slots))
        for k, size in enumerate(FILTER_SIZES):
            value = np.maximum(self._values(k, vectors, len(slots)), 0)
            value[left < size] = 0
            best[full, k * FILTERS:(k + 1) * FILTERS] = np.maximum.reduceat(value, bounds[full], axis=0)
        return best @ self.out[:-1] + self.out[-1]

    def start(self, seen: np.ndarray, bad: np.ndarray, share: float, seed: int = 12) -> None:
        """Fill the table from the number of all and of toxic texts with each slot; ``share`` of all are toxic.

        Words of fewer than three texts stay out of the table.
        """
        excess = (bad - share * seen) / np.sqrt(share * (1 - share) * seen + 1)
        self.known = known = seen >= 3
        self.table[:, 0] = np.where(known, np.sign(excess) * np.log1p(np.abs(excess)), 0)
        self.table[:, 1:] = np.random.default_rng(seed).normal(0, 0.05, (SLOTS, WIDTH - 1)) * known[:, None]
        self.filters[0][0, 0, 0], self.biases[0][0], self.out[0] = 1.0, -1.0, 1.0

    def weights(self) -> list[np.ndarray]:
        return [self.table, *self.filters, *self.biases, self.out]

    def train(self, texts: list[np.ndarray], toxic: np.ndarray, weight: np.ndarray, rounds: int = 6,
              batch: int = 32, seed: int = 12) -> None:
        """Fit everything by Adagrad."""
        weights = self.weights()
        past = [np.full_like(w, 1e-2) for w in weights]
        rng = np.random.default_rng(seed)
        for _ in range(rounds):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                self._step([texts[i] for i in order[at:at + batch]], toxic[order[at:at + batch]],
                           weight[order[at:at + batch]], self.known, weights, past)

    def _step(self, texts: list[np.ndarray], toxic: np.ndarray, weight: np.ndarray, known: np.ndarray,
              weights: list[np.ndarray], past: list[np.ndarray], rate: float = 0.05) -> None:
        pad = np.zeros(max(FILTER_SIZES), np.int64)
        padded = [np.concatenate([t, pad]) for t in texts]
        best = np.zeros((len(texts), len(FILTER_SIZES), FILTERS), np.float32)
        place = np.zeros(best.shape, np.int64)
        for row, slots in enumerate(padded):
            vectors = self.table[slots]
            for k, size in enumerate(FILTER_SIZES):
                words = len(texts[row]) - size + 1
                if words > 0:
                    value = self._values(k, vectors, words)
                    place[row, k] = value.argmax(axis=0)
                    best[row, k] = np.maximum(value.max(axis=0), 0)
        flat = best.reshape(len(texts), -1)
        chance = 1 / (1 + np.exp(-np.clip(flat @ self.out[:-1] + self.out[-1], -30, 30)))
        error = ((chance - toxic) * weight / len(texts)).astype(np.float32)
        steps = [np.zeros_like(w) if i else None for i, w in enumerate(weights)]
        steps[-1][:] = np.append(error @ flat, error.sum())
        back = (error[:, None] * self.out[:-1]).reshape(best.shape) * (best > 0)
        rows, changes = [], []
        for k, size in enumerate(FILTER_SIZES):
            steps[1 + len(FILTER_SIZES) + k][:] = back[:, k].sum(axis=0)
            for i in range(size):
                slots = np.stack([p[at + i] for p, at in zip(padded, place[:, k])])
                steps[1 + k][i] = np.einsum("bf,bfd->df", back[:, k], self.table[slots])
                rows.append(slots.ravel())
                changes.append((back[:, k, :, None] * self.filters[k][i].T).reshape(-1, WIDTH))
        rows, changes = np.concatenate(rows), np.concatenate(changes) * known[np.concatenate(rows)][:, None]
        touched, at = np.unique(rows, return_inverse=True)
        step = np.zeros((len(touched), WIDTH), np.float32)
        np.add.at(step, at, changes)
        past[0][touched] += step**2
        self.table[touched] -= rate * step / np.sqrt(past[0][touched])
        for w, p, step in zip(weights[1:], past[1:], steps[1:]):
            p += step**2
            w -= rate * step / np.sqrt(p)


def _best_threshold(found: pd.DataFrame) -> float:
    """The logit from which calling texts toxic gives the best F1 measure.

    ``found`` has the numbers ``n`` of texts and ``bad`` of toxic ones with each ``logit``.
    """
    found = found.groupby("logit")[["n", "bad"]].sum().sort_index(ascending=False)
    logits, hits, called = found.index.to_numpy(), found["bad"].cumsum().to_numpy(), found["n"].cumsum().to_numpy()
    best = int(np.argmax(2 * hits / (called + hits[-1])))
    return float(logits[best] + logits[min(best + 1, len(logits) - 1)]) / 2


def _words(rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(slots, np.int32).astype(np.int64) for slots in rows.column("slots").to_pylist()]


def _coded_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``toxic``, word ``slots`` and ``lang`` of all labelled texts with words."""
    @textbatch.returns_memory
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbatch.slices(batch.column("text")):
                slots, bounds, lang = _coded(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first, part.rows), batch.column("toxic").slice(part.first, part.rows),
                     pa.array([slots[a:b].astype(np.int32).tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
                     pa.array(lang)], ["doc_id", "toxic", "slots", "lang"])

    labels = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    # Only texts that may have a label are shuffled, and always so: what a run moves then depends on its input alone.
    return (likely_in(docs.select("doc_id", "text"), labels, ["doc_id"]).join(labels.hint("merge"), "doc_id")
            .select(F.col("doc_id").cast("long"), "text", "toxic")
            .mapInArrow(code, "doc_id long, toxic int, slots binary, lang long").where("length(slots) > 0"))


def _start(rows: DataFrame, share: float) -> Network:
    """The network before training, with what all ``rows`` tell about each word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, bad = np.zeros((2, SLOTS), np.int64)
        for batch in batches:
            for slots, toxic in zip(_words(batch), batch.column("toxic").to_pylist()):
                slots = np.unique(slots)
                seen[slots] += 1
                bad[slots] += toxic
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(seen[held]), pa.array(bad[held])], ["slot", "seen", "bad"])

    counts = (rows.select("toxic", "slots").mapInArrow(count, "slot long, seen long, bad long")
              .groupBy("slot").agg(F.sum("seen").alias("seen"), F.sum("bad").alias("bad")).toPandas())
    seen, bad = np.zeros((2, SLOTS))
    seen[counts["slot"]], bad[counts["slot"]] = counts["seen"], counts["bad"]
    network = Network()
    network.start(seen, bad, share)
    return network


def _train(rows: DataFrame, network: Network, total: int, share: float) -> None:
    """Train on each share of ``rows`` and give ``network`` the mean weights."""
    shared = rows.sparkSession.sparkContext.broadcast(network)

    def learn(part: pa.Table) -> pa.Table:
        own = copy.deepcopy(shared.value)
        part = part.sort_by([("doc_id", "ascending"), ("toxic", "ascending"), ("slots", "ascending")])
        toxic = part.column("toxic").to_numpy().astype(np.float32)
        own.train(_words(part), toxic, np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share)))
        blocks = np.array_split(np.concatenate([w.ravel() for w in own.weights()]), BLOCKS)
        return pa.table({"block": np.arange(BLOCKS), "part": np.full(BLOCKS, part.column("part")[0].as_py()), "weights": [b.tobytes() for b in blocks]})

    def mean(block: pa.Table) -> pa.Table:
        # In a fixed order, as sums of floating-point numbers depend on it.
        weights = [np.frombuffer(w, np.float32) for w in block.sort_by("part").column("weights").to_pylist()]
        return pa.table({"block": block.column("block")[:1], "weights": [np.mean(weights, axis=0, dtype=np.float64).astype(np.float32).tobytes()]})

    parts = math.ceil(total / SHARE)
    # Shares are small but slow to learn from, so each needs a task of its own.
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts))).repartition(parts, "part")
    blocks = (dealt.groupBy("part").applyInArrow(learn, "block long, part long, weights binary")
              .groupBy("block").applyInArrow(mean, "block long, weights binary").collect())
    flat = np.concatenate([np.frombuffer(b.weights, np.float32) for b in sorted(blocks, key=lambda b: b.block)])
    weights = network.weights()
    for old, new in zip(weights, np.split(flat, np.cumsum([w.size for w in weights])[:-1])):
        old[:] = new.reshape(old.shape)


def _set_thresholds(rows: DataFrame, network: Network) -> None:
    """Find the best threshold of each language, from the logits of all ``rows`` to a 256th."""
    shared = rows.sparkSession.sparkContext.broadcast(network)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _words(batch)
            if texts:
                logits = shared.value.logits(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
                yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("toxic"), pa.array(np.round(np.clip(logits, -99, 99) * 256) / 256, pa.float64())],
                                                 ["lang", "toxic", "logit"])

    found = (rows.select("lang", "toxic", "slots").mapInArrow(judge, "lang long, toxic int, logit double")
             .groupBy("lang", "logit").agg(F.count("*").alias("n"), F.sum("toxic").alias("bad")).toPandas())
    network.thresholds[:] = _best_threshold(found)
    for lang, own in found.groupby("lang"):
        if own["bad"].sum() >= 20:
            network.thresholds[lang] = _best_threshold(own)


def train_network(docs: DataFrame, labels: DataFrame) -> Network | None:
    """Learn from all ``docs`` (doc_id, text) whose row in ``labels`` (doc_id, toxic) is not null.

    A fifth of them sets the thresholds. Without texts of both kinds there is nothing to learn, and the
    result is None.
    """
    path = scratch_path(docs.sparkSession, "toxicity")
    _coded_texts(docs, labels).withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    counts = {(r.fold, r.toxic): r.n for r in rows.groupBy("fold", "toxic").agg(F.count("*").alias("n")).collect()}
    clean, toxic = (counts.get((False, kind), 0) for kind in (0, 1))
    learn = rows.where("NOT fold")
    if not (clean and toxic):
        learn, (clean, toxic) = rows, (sum(counts.get((fold, kind), 0) for fold in (False, True)) for kind in (0, 1))
    if not (clean and toxic):
        return None
    share = toxic / (clean + toxic)
    network = _start(learn, share)
    _train(learn, network, clean + toxic, share)
    _set_thresholds(rows.where("fold") if counts.get((True, 1), 0) >= 20 else rows, network)
    return network


def score(docs: DataFrame, network: Network | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``; 0.5 and more mean toxic.

    A text that is null or has no words scores 0, as does every text without a network.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @textbatch.returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [np.zeros(0)]
            for part in textbatch.slices(batch.column("text")):
                if model is None:
                    found.append(np.zeros(part.rows))
                    continue
                slots, bounds, lang = _coded(part)
                value = model.logits(slots, bounds) - model.thresholds[lang]
                found.append(np.where(np.diff(bounds) > 0, 1 / (1 + np.exp(-np.clip(value, -500, 500))), 0.0))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(found))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
