"""A hidden Markov language model over words, trained by Baum-Welch over the whole corpus.

The most frequent words are symbols of their own; the others share one symbol and are told apart by how
often each occurs. Every round, each task adds up the expected transitions and emissions of its texts,
and the sums over all tasks give the next model. A few texts serve to find a good start. The scaled
forward recursion then gives the exact probability of a text, however long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.llm import textbatch
from plinth.session import checkpoint_base

STATES = 8
#: Words with a symbol of their own at most; the rest of the vocabulary is never held in one place.
FREQUENT = 2**16
#: Texts that the start is fitted on, and its rounds; then all texts are used for ``ROUNDS`` rounds.
SAMPLE, START_ROUNDS, ROUNDS = 1500, 12, 2
#: Texts are cut into runs of so many words for training, so that many are worked on at once.
RUN = 256
_SCORE_BYTES = 8_000_000


class Model:
    """Transitions, emissions of every symbol, and the words that have one. The last symbol ends a text."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, rare: int, texts: int, states: int = STATES) -> None:
        order = np.argsort(words)
        self.words = words[order]
        share = np.concatenate([counts[order], [rare, texts]]).astype(np.float64) + 0.1
        self.share = share / share.sum()
        rng = np.random.default_rng(17)
        self.first = np.full(states, 1 / states)
        self.moves = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        emissions = self.share[:, None] * rng.uniform(0.5, 1.5, (len(share), states))
        self.emissions = emissions / emissions.sum(axis=0)

    def symbols(self, words: np.ndarray) -> np.ndarray:
        """The symbol of each word; words without one have that of rare words."""
        if not len(self.words):
            return np.zeros(len(words), np.int32)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, len(self.words)).astype(np.int32)

    def expect(self, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, transitions and emissions of texts, by the forward-backward recursion."""
        runs = -(-np.diff(bounds) // RUN)
        begin = textbatch.spans(np.zeros(len(runs), np.int64), runs) * RUN + np.repeat(bounds[:-1], runs)
        length = np.minimum(RUN, np.repeat(bounds[1:], runs) - begin)
        order = np.argsort(-length, kind="stable")
        begin, length = begin[order], length[order]
        alive = len(length) - np.searchsorted(length[::-1], np.arange(length[0] if len(length) else 0), side="right")
        seen = self.emissions[symbols]
        forward, scale = [], []
        for t, n in enumerate(alive):
            now = seen[begin[:n] + t] * (forward[-1][:n] @ self.moves if t else self.first)
            scale.append(now.sum(axis=1, keepdims=True))
            forward.append(now / scale[-1])
        states = np.zeros((len(symbols), len(self.first)))
        moves = np.zeros_like(self.moves)
        for t in range(len(alive) - 1, -1, -1):
            n = alive[t]
            back = np.ones((n, len(self.first)))
            if t + 1 < len(alive):
                m = alive[t + 1]
                ahead = seen[begin[:m] + t + 1] * later / scale[t + 1]
                moves += self.moves * (forward[t][:m].T @ ahead)
                back[:m] = ahead @ self.moves.T
            states[begin[:n] + t] = forward[t] * back
            later = back
        first = states[bounds[:-1]].sum(axis=0)
        return first, moves, np.stack([np.bincount(symbols, s, len(self.share)) for s in states.T], axis=1)

    def update(self, first: np.ndarray, moves: np.ndarray, emissions: np.ndarray) -> None:
        """Take expected counts as the new model, smoothed by the words' own shares."""
        self.first = (first + 0.1) / (first + 0.1).sum()
        self.moves = (moves + 0.1) / (moves + 0.1).sum(axis=1, keepdims=True)
        emissions = emissions + (0.001 * emissions.sum(axis=0) + 1) * self.share[:, None]
        self.emissions = emissions / emissions.sum(axis=0)

    def log_likelihood(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The natural logarithm of each text's exact probability."""
        length = np.diff(bounds)
        order = np.argsort(-length, kind="stable")
        begin, length = bounds[:-1][order], length[order]
        alive = len(length) - np.searchsorted(length[::-1], np.arange(length[0] if len(length) else 0), side="right")
        total, state = np.zeros(len(length)), None
        for t, n in enumerate(alive):
            state = self.emissions[symbols[begin[:n] + t]] * (state[:n] @ self.moves if t else self.first)
            scale = state.sum(axis=1)
            state /= scale[:, None]
            total[:n] += np.log(scale)
        out = np.empty(len(length))
        out[order] = total
        return out


def _with_ends(model: Model, part: textbatch.TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of a slice's texts, each with its end."""
    words, bounds = part.words()
    return (np.insert(model.symbols(words), bounds[1:], len(model.words) + 1), bounds + np.arange(len(bounds)))


def _word_counts(texts: DataFrame) -> DataFrame:
    @textbatch.returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbatch.slices(batch.column("text"), _SCORE_BYTES):
                words, n = np.unique(part.words()[0].view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n.astype(np.int64))], ["word", "n"])
    return texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _train_round(texts: DataFrame, model: Model) -> None:
    """One round of Baum-Welch; only the sums for each symbol reach the driver."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    states, symbols = len(model.first), len(model.share)
    columns = [f"s{i}" for i in range(states)]

    @textbatch.returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((symbols + states + 1, states))
        for batch in batches:
            for part in textbatch.slices(batch.column("text")):
                first, moves, emissions = shared.value.expect(*_with_ends(shared.value, part))
                total += np.concatenate([emissions, moves, first[None]])
        seen = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(c.astype(np.float32)) for c in total[seen].T)], ["row", *columns])

    sums = (texts.mapInArrow(run, "row long, " + ", ".join(f"{c} float" for c in columns))
            .groupBy("row").agg(*(F.sum(c).alias(c) for c in columns)).toPandas())
    total = np.zeros((symbols + states + 1, states))
    total[sums["row"]] = sums[columns].to_numpy()
    model.update(total[-1], total[symbols:-1], total[:symbols])


def score(docs: DataFrame, learns: Column, states: int = STATES) -> DataFrame:
    """Train on the rows of ``docs`` for which ``learns`` holds, and score every row.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those that the training texts
    hold), ``train_tokens``, ``base_score`` and ``score``: the log10 probability of the text by word
    counts alone, smoothed by 0.1, and by the model. A null text counts as empty and has its end only.
    """
    checkpoint_base(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(learns, F.lit(False)).alias("learns"))
    texts = docs.where("learns").select("text")
    counts = _word_counts(texts).checkpoint()
    size = counts.agg(F.count("*").alias("words"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    ends = texts.count()
    # Words as frequent as the last ones that fit, by classes of like counts.
    level = F.floor(F.log2("n") * 16)
    levels = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    fitting = np.cumsum([r["count"] for r in levels]) <= FREQUENT
    top = counts.where(level >= levels[fitting.sum() - 1].level if fitting.any() else F.lit(False)).toPandas()
    tokens, distinct = size.n + ends, size.words + (ends > 0)
    rare, rare_words = size.n - int(top["n"].sum()), size.words - len(top)
    model = Model(top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(), rare, ends, states)
    known = np.zeros(len(model.share), np.int64)
    known[np.searchsorted(model.words, top["word"].to_numpy(np.int64).view(np.uint64))] = top["n"]
    known[-1] = ends
    if ends:
        least = texts.select(F.xxhash64("text").alias("h")).distinct().orderBy("h").limit(SAMPLE).agg(F.max("h")).first()[0]
        sample = texts.where(F.xxhash64("text") <= least).groupBy(F.xxhash64("text")).agg(F.first("text").alias("text"))
        parts = [_with_ends(model, p) for p in textbatch.slices(pa.array(sorted(sample.toPandas()["text"]), pa.large_string()))]
        for _ in range(START_ROUNDS):
            model.update(*(sum(x) for x in zip(*(model.expect(*p) for p in parts))))
        for _ in range(ROUNDS):
            _train_round(texts, model)
    shared = docs.sparkSession.sparkContext.broadcast((model, known))
    unit = np.log10(tokens + 0.1 * (distinct + 1))

    @textbatch.returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, and one for each rare word of it, which has no ``n_tokens``."""
        model, known = shared.value
        rare_symbol = len(model.words)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for part in textbatch.slices(batch.column("text"), _SCORE_BYTES):
                words, inner = part.words()
                symbols, bounds = _with_ends(model, part)
                own = symbols != rare_symbol
                base = np.where(own, np.log10(known[symbols] + 0.1) - unit, 0)
                sums = [np.add.reduceat(x, bounds[:-1]) for x in (base, own & (known[symbols] > 0))]
                text = np.repeat(np.arange(part.rows), np.diff(inner))
                numbers = np.array([0 if i is None or i != i else int(i) for i in ids[part.first:part.first + part.rows]], np.int64)
                key = np.zeros(part.rows, np.uint64)
                full = np.flatnonzero(np.diff(inner))
                if len(full):
                    mixed = textbatch.mix(words + np.arange(len(words), dtype=np.uint64) - inner[text].astype(np.uint64))
                    key[full] = np.add.reduceat(mixed, inner[full])
                key = textbatch.mix(key + textbatch.mix(numbers.view(np.uint64))).view(np.int64)
                likely = model.log_likelihood(symbols, bounds) / np.log(10)
                none = np.zeros(part.rows, np.int64)
                yield _batch(key, batch.column("doc_id").slice(part.first, part.rows), np.diff(bounds), sums[1].astype(np.int64), sums[0], likely, none)
                is_rare = model.symbols(words) == rare_symbol
                pairs = np.stack([text[is_rare], words[is_rare].view(np.int64)])
                order = np.lexsort(pairs)
                pairs = pairs[:, order]
                new = np.ones(pairs.shape[1], bool)
                new[1:] = (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)
                at = np.flatnonzero(new)
                if len(at):
                    yield _batch(key[pairs[0, at]], None, None, np.diff(np.append(at, len(order))), None, None, pairs[1, at])

    scored = docs.select("doc_id", "text").mapInArrow(run, _ROWS).checkpoint()
    log = F.log10(F.coalesce("n", F.lit(0)) + 0.1)
    words = scored.where("n_tokens IS NULL").groupBy("key", "word").agg(F.max("n_known").alias("times"))
    rest = (words.join(counts, "word", "left").groupBy("key").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * (log - F.lit(float(unit)))).alias("more_base"),
        F.sum(F.col("times") * (log - F.lit(float(np.log10(rare + 0.1 * (rare_words + 1)))))).alias("more_score")))
    zero = F.lit(0)
    return scored.where("n_tokens IS NOT NULL").join(rest, "key", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", zero)).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("more_base", zero)).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", zero)).alias("score"))


_ROWS = "key long, doc_id long, n_tokens long, n_known long, base double, score double, word long"


def _batch(key: np.ndarray, *columns: np.ndarray | pa.Array | None) -> pa.RecordBatch:
    """A batch of ``_ROWS``; a column that is None is null throughout."""
    names, types = zip(*(c.split() for c in _ROWS.split(", ")))
    kinds = [pa.float64() if t == "double" else pa.int64() for t in types]
    return pa.RecordBatch.from_arrays([pa.nulls(len(key), k) if c is None else pa.array(c, k) for c, k in zip((key, *columns), kinds)], list(names))
