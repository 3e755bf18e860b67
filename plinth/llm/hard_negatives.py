"""Hard negatives for contrastive training, mined with threshold joins over an inverted index.

An anchor's positives are the rows of its label with the highest scores (inner products). For each of them
its negatives are the highest-scored rows of other labels within a window of scores under the positive's.

A threshold join finds all rows that reach an anchor's threshold. The index posts the dimensions that hold
most first, and leaves out of each row those whose remaining norm can't reach any threshold. Partial scores
are added up dimension by dimension, and pairs whose remaining norms can't lift them to the threshold go.
The first thresholds come from the anchor's scores on a sample of rows, so that few rows reach them. Where
too few do to fill a window, its threshold is lowered and the join repeated, at last down to the window's
end. The sample decides how much work is saved, not what is found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plinth.llm.whole_vectors import unpack, usual_length, whole_vectors
from plinth.session import checkpoint_base

#: Rows behind the first thresholds.
SAMPLE = 4000
#: Rows or anchors that a task holds of each: at least and at most.
BLOCK = 8000, 100_000
#: Dimensions that are added up between two looks at the remaining norms.
SEGMENT = 8
#: Scores a task works on at once.
_SCORES = 2**21
_END = 2**62


def threshold_join(anchors: np.ndarray, least: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of an anchor and a row whose inner product reaches the anchor's ``least``, with that score.

    Vectors hold whole numbers.
    """
    order = np.argsort(-np.square(rows.astype(float)).sum(axis=0), kind="stable")
    starts = [*range(0, rows.shape[1], SEGMENT), rows.shape[1]]
    q, x = anchors[:, order].astype(float), rows[:, order].astype(float)
    rest_q, rest_x = (np.stack([np.linalg.norm(v[:, s:], axis=1) for s in starts]) * (1 + 1e-9) for v in (q, x))
    # Scores are whole, so half a point is room for rounding.
    least = least - 0.5
    with np.errstate(divide="ignore", invalid="ignore"):
        needed = np.where(least > 0, least / rest_q, 0).min(axis=1, initial=np.inf)
    posted = (rest_x[:-1] >= needed[:-1, None]).sum(axis=0)
    by_posted = np.argsort(-posted, kind="stable")
    posted, x, rest_x = posted[by_posted], x[by_posted], rest_x[:, by_posted]
    held = [int((posted > s).sum()) for s in range(len(starts) - 1)]
    found = []
    step = max(1, _SCORES // max(1, held[0]))
    for at in range(0, len(q) if held[0] else 0, step):
        some = slice(at, at + step)
        score = np.zeros((len(q[some]), held[0]))
        for s, n in enumerate(held):
            score[:, :n] += q[some, starts[s]:starts[s + 1]] @ x[:n, starts[s]:starts[s + 1]].T
            seen = np.minimum(posted[:held[0]], s + 1)
            near = score + rest_q[:, some].T[:, seen] * rest_x[seen, np.arange(held[0])] >= least[some, None]
            if near.mean() < 0.02:
                break
        one, other = np.nonzero(near)
        found.append((one + at, by_posted[other]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    one, other = (np.concatenate(f) for f in zip(*found))
    score = np.concatenate([np.zeros(0, np.int64), *(
        np.einsum("ij,ij->i", anchors[one[at:at + 2**17]], rows[other[at:at + 2**17]]) for at in range(0, len(one), 2**17))])
    reached = score >= least[one]
    return one[reached], other[reached], score[reached]


def _first(found: pd.DataFrame, keys: list[str], most: int) -> pd.DataFrame:
    """The ``most`` rows of highest ``score`` of each key; ties go to the smaller ``vec_id``."""
    found = found.sort_values([*keys, "score", "vec_id"], ascending=[*[True] * len(keys), False, True])
    return found[found.groupby(keys).cumcount() < most]


def best_in_windows(anchors: DataFrame, windows: DataFrame, rows: DataFrame, length: int, most: int, same_label: bool) -> DataFrame:
    """The ``most`` highest-scored ``rows`` of each window of scores.

    ``anchors`` has ``anchor_id``, ``label`` and ``x``, ``windows`` has ``anchor_id``, ``window``, ``low`` and
    ``high``, and ``rows`` has ``vec_id``, ``label`` and ``x``. Rows are of the anchor's own label or, unless
    ``same_label``, of another. Returns ``anchor_id``, ``window``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    total, asking = rows.count(), anchors.count()
    blocks, groups = (max(1, math.ceil(n / min(max(BLOCK[0], n // 64), BLOCK[1]))) for n in (total, asking))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    rank = math.ceil(4 * most * len(sample) / max(total, 1))
    labels, ids = sample["label"].to_numpy(), sample["vec_id"].to_numpy()
    known = unpack(sample["x"].tolist(), length).T.astype(float) if len(sample) else np.zeros((length, 0))

    def thresholds(rank: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Add to every window the score of the sample's ``rank``-th row in it, or its low end."""
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                score = unpack(part["x"].tolist(), length).astype(float) @ known
                usable = (part["label"].to_numpy()[:, None] == labels) == same_label
                score[~usable | (part["anchor_id"].to_numpy()[:, None] == ids)] = -np.inf
                least = []
                for own, lows, highs in zip(score, part["low"], part["high"]):
                    inside = np.where(own[None] <= np.asarray(highs)[:, None], own[None], -np.inf)
                    reached = np.partition(inside, -rank, axis=1)[:, -rank] if rank <= inside.shape[1] else np.full(len(lows), -np.inf)
                    least.append(np.maximum(np.maximum(reached, -_END).astype(np.int64), lows))
                yield part.assign(least=least)

    def join(asks: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(asks) or not len(block):
            return pd.DataFrame({"anchor_id": [], "window": [], "vec_id": [], "score": []})
        x, q = unpack(block["x"].tolist(), length), unpack(asks["x"].tolist(), length)
        of, names = block["label"].to_numpy(), asks["label"].to_numpy()
        lowest = np.array([min(least) for least in asks["least"]])
        found = []
        for label in np.unique(names):
            mine, theirs = np.flatnonzero(names == label), np.flatnonzero((of == label) == same_label)
            one, other, score = threshold_join(q[mine], lowest[mine], x[theirs])
            found.append(pd.DataFrame({"ask": mine[one], "vec_id": block["vec_id"].to_numpy()[theirs[other]], "score": score}))
        counts = asks["window"].map(len)
        ends = pd.DataFrame({"ask": np.repeat(np.arange(len(asks)), counts), "anchor_id": np.repeat(asks["anchor_id"].to_numpy(), counts)}
                            | {c: np.concatenate(asks[c].tolist()) for c in ("window", "least", "high")})
        found = pd.concat(found).merge(ends, "inner", "ask")
        found = found[(found["score"] >= found["least"]) & (found["score"] <= found["high"]) & (found["vec_id"] != found["anchor_id"])]
        return _first(found, ["anchor_id", "window"], most)[["anchor_id", "window", "vec_id", "score"]]

    held = (rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    results = []
    while True:
        ends = windows.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("window", "low", "high"))).alias("w"))
        asks = anchors.join(ends, "anchor_id").select("anchor_id", "label", "x", "w.window", "w.low", "w.high")
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in asks.schema)
        # Beyond the sample, every threshold is its window's end and all windows are done.
        asks = asks.mapInPandas(lambda batches, rank=rank: thresholds(rank, batches), f"{schema}, least array<long>").checkpoint()
        spread = (asks.withColumn("part", F.pmod(F.xxhash64("anchor_id"), F.lit(groups)).cast("int"))
                  .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))))
        found = (spread.groupBy("block", "part").cogroup(held.groupBy("block", "part"))
                 .applyInPandas(join, "anchor_id long, window int, vec_id long, score long")
                 .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).checkpoint())
        filled = found.where(F.col("rank") == most).select("anchor_id", "window")
        ended = asks.select("anchor_id", F.inline(F.arrays_zip("window", "low", "least"))).where("least = low").select("anchor_id", "window")
        done = filled.unionByName(ended).distinct()
        results.append(found.join(done, ["anchor_id", "window"], "left_semi"))
        windows = windows.join(done, ["anchor_id", "window"], "left_anti").checkpoint()
        if windows.isEmpty():
            break
        rank *= 8
    for more in results[1:]:
        results[0] = results[0].unionByName(more)
    return results[0].select("anchor_id", "window", "rank", "vec_id", "score")


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
         scale: int = 256) -> DataFrame:
    """The first ``negatives`` of each of the first ``positives`` of every anchor.

    ``vectors`` has ``vec_id``, ``label`` (a whole number) and ``embedding``, whose entries become the floors of
    ``scale`` times themselves. A negative's score lies between ``low`` and ``high`` percent of the positive's.
    Higher scores come first; ties go to the smaller ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows take no part without an id, label or vector, with a vector of another length
    than most, or with an entry that is null or not finite. Of rows that repeat an id, the one of the least
    label and vector counts. An anchor is no neighbour of its own. Scores have to fit 62 bits.
    """
    spark = vectors.sparkSession
    checkpoint_base(spark)
    length = usual_length(vectors)
    if length is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    sound = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding",
                           is_anchor.alias("asks")).where("vec_id IS NOT NULL AND label IS NOT NULL")
    rows = (whole_vectors(sound, scale, length, ["vec_id", "label", "asks"]).groupBy("vec_id")
            .agg(F.min(F.struct("label", "x", "asks")).alias("row")).select("vec_id", "row.*").checkpoint())
    anchors = rows.where("asks").select(F.col("vec_id").alias("anchor_id"), "label", "x").checkpoint()
    rows = rows.drop("asks")
    every = anchors.select("anchor_id", F.lit(0).alias("window"), F.lit(-_END).alias("low"), F.lit(_END).alias("high"))
    near = best_in_windows(anchors, every, rows, length, positives, True).select(
        "anchor_id", F.col("rank").alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    # Rounded inwards, to the whole scores within the window; under a negative score there are none.
    windows = near.where("positive_score >= 0").select(
        "anchor_id", "window", F.expr(f"(positive_score * {low} + 99) div 100").alias("low"), F.expr(f"positive_score * {high} div 100").alias("high"))
    hard = best_in_windows(anchors, windows, rows, length, negatives, False)
    return hard.join(near, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
