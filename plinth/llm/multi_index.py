"""Approximate nearest neighbours by cosine with an inverted multi-index.

Vectors are scaled to length one and cut into halves, and each half gets centroids of its own. A
vector's cell is the pair of centroids nearest to its halves. A search goes through the cells from the
least summed distance on, kept in a heap, until they hold enough entries; these are ranked by their
exact cosine.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the centroids are fitted on at most, chosen by a hash of their ids.
SAMPLE = 8000
CENTROIDS = 32
#: Share of all entries that a search ranks. Vectors without clear clusters need more.
SHARE = 0.6
BLOCK = 4000
QUERIES = 2000


def fit_centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's algorithm from distinct starting points; there are no more centroids than those."""
    starts = np.unique(points, axis=0)
    centres = starts[np.random.default_rng(7).permutation(len(starts))[:count]].copy()
    for _ in range(rounds):
        nearest = distances(points, centres).argmin(axis=1)
        total = np.zeros_like(centres)
        np.add.at(total, nearest, points)
        size = np.bincount(nearest, minlength=len(centres))
        centres[size > 0] = total[size > 0] / size[size > 0, None]
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, less each point's own square."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


def nearest_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, needed: int) -> list[int]:
    """Cells in order of summed distance until they hold ``needed`` entries.

    ``first`` and ``second`` are the distances to the centroids of the halves; cell ``i, j`` has the
    number ``i * len(second) + j``.
    """
    rows, columns = np.argsort(first), np.argsort(second)
    a, b = first[rows].tolist(), second[columns].tolist()
    heap, found, held = [(a[0] + b[0], 0, 0)], [], 0
    while heap and held < needed:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i]) * len(b) + int(columns[j])
        if sizes[cell]:
            found.append(cell)
            held += sizes[cell]
        if j + 1 < len(b):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
    return found


def _units(vectors: pd.Series) -> np.ndarray:
    found = np.stack(vectors.to_numpy()).astype(np.float64)
    found /= np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, share: float = SHARE) -> DataFrame:
    """The ``k`` nearest ``vec_id`` of every row of ``vectors`` for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine; ties go to the smaller
    id. Vectors that are null, zero, of another length than most, or that hold a null or a number that
    is not finite take no part. A row's own id is no neighbour; rows that repeat an id count once.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("asks"))
            .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(sound)
            .where(F.exists("embedding", lambda x: x != 0)))
    empty = rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return empty
    rows = rows.where(F.size("embedding") == length["length"])
    sample = _units(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toPandas()["embedding"])
    half = length["length"] // 2
    halves = [fit_centroids(part, CENTROIDS) for part in (sample[:, :half], sample[:, half:])]
    cells = len(halves[0]) * len(halves[1])

    @F.pandas_udf("int")
    def cell_of(found: pd.Series) -> pd.Series:
        unit = _units(found)
        return pd.Series(distances(unit[:, :half], halves[0]).argmin(axis=1) * len(halves[1])
                         + distances(unit[:, half:], halves[1]).argmin(axis=1))

    entries = rows.select("vec_id", "embedding", "asks", cell_of("embedding").alias("cell"))
    counted = entries.groupBy("cell").agg(F.count("*").alias("n"), F.sum(F.col("asks").cast("int")).alias("asks")).collect()
    sizes = np.zeros(cells, np.int64)
    sizes[[r.cell for r in counted]] = [r.n for r in counted]
    total = int(sizes.sum())
    needed = max(math.ceil(share * total), min(total, 100 * k))
    groups = max(1, math.ceil(sum(r.asks or 0 for r in counted) / QUERIES))
    begin = np.cumsum(sizes) - sizes

    @F.pandas_udf("long")
    def block_of(ids: pd.Series, cell: pd.Series) -> pd.Series:
        """Entries lie in order of their cells, in random order within each; blocks cut that order evenly."""
        place = (ids.to_numpy(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(11)) / 2.0**53
        return pd.Series((begin[cell] + (place * sizes[cell]).astype(np.int64)) // BLOCK)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row for each query and block that holds entries of its cells."""
        for batch in batches:
            unit = _units(batch["embedding"]) if len(batch) else np.zeros((0, half))
            found = []
            for query, vector, own in zip(batch["vec_id"], batch["embedding"], unit):
                visited = np.array(nearest_cells(distances(own[None, :half], halves[0])[0],
                                                 distances(own[None, half:], halves[1])[0], sizes, needed))
                first, last = begin[visited] // BLOCK, (begin[visited] + sizes[visited] - 1) // BLOCK
                for block in np.unique(np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last)])):
                    found.append((query, vector, int(block), visited[(first <= block) & (last >= block)]))
            yield pd.DataFrame(found, columns=["vec_id", "embedding", "block", "cells"])

    asked = (entries.where("asks").select("vec_id", "embedding").repartition(F.col("vec_id"))
             .mapInPandas(search, "vec_id long, embedding array<double>, block long, cells array<int>")
             .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(groups))))
    held = (entries.select("vec_id", "embedding", "cell", block_of("vec_id", "cell").alias("block"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>"))))

    def rank(queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(entries):
            entries = entries.drop_duplicates("vec_id").sort_values("vec_id", ignore_index=True)
            ids, units, cell = entries["vec_id"].to_numpy(), _units(entries["embedding"]), entries["cell"].to_numpy()
            for at in range(0, len(queries), 200):
                some = queries.iloc[at:at + 200]
                score = _units(some["embedding"]) @ units.T
                asking = some["vec_id"].to_numpy()
                for row, visited in enumerate(some["cells"]):
                    inside = np.zeros(cells, bool)
                    inside[visited] = True
                    use = np.flatnonzero(inside[cell] & (ids != asking[row]))
                    best = _top(score[row], use, k)
                    out.append(pd.DataFrame({"query_id": asking[row], "vec_id": ids[best], "score": score[row, best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = (asked.groupBy("part", "block").cogroup(held.groupBy("part", "block"))
             .applyInPandas(rank, "query_id long, vec_id long, score double").dropDuplicates(["query_id", "vec_id"]))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _top(score: np.ndarray, use: np.ndarray, k: int) -> np.ndarray:
    """Of the entries ``use``, in order of id, the ``k`` of greatest score; ties go to the first."""
    least = np.partition(score[use], len(use) - k)[len(use) - k] if len(use) > k else -np.inf
    chosen = use[score[use] >= least]
    return chosen[np.argsort(-score[chosen], kind="stable")[:k]]
