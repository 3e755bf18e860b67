import itertools

import numpy as np
from pyspark.sql import functions as F

from plinth.llm import multi_index

SCHEMA = "vec_id long, embedding array<float>, score string, cell int"


def exact(vectors, query, k):
    unit = {i: np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float)) for i, v in vectors.items()}
    return sorted((i for i in vectors if i != query), key=lambda i: (-round(unit[i] @ unit[query], 12), i))[:k]


def test_finds_most_exact_neighbours(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "BLOCK", 100)
    monkeypatch.setattr(multi_index, "QUERIES", 20)
    rng = np.random.default_rng(6)
    vectors = {i: rng.normal(size=16).tolist() for i in range(900)} | {i: [1.0] * 16 for i in range(900, 1400)}
    docs = spark.createDataFrame([(i, v, "", 0) for i, v in vectors.items()], SCHEMA)
    found = {}
    for r in multi_index.nearest(docs, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == set(range(0, 1400, 20)) and {len(v) for v in found.values()} == {5}
    hits = [len(set(v) & set(exact(vectors, q, 5))) / 5 for q, v in found.items()]
    assert np.mean(hits) >= 0.9
    assert found[1000] == [900, 901, 902, 903, 904]


def test_cells_come_in_order_of_distance():
    rng = np.random.default_rng(8)
    first, second, sizes = rng.random(7), rng.random(5), rng.integers(0, 4, 35)
    order = sorted(itertools.product(range(7), range(5)), key=lambda c: first[c[0]] + second[c[1]])
    expected = [i * 5 + j for i, j in order if sizes[i * 5 + j]]
    assert multi_index.nearest_cells(first, second, sizes, 10**9) == expected


def test_odd_rows(spark):
    bad = [None, [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [], [1.0, 2.0, 3.0]]
    good = {10: [1.0, 0.0], 20: [2.0, 0.0], 30: [0.0, 1.0]}
    rows = [(i, v, "", 0) for i, v in enumerate(bad)] + [(i, v, "", 0) for i, v in good.items()] + [(20, [2.0, 0.0], "", 0), (None, [1.0, 1.0], "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = [tuple(r)[:3] for r in multi_index.nearest(docs, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()]
    assert found == [(10, 1, 20), (10, 2, 30), (20, 1, 10), (20, 2, 30), (30, 1, 10), (30, 2, 20)]
    assert multi_index.nearest(docs.limit(0), F.lit(True)).count() == 0
