import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from plinth.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, x string, window int"


def brute_force(rows, is_anchor):
    x = {i: (label, [math.floor(256 * c) for c in v]) for i, label, v in rows}
    out = []
    for a in filter(is_anchor, x):
        label, own = x[a]
        scores = sorted((-sum(p * q for p, q in zip(own, other)), i) for i, (_, other) in x.items() if i != a)
        for positive, p in [s for s in scores if x[s[1]][0] == label][:5]:
            hard = [(s, i) for s, i in scores if x[i][0] != label and 50 * positive >= 100 * s >= 95 * positive]
            out += [(a, p, rank, i, -positive, -s) for rank, (s, i) in enumerate(hard[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("sample,block", [(4000, (8000, 100_000)), (60, (50, 70)), (5, (90, 90))])
def test_matches_brute_force(spark, monkeypatch, sample, block):
    monkeypatch.setattr(hard_negatives, "SAMPLE", sample)
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 10))
    vectors = (centres[rng.integers(0, 6, 400)] + rng.normal(size=(400, 10)) * 0.7).astype(np.float32)
    vectors[50:60] = vectors[40]
    vectors[0] = 0
    rows = [(i, int(rng.integers(0, 4)) if i != 9 else 77, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None, [1.0] * 10), (1001, 1, None), (1002, 1, [math.nan] * 10), (1003, 1, [None] * 10), (1004, 1, [1.0]),
           (None, 1, [1.0] * 10), rows[7], rows[9]]
    docs = spark.createDataFrame([(*r, "", 0) for r in rows + odd], SCHEMA).repartition(5)
    found = hard_negatives.mine(docs, F.col("vec_id") % 9 == 0).collect()
    assert sorted(tuple(r) for r in found) == brute_force(rows, lambda i: i % 9 == 0)


def test_threshold_join_finds_all_pairs():
    rng = np.random.default_rng(3)
    anchors, rows = (np.floor(rng.normal(size=(n, 30)) * 2.0**-np.arange(30) * 1000).astype(np.int64) for n in (40, 300))
    scores = anchors @ rows.T
    for least in (np.quantile(scores, 0.99, axis=1).astype(np.int64), np.full(40, -2**62), np.full(40, 10**9)):
        one, other, score = hard_negatives.threshold_join(anchors, least, rows)
        expected = np.argwhere(scores >= least[:, None])
        assert sorted(zip(one, other)) == [tuple(p) for p in expected] and (score == scores[one, other]).all()


def test_without_rows(spark):
    docs = spark.createDataFrame([(0, 1, [1.0, 2.0], "", 0), (1, 2, [2.0, 1.0], "", 0)], SCHEMA)
    assert hard_negatives.mine(docs, F.lit(True)).count() == 0
    assert hard_negatives.mine(docs.limit(0), F.lit(True)).count() == 0
