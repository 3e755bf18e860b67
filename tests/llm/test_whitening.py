import math
from fractions import Fraction

import numpy as np
import pytest

from plinth.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int, x string"


def plain_covariance(x):
    """The covariance matrix of whole vectors, each entry exact before it is rounded."""
    n, d = len(x), len(x[0])
    mean = [Fraction(sum(row[i] for row in x), n) for i in range(d)]
    return np.array([[float(sum((row[i] - mean[i]) * (row[j] - mean[j]) for row in x) / n) for j in range(d)] for i in range(d)])


@pytest.mark.parametrize("scale", [256, 2**40])
def test_matches_plain_covariance(spark, scale):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(70, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32).tolist()
    rows = [(i, v, 0, "") for i, v in enumerate(vectors + vectors[:9])]
    odd = [None, [], [1.0] * 5, [1.0] * 5 + [math.nan], [1.0] * 5 + [None], [math.inf] + [1.0] * 5]
    rows += [(500 + i, v, 0, "") for i, v in enumerate(odd)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), 4, scale).collect()
    x = [[math.floor(scale * c) for c in v] for v in vectors]
    sums = [sum(row[i] for row in x) for i in range(6)]
    matrix = plain_covariance(x)
    values, columns = np.linalg.eigh(matrix)
    assert len(found) == 79 * 4
    white = {}
    for r in found:
        row = x[r.vec_id % 70]
        e, axis = values[-r.component], columns[:, -r.component]
        expected = sum(float(Fraction(c * 70 - s, 70)) * a for c, s, a in zip(row, sums, axis)) / math.sqrt(e)
        assert r.n == 70 and int(r.deviation) == sum((70 * c - s)**2 for c, s in zip(row, sums))
        assert abs(r.whitened) == pytest.approx(abs(expected), rel=1e-7, abs=1e-9)
        assert r.explained == pytest.approx(e / matrix.trace()) and r.identity_error < 1e-9
        white.setdefault(r.component, {})[r.vec_id] = r.whitened * expected
    # Either sign, but the same for all rows.
    assert all(min(v.values()) >= -1e-9 or max(v.values()) <= 1e-9 for v in white.values())


def test_without_variation(spark):
    docs = spark.createDataFrame([(None, [1.0, 2.0], 0, ""), (1, [1.0, 2.0], 0, "")], SCHEMA)
    found = whitening.whiten(docs).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained) for r in found] == [(1, 1, 0, None, 0), (2, 1, 0, None, 0)] * 2
    assert whitening.whiten(docs.limit(0)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [math.nan], 0, "")], SCHEMA)).count() == 0
