"""Principal components against NumPy, and grids of room types that differ only in case."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from plinth.operators import principal, reshape
from plinth.plans import matrices as M

NAN, INF = float("nan"), float("inf")


def _check(matrices, components, coordinates):
    """Compare with NumPy's covariance, whatever the signs and the choice among equal variances."""
    found, placed = {}, {}
    for r in components:
        found.setdefault(r["matrix_id"], []).append(r)
    for r in coordinates:
        placed.setdefault(r["matrix_id"], {})[r["i"]] = r["vals"]
    whole = {k: {i: v for i, v in rows.items() if v and np.isfinite(np.array(v, float)).all()} for k, rows in matrices.items()}
    assert set(found) == set(placed) == {k for k, rows in whole.items() if len(rows) > 1}
    for key, got in found.items():
        got.sort(key=lambda r: r["component"])
        x = np.array(list(whole[key].values()), float)
        covariance = np.atleast_2d(np.cov(x.T))
        total, variance = np.trace(covariance), np.array([r["variance"] for r in got])
        loadings = np.array([r["loadings"] for r in got])
        assert [r["component"] for r in got] == list(range(1, x.shape[1] + 1)) and (np.diff(variance) <= 0).all()
        assert np.allclose(loadings @ loadings.T, np.eye(len(got)), atol=1e-9)
        assert np.allclose(loadings.T * variance @ loadings, covariance, atol=1e-8 * total + 1e-30)
        if variance.any():
            assert np.allclose([r["share"] for r in got], variance / total)
        assert set(placed[key]) == set(whole[key])
        expected = (x - x.mean(axis=0)) @ loadings.T
        assert np.allclose([placed[key][i] for i in whole[key]], expected, atol=1e-9 * max(1, np.abs(x).max()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_matrices(spark, data_root, tmp_path, folder):
    data_dir, matrices = os.path.join(data_root, folder), {}
    found = M.matrix_principal_components(spark, data_dir, str(tmp_path))
    for r in M.matrix_rows(spark, data_dir).collect():
        matrices.setdefault(r["matrix_id"], {})[r["i"]] = r["vals"]
    assert found.columns == ["matrix_id", "component", "variance", "share", "loadings"]
    _check(matrices, found.collect(), spark.read.parquet(str(tmp_path / "coordinates")).collect())


def test_far_constant_and_broken_rows(spark):
    rng = np.random.default_rng(3)
    matrices = {1: dict(enumerate((1e6 + rng.normal(size=(9000, 3)) * [1, 5, 0.1]).tolist())),
                2: {0: [0.1, 0.7], 1: [0.1, 0.7], 2: [0.1, 0.7]}, 3: {0: [1.0, 2.0], 1: [NAN, 1.0]},
                4: {0: [1.0, 2.0], 1: [INF, 1.0], 2: [None, 3.0], 3: [4.0, 4.0], 4: [2.0, -1.0]}, 5: {0: [3.0], 1: [5.0]}}
    rows = spark.createDataFrame([(k, i, v) for k, m in matrices.items() for i, v in m.items()],
                                 "matrix_id long, i long, vals array<double>").repartition(7)
    components = principal.principal_components(rows).persist()
    _check(matrices, components.collect(), principal.coordinates(rows, components).collect())
    constant = components.filter("matrix_id = 2").collect()
    assert [(r["variance"], r["share"]) for r in constant] == [(0.0, None)] * 2
    assert principal.principal_components(rows.limit(0)).count() == 0


def test_values_that_differ_only_in_case_get_columns_of_their_own(spark):
    rows = spark.createDataFrame([("a", "Private room", 1), ("a", "private room", 2), ("b", "PRIVATE  ROOM", 4), ("b", None, 8), ("c", "x.`y", 16)],
                                 "borough string, kind string, price int")
    grid = reshape.pivot_grid(rows, "borough", "kind", {"": F.sum("price"), "_n": F.count("price")}, {"": 0}, ["Private room"])
    assert grid.columns == ["borough", "private_room", "private_room_n", "private_room_2", "private_room_2_n",
                            "private_room_3", "private_room_3_n", "x_y", "x_y_n"]
    found = [(r["private_room"], r["private_room_2"], r["private_room_3"], r["x_y"]) for r in grid.orderBy("borough").collect()]
    assert found == [(1, 0, 2, 0), (0, 4, 0, 0), (0, 0, 0, 16)]
