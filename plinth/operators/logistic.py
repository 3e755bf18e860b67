"""Penalised logistic regression on categories."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Combinations of values that the fit takes in at most; beyond that the columns hold no categories.
MOST_CELLS = 200_000
WEIGHTS_SCHEMA = "column_name string, value string, weight double"


def fit_weights(rows: DataFrame, outcome: str, columns: Sequence[str], penalty: float = 1.0) -> DataFrame:
    """The weight of every value of ``columns``, and of a constant, for the chance that ``outcome`` is 1.

    The weights minimise the negative log-likelihood plus half of ``penalty`` times the sum of their
    squares, the constant's included; exactly one set does. Rows alike in ``columns`` shrink to one
    count before Newton's method runs on the driver, so its work doesn't grow with the table. A missing
    value has no weight; rows without an outcome are left out. Returns ``column_name`` (NULL for the
    constant), ``value`` and ``weight``.
    """
    values = [F.col(c).cast("string").alias(c) for c in columns]
    cells = (rows.filter(F.col(outcome).isNotNull()).groupBy(*values)
             .agg(F.count(F.lit(1)).alias("__n"), F.sum(outcome).alias("__ones")).limit(MOST_CELLS + 1).collect())
    if len(cells) > MOST_CELLS:
        raise ValueError(f"{', '.join(columns)} have over {MOST_CELLS} combinations of values; group them first")
    names = [(None, None)] + sorted({(c, cell[c]) for cell in cells for c in columns if cell[c] is not None})
    place = {name: i for i, name in enumerate(names)}
    x = np.zeros((len(cells), len(names)))
    x[:, 0] = 1
    for row, cell in enumerate(cells):
        for c in columns:
            if cell[c] is not None:
                x[row, place[c, cell[c]]] = 1
    n, ones = (np.array([cell[c] for cell in cells], float) for c in ("__n", "__ones"))

    def loss(w: np.ndarray) -> float:
        s = x @ w
        return float((n * np.logaddexp(0, s) - ones * s).sum() + penalty * w @ w / 2)

    weights = np.zeros(len(names))
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ weights)))
        slope = x.T @ (n * p - ones) + penalty * weights
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(names)), slope)
        size = 1.0
        while loss(weights - size * step) > loss(weights) and size > 1e-9:
            size /= 2
        weights = weights - size * step
        if np.abs(step).max() < 1e-12:
            break
    return rows.sparkSession.createDataFrame([(c, v, float(w)) for (c, v), w in zip(names, weights)], WEIGHTS_SCHEMA)


def probability(weights: DataFrame) -> Column:
    """The chance of the outcome by fitted weights, for any table with their columns.

    Values that the fit didn't see count as missing. The weights, one a value, become part of the plan.
    """
    total, maps = F.lit(0.0), {}
    for row in weights.collect():
        if row["column_name"] is None:
            total = total + F.lit(row["weight"])
        else:
            maps.setdefault(row["column_name"], []).extend([F.lit(row["value"]), F.lit(row["weight"])])
    for column, pairs in sorted(maps.items()):
        total = total + F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(column).cast("string")), F.lit(0.0))
    return 1 / (1 + F.exp(-total))
