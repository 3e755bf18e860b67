"""Principal components of stored matrices: rows are observations, columns are variables.

A matrix's rows are never gathered. Every task reduces the rows it holds to their number, means
and centred products; these are merged one covariance row at a time, so only the finished
covariance matrix of one matrix (columns x columns) has to fit in a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements of centred products that a task holds before it passes them on.
HELD = 1 << 22
# Rows of a matrix whose coordinates are computed together.
BLOCK = 4096

_MOMENTS = "matrix_id long, j int, n long, means array<double>, products array<double>"
_COMPONENTS = "matrix_id long, component int, variance double, share double, loadings array<double>, means array<double>"
_COORDINATES = "matrix_id long, i long, vals array<double>"


def _nothing(schema: str) -> pd.DataFrame:
    return pd.DataFrame(columns=[column.split()[0] for column in schema.split(", ")], dtype=object)


def complete_rows(rows: DataFrame) -> DataFrame:
    """Rows without a NULL, NaN or infinite element."""
    finite = F.forall("vals", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return rows.filter((F.size("vals") > 0) & finite)


def _merge(a: tuple, b: tuple) -> tuple:
    """Number, means and centred products of two sets of rows together.

    The products may be some rows of the whole matrix, ``at`` being their places.
    """
    (n, means, products, at), (m, others, more, _) = a, b
    apart = others - means
    return (n + m, means + apart * (m / (n + m)),
            products + more + np.outer(apart[at], apart) * (n * m / (n + m)), at)


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: dict[int, tuple] = {}
    elements = 0

    def passed_on() -> Iterator[pd.DataFrame]:
        for key, (n, means, products, at) in held.items():
            yield pd.DataFrame({"matrix_id": key, "j": at, "n": n, "means": [means] * len(at), "products": list(products)})
        held.clear()

    for batch in batches:
        for key, vals in batch.groupby("matrix_id")["vals"]:
            x = np.stack(vals.to_numpy())
            # Taking off a row first keeps constant columns exactly constant.
            away = x - x[0]
            means = away.mean(axis=0)
            away -= means
            part = (len(x), x[0] + means, away.T @ away, np.arange(x.shape[1]))
            elements += 0 if key in held else part[2].size
            held[key] = _merge(held[key], part) if key in held else part
            if elements > HELD:
                yield from passed_on()
                elements = 0
    yield from passed_on()


def _merge_row(parts: pd.DataFrame) -> pd.DataFrame:
    at = parts["j"].to_numpy()[:1]
    total = None
    for n, means, products in zip(parts["n"], parts["means"], parts["products"]):
        part = (n, np.asarray(means), np.asarray(products)[None], at)
        total = part if total is None else _merge(total, part)
    return pd.DataFrame({"matrix_id": parts["matrix_id"].iloc[:1].to_numpy(), "j": at, "n": total[0], "means": [total[1]], "products": [total[2][0]]})


def _decompose(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("j")
    n, means = int(rows["n"].iloc[0]), rows["means"].iloc[0]
    if n < 2:
        return _nothing(_COMPONENTS)
    covariance = np.stack(rows["products"].to_numpy()) / (n - 1)
    variance, loadings = np.linalg.eigh((covariance + covariance.T) / 2)
    variance, loadings = variance[::-1], loadings[:, ::-1]
    total = variance.sum()
    variance = np.where(variance < total * 1e-9, 0.0, variance)
    return pd.DataFrame({"matrix_id": rows["matrix_id"].iloc[0], "component": np.arange(1, len(variance) + 1), "variance": variance,
                         "share": variance / total if total > 0 else None, "loadings": list(loadings.T), "means": [means] * len(variance)})


def principal_components(rows: DataFrame) -> DataFrame:
    """One row per matrix and component, numbered from 1 by falling ``variance``.

    ``share`` is the variance's part of the total, NULL if every column is constant; ``loadings``
    is the component's unit vector; ``means`` are the columns' means. Variances below a billionth
    of their sum are 0. Rows with a NULL, NaN or infinite element are left out, as are matrices with
    fewer than two others.
    """
    parts = complete_rows(rows).select("matrix_id", "vals").mapInPandas(_moments, _MOMENTS)
    return (parts.groupBy("matrix_id", "j").applyInPandas(_merge_row, _MOMENTS)
            .groupBy("matrix_id").applyInPandas(_decompose, _COMPONENTS))


def coordinates(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Every complete row expressed in its matrix's components: ``matrix_id, i, vals``.

    Rows are taken in blocks, each of which receives the components once.
    """
    def express(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if block.empty or found.empty:
            return _nothing(_COORDINATES)
        found = found.sort_values("component")
        away = np.stack(block["vals"].to_numpy()) - found["means"].iloc[0]
        return pd.DataFrame({"matrix_id": block["matrix_id"], "i": block["i"], "vals": list(away @ np.stack(found["loadings"].to_numpy()).T)})

    blocks = complete_rows(rows).select("matrix_id", "i", "vals", F.floor(F.col("i") / BLOCK).alias("block"))
    asked = (blocks.select("matrix_id", "block").distinct()
             .join(components.select("matrix_id", "component", "loadings", "means"), "matrix_id")
             .withColumnsRenamed({"matrix_id": "asking", "block": "asked"}))
    return (blocks.groupBy("matrix_id", "block").cogroup(asked.groupBy("asking", "asked"))
            .applyInPandas(express, _COORDINATES))
