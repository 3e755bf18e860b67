"""Matrix jobs over ``matrix_rows`` (``matrix_id``, zero-based row ``i``, row values ``vals``).

Jobs that act on every stored matrix at once keep row-wise work inside rows and aggregate
column-wise work over cells; jobs on one chosen matrix (reshape, split, concatenate) check its
shape first and fail before running if the request does not fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators import matrix as X
from plinth.operators import principal
from plinth.session import scratch_path
from plinth.sources import matrix_files
from plinth.sources.tables import read_table


def matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored matrices, one row per matrix row."""
    return read_table(spark, data_dir, "matrix_rows").select("matrix_id", "i", "vals")


def one_matrix(spark: SparkSession, data_dir: str, matrix_id: int) -> DataFrame:
    """The rows ``(i, vals)`` of one stored matrix."""
    return matrix_rows(spark, data_dir).filter(F.col("matrix_id") == matrix_id).select("i", "vals")


# Cells of every stored matrix, for the reference SQL below.
_CELLS = """WITH cells AS (SELECT matrix_id, i, unnest(generate_series(0, len(vals) - 1)) AS j,
                      unnest(vals) AS v FROM matrix_rows)
"""


def _nan_guard(agg: str) -> str:
    return f"CASE WHEN bool_or(isnan(v)) THEN 'NaN'::DOUBLE ELSE {agg} END"


def _summary_sql(agg: str) -> str:
    return _CELLS + f"""
SELECT matrix_id, 'all' AS axis, 0::BIGINT AS idx, ({agg})::DOUBLE AS value FROM cells GROUP BY matrix_id
UNION ALL SELECT matrix_id, '0', j::BIGINT, ({agg})::DOUBLE FROM cells GROUP BY matrix_id, j
UNION ALL SELECT matrix_id, '1', i::BIGINT, ({agg})::DOUBLE FROM cells GROUP BY matrix_id, i"""


MATRIX_TRANSPOSE_SQL = _CELLS + """
SELECT matrix_id, j::BIGINT AS i, list(v ORDER BY i) AS vals FROM cells GROUP BY matrix_id, j"""


def matrix_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored matrix transposed."""
    return X.transpose(matrix_rows(spark, data_dir)).select("matrix_id", "i", "vals")


# Matrix 1 read in row-major order and cut into 2 rows.
MATRIX_RESHAPE_SQL = """
WITH cells AS (SELECT i, unnest(generate_series(0, len(vals) - 1)) AS j, unnest(vals) AS v,
                      len(vals) AS c FROM matrix_rows WHERE matrix_id = 1),
total AS (SELECT count(*) AS n FROM cells)
SELECT ((i * c + j) // (n // 2))::BIGINT AS i, list(v ORDER BY i * c + j) AS vals
FROM cells, total GROUP BY 1"""


def matrix_reshape(spark: SparkSession, data_dir: str, matrix_id: int = 1,
                   shape: tuple[int, int] = (2, -1)) -> DataFrame:
    """One matrix reshaped in row-major order (one dimension may be -1)."""
    return X.reshape(one_matrix(spark, data_dir, matrix_id), shape).select("i", "vals")


# Matrix 1 cut into 2 equal parts along its columns.
MATRIX_SPLIT_SQL = """
WITH cells AS (SELECT i, unnest(generate_series(0, len(vals) - 1)) AS j, unnest(vals) AS v,
                      len(vals) AS c FROM matrix_rows WHERE matrix_id = 1)
SELECT (j // (c // 2))::INTEGER AS part, i, list(v ORDER BY j) AS vals FROM cells GROUP BY 1, 2"""


def matrix_split(spark: SparkSession, data_dir: str, matrix_id: int = 1, n: int = 2,
                 axis: int = 1) -> DataFrame:
    """One matrix cut into n equal parts along an axis."""
    return X.split(one_matrix(spark, data_dir, matrix_id), n, axis)


# Matrix 1 stacked on top of itself.
MATRIX_CONCAT_SQL = """
SELECT i, vals FROM matrix_rows WHERE matrix_id = 1
UNION ALL SELECT i + (SELECT count(*) FROM matrix_rows WHERE matrix_id = 1), vals
FROM matrix_rows WHERE matrix_id = 1"""


def matrix_concat(spark: SparkSession, data_dir: str, a: int = 1, b: int = 1,
                  axis: int = 0) -> DataFrame:
    """Two matrices joined along an axis (rows stacked for 0, columns appended for 1)."""
    return X.concat(one_matrix(spark, data_dir, a), one_matrix(spark, data_dir, b), axis)


MATRIX_AXIS_SUMS_SQL = _summary_sql("sum(v)")
MATRIX_AXIS_MEANS_SQL = _summary_sql("avg(v)")
MATRIX_AXIS_MEDIANS_SQL = _summary_sql(_nan_guard("median(v)"))
MATRIX_AXIS_STD_SQL = _summary_sql(_nan_guard("stddev_pop(v)"))


def matrix_axis_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of each matrix overall ('all'), per column ('0') and per row ('1')."""
    return X.summarize(matrix_rows(spark, data_dir), "sum")


def matrix_axis_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each matrix overall, per column and per row."""
    return X.summarize(matrix_rows(spark, data_dir), "mean")


def matrix_axis_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of each matrix overall, per column and per row."""
    return X.summarize(matrix_rows(spark, data_dir), "median")


def matrix_axis_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population standard deviation of each matrix overall, per column and per row."""
    return X.summarize(matrix_rows(spark, data_dir), "std")


MATRIX_AXIS_REDUCE_SQL = _CELLS + f"""
SELECT matrix_id, j::BIGINT AS idx, ({_nan_guard('max(v)')})::DOUBLE AS value FROM cells GROUP BY matrix_id, j"""


def matrix_axis_reduce(spark: SparkSession, data_dir: str, aggregate="maximum",
                       axis: int = 0) -> DataFrame:
    """A chosen aggregate (maximum, minimum, sum, mean, product, or a function) along an axis."""
    return X.reduce_axis(matrix_rows(spark, data_dir), aggregate, axis)


MATRIX_SLICE_SQL = """
SELECT matrix_id, i - 0 AS i, vals[1:2] AS vals FROM matrix_rows
WHERE i >= 0 AND i < 2 AND len(vals[1:2]) > 0"""


def matrix_slice(spark: SparkSession, data_dir: str, rows: tuple[int, int] = (0, 2),
                 cols: tuple[int, int] = (0, 2)) -> DataFrame:
    """The half-open block rows [r0, r1) x columns [c0, c1) of every matrix."""
    return X.slice_block(matrix_rows(spark, data_dir), rows[0], rows[1], cols[0], cols[1])


MATRIX_ELEMENT_SQL = "SELECT matrix_id, vals[3] AS value FROM matrix_rows WHERE i = 0 AND len(vals) > 2"


def matrix_element(spark: SparkSession, data_dir: str, r: int = 0, c: int = 2) -> DataFrame:
    """The element at zero-based (r, c) of every matrix that has it."""
    return X.element(matrix_rows(spark, data_dir), r, c)


MATRIX_SCALAR_OPS_SQL = "SELECT matrix_id, i, list_transform(vals, lambda x: x + 5.0) AS vals FROM matrix_rows"


def matrix_scalar_ops(spark: SparkSession, data_dir: str, op: str = "add",
                      k: float = 5) -> DataFrame:
    """Every element of every matrix plus k ('add') or times k ('multiply')."""
    return X.scalar_op(matrix_rows(spark, data_dir), op, k)


MATRIX_RANGE_FILL_SQL = """
SELECT matrix_id, i, list_transform(range(len(vals)), lambda j: (i * len(vals) + j + 1)::DOUBLE) AS vals
FROM matrix_rows"""


def matrix_range_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stored matrix, one of the same shape holding 1, 2, 3, ... row by row."""
    return X.fill_range(matrix_rows(spark, data_dir))


def matrix_random_fill(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """For each stored matrix, one of the same shape holding random whole numbers 0-99."""
    return X.fill_random(matrix_rows(spark, data_dir), seed)


MATRIX_TEXT_EXPORT_SQL = "SELECT matrix_id, i, vals FROM matrix_rows"


def matrix_text_export(spark: SparkSession, data_dir: str, fmt: str = "csv",
                       output_path: str | None = None) -> DataFrame:
    """Write every matrix as delimited text (a folder per matrix) and read it back."""
    if fmt not in matrix_files.TEXT_SEPARATORS:
        raise ValueError(f"unknown text format {fmt!r}; use 'csv' or 'txt'")
    path = output_path or scratch_path(spark, "matrix_text")
    matrix_files.export_text(matrix_rows(spark, data_dir), path, fmt)
    return matrix_files.import_text(spark, path, fmt)


def matrix_principal_components(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """How much of each matrix's variation its principal components hold, and their directions.

    Every complete row's coordinates on them are written to ``coordinates`` under ``output_path``,
    next to the ``components`` themselves.
    """
    out = output_path or scratch_path(spark, "principal_components")
    rows = matrix_rows(spark, data_dir)
    principal.principal_components(rows).write.mode("overwrite").parquet(f"{out}/components")
    components = spark.read.parquet(f"{out}/components")
    principal.coordinates(rows, components).write.mode("overwrite").parquet(f"{out}/coordinates")
    return components.drop("means")
