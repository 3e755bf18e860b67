"""Matrix jobs: reference SQL on the data folders, NumPy on small matrices built here."""

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from plinth.plans import matrices as M
from plinth.sources import matrix_files
from tests.oracle import assert_same_rows

CASES = {
    "matrix_transpose": M.MATRIX_TRANSPOSE_SQL,
    "matrix_reshape": M.MATRIX_RESHAPE_SQL,
    "matrix_split": M.MATRIX_SPLIT_SQL,
    "matrix_concat": M.MATRIX_CONCAT_SQL,
    "matrix_axis_sums": M.MATRIX_AXIS_SUMS_SQL,
    "matrix_axis_means": M.MATRIX_AXIS_MEANS_SQL,
    "matrix_axis_medians": M.MATRIX_AXIS_MEDIANS_SQL,
    "matrix_axis_std": M.MATRIX_AXIS_STD_SQL,
    "matrix_axis_reduce": M.MATRIX_AXIS_REDUCE_SQL,
    "matrix_slice": M.MATRIX_SLICE_SQL,
    "matrix_element": M.MATRIX_ELEMENT_SQL,
    "matrix_scalar_ops": M.MATRIX_SCALAR_OPS_SQL,
    "matrix_range_fill": M.MATRIX_RANGE_FILL_SQL,
    "matrix_text_export": M.MATRIX_TEXT_EXPORT_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(getattr(M, name)(spark, data_dir), data_dir, CASES[name])


def _table(spark, matrices):
    rows = [(mid, i, [float(x) for x in row]) for mid, arr in matrices.items()
            for i, row in enumerate(np.asarray(arr, dtype=float))]
    return spark.createDataFrame(rows, "matrix_id bigint, i bigint, vals array<double>")


def _dense(df, key=None):
    rows = sorted((r["i"], list(r["vals"])) for r in df.collect())
    return np.array([v for _, v in rows])


def test_text_and_binary_round_trips(spark):
    # Made-up matrices with a NaN and awkward decimals.
    mats = {1: [[0.1, float("nan"), -2.5e-7], [1e300, 3.0, -0.0]], 2: [[5.0], [6.0], [7.0]]}
    df = _table(spark, mats)
    scratch = tempfile.mkdtemp(prefix="matrix-files-")
    for fmt in ("csv", "txt"):
        path = os.path.join(scratch, fmt)
        matrix_files.export_text(df, path, fmt)
        matrix_files.export_text(df, path, fmt)  # a rerun replaces, never duplicates
        back = matrix_files.import_text(spark, path, fmt)
        assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))
    with pytest.raises(ValueError):
        matrix_files.export_text(df, os.path.join(scratch, "x"), "json")
    with pytest.raises(ValueError):
        matrix_files.export_text(df, None, "csv")
    for fmt in ("npy", "npz"):
        path = os.path.join(scratch, "bin-" + fmt)
        written = matrix_files.export_binary(df, path, fmt).collect()
        assert len(written) == 2
        back = matrix_files.import_binary(spark, path)
        mid = F.regexp_extract("file", r"matrix-([0-9]+)/", 1).cast("bigint")
        got = back.select(mid.alias("matrix_id"), "i", "vals")
        assert sorted(map(str, got.collect())) == sorted(map(str, df.collect()))
    blocks = matrix_files.export_binary(df, os.path.join(scratch, "blocks"), "npy", 2).collect()
    assert sorted(r["rows"] for r in blocks) == [1, 2, 2]


def test_blocks_of_an_exported_matrix_keep_their_row_numbers(spark, tmp_path):
    rows = spark.createDataFrame([(1, i, [float(i)]) for i in range(6)], "matrix_id long, i long, vals array<double>")
    matrix_files.export_binary(rows, str(tmp_path / "blocks"), block_rows=3).collect()
    back = matrix_files.import_binary(spark, str(tmp_path / "blocks")).collect()
    assert sorted((r["i"], list(r["vals"])) for r in back) == [(i, [float(i)]) for i in range(6)]
