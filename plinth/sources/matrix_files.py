"""Matrix files: delimited text shards and NumPy binary arrays, both ways.

Text export writes one folder per matrix (``matrix_id=<id>``) of text lines ``i<sep>v0<sep>v1...``
so each line carries its own row index and shards can be read back in any order. Binary
export writes ``.npy`` (one array) or ``.npz`` (an archive of the rows and their row indexes)
files, one per block of rows, from the executors into shared storage. Binary import reads a
folder of such files (from any writer) with one matrix per file; an archive contributes its
first array.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.sources import files

TEXT_SEPARATORS = {"csv": ",", "txt": " "}
BINARY_FORMATS = ("npy", "npz")

MATRIX_ROW_SCHEMA = "file string, i bigint, vals array<double>"


def _require_path(path: str | None) -> str:
    if not path:
        raise ValueError("an output path is required")
    return path


def export_text(rows: DataFrame, path: str | None, fmt: str = "csv") -> str:
    """Write every matrix ``(matrix_id, i, vals)`` as delimited text under ``path``.

    ``fmt`` is 'csv' (comma) or 'txt' (space); NaN is written as ``nan``. The folder is
    replaced as a whole, so a rerun or a retried task never leaves duplicate lines.
    """
    if fmt not in TEXT_SEPARATORS:
        raise ValueError(f"unknown text format {fmt!r}; use 'csv' or 'txt'")
    out = _require_path(path)
    sep = TEXT_SEPARATORS[fmt]
    as_text = F.transform("vals", lambda x: F.when(F.isnan(x), F.lit("nan"))
                          .otherwise(x.cast(T.StringType())))
    line = F.concat_ws(sep, F.col("i").cast(T.StringType()), F.array_join(as_text, sep))
    line = F.when(F.size("vals") > 0, line).otherwise(F.col("i").cast(T.StringType()))
    (rows.select("matrix_id", line.alias("value"))
     .write.mode("overwrite").partitionBy("matrix_id").text(out))
    return out


def import_text(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read matrices written by :func:`export_text` back into ``(matrix_id, i, vals)``."""
    if fmt not in TEXT_SEPARATORS:
        raise ValueError(f"unknown text format {fmt!r}; use 'csv' or 'txt'")
    sep = TEXT_SEPARATORS[fmt]
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), "," if sep == "," else " ")
    values = F.slice(parts, 2, F.size(parts) - 1)
    return lines.select(
        F.col("matrix_id").cast(T.LongType()).alias("matrix_id"),
        F.get(parts, 0).cast(T.LongType()).alias("i"),
        F.transform(values, lambda x: x.cast(T.DoubleType())).alias("vals"))


def _writer(base: str, fmt: str, block_rows: int):
    def write_block(pdf: pd.DataFrame) -> pd.DataFrame:
        from pyarrow import fs as pafs

        pdf = pdf.sort_values("i")
        matrix_id = int(pdf["matrix_id"].iloc[0])
        first = int(pdf["i"].iloc[0])
        data = np.array([np.asarray(v, dtype=np.float64) for v in pdf["vals"]])
        buf = io.BytesIO()
        if fmt == "npy":
            np.save(buf, data, allow_pickle=False)
        else:
            np.savez(buf, vals=data, i=pdf["i"].to_numpy(dtype=np.int64))
        filesystem, root = pafs.FileSystem.from_uri(base)
        folder = f"{root.rstrip('/')}/matrix-{matrix_id}"
        filesystem.create_dir(folder, recursive=True)
        name = f"{folder}/rows-{first:012d}.{fmt}"
        # Written under a name of its own, then moved into place: a retried or speculative
        # attempt replaces the file whole and readers never see a partial one.
        partial = f"{folder}/.rows-{first:012d}.{uuid.uuid4().hex}.partial"
        with filesystem.open_output_stream(partial) as stream:
            stream.write(buf.getvalue())
        filesystem.move(partial, name)
        return pd.DataFrame({"matrix_id": [matrix_id], "file": [name], "rows": [len(pdf)]})

    return write_block


def export_binary(rows: DataFrame, path: str | None, fmt: str = "npy",
                  block_rows: int = 100_000) -> DataFrame:
    """Write every matrix as NumPy files, one per block of ``block_rows`` rows.

    Blocks are written by the executors (one pandas group per block, so no task ever holds
    more than one block), each to a fixed name ``matrix-<id>/rows-<first row>.<fmt>``; a
    retried task replaces its own file. Returns one row per file written. ``path`` must be
    storage that every executor can reach (a URI such as ``hdfs://`` or a shared mount).
    """
    if fmt not in BINARY_FORMATS:
        raise ValueError(f"unknown binary format {fmt!r}; use 'npy' or 'npz'")
    base = files.qualified(rows.sparkSession, _require_path(path))
    block = (F.col("i") / F.lit(block_rows)).cast(T.LongType())
    written = (rows.withColumn("__block", block)
               .groupBy("matrix_id", "__block")
               .applyInPandas(_writer(base, fmt, block_rows),
                              "matrix_id bigint, file string, rows bigint"))
    return written


def _read_arrays(batches: Iterator) -> Iterator:
    import pyarrow as pa

    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        for path, content in zip(paths, contents):
            buf = io.BytesIO(content)
            if path.endswith(".npz"):
                with np.load(buf, allow_pickle=False) as archive:
                    data = archive[archive.files[0]]
            else:
                data = np.load(buf, allow_pickle=False)
            data = np.asarray(data, dtype=np.float64)
            if data.ndim == 1:
                data = data.reshape(-1, 1)
            if data.ndim != 2:
                raise ValueError(f"{path}: only one- and two-dimensional arrays are supported")
            rows, cols = data.shape
            block = re.search(r"/rows-(\d{12})\.np[yz]$", path)
            first = int(block[1]) if block else 0
            offsets = pa.array(np.arange(rows + 1, dtype=np.int32) * cols)
            # Built from the raw buffer, so NaN stays NaN rather than becoming NULL.
            vals = pa.ListArray.from_arrays(offsets, pa.array(data.reshape(-1)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * rows, pa.string()), pa.array(first + np.arange(rows, dtype=np.int64)),
                 vals], names=["file", "i", "vals"])


def import_binary(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder (searched recursively) of ``.npy`` / ``.npz`` files as matrix rows.

    One matrix per file: ``(file, i, vals)``. A 1-D array is a column vector. Rows
    count from 0, or from the first row that an exported block has in its file's name. Files are read
    in parallel, one whole file per row of the binary source, so each file must fit in an
    executor's memory.
    """
    arrays = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.np[yz]").load(path).select("path", "content"))
    return arrays.mapInArrow(_read_arrays, MATRIX_ROW_SCHEMA)
