"""Embeddings as vectors of whole numbers, so that sums and products of them are exact."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def usual_length(vectors: DataFrame) -> int | None:
    """The most frequent length of ``embedding``, the shorter of equally frequent ones; None without any."""
    found = (vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("length")).count()
             .orderBy(F.desc("count"), "length").first())
    return found and found["length"]


def whole_vectors(vectors: DataFrame, scale: int, length: int, keep: Sequence[str] = ("vec_id",)) -> DataFrame:
    """The columns ``keep`` and ``x``, the floors of ``embedding``'s entries times ``scale``, as one binary value.

    They have 16 bits each if all of the vector's fit, and 64 bits otherwise. Left out are vectors that are
    null, of another length, or with an entry that is null or not finite.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
            sound = np.isfinite(found).all(axis=1)
            x = np.floor(found[sound] * scale).astype("<i8")
            short = (np.abs(x) < 2**15).all(axis=1).tolist()
            packed = [(row.astype("<i2") if s else row).tobytes() for row, s in zip(x, short)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).filter(pa.array(sound)) for c in keep), pa.array(packed, pa.binary())], [*keep, "x"])

    rows = vectors.select(*keep, "embedding").where(F.size("embedding") == length)
    schema = T.StructType([*vectors.select(*keep).schema, T.StructField("x", T.BinaryType())])
    return rows.where(F.forall("embedding", lambda c: c.isNotNull())).mapInArrow(run, schema)


def unpack(packed: Sequence[bytes], length: int) -> np.ndarray:
    """A row of 64-bit integers for each packed vector."""
    if any(len(row) > 2 * length for row in packed):
        return np.stack([np.frombuffer(row, "<i8" if len(row) > 2 * length else "<i2").astype(np.int64) for row in packed])
    return np.frombuffer(b"".join(packed), "<i2").reshape(-1, length).astype(np.int64)
