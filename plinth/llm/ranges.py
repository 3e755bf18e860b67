"""Cutting a table into ranges of a key, in the same places on every run."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys sampled for each range; ranges then differ in size by about a quarter.
KEYS_PER_RANGE = 16
#: More ranges than this are never made, so at most a quarter of a million keys are collected.
MOST_RANGES = 2**14


def split_keys(df: DataFrame, key: str, ranges: int) -> list[int]:
    """At most ``ranges - 1`` values of the integer column ``key`` that cut it into even ranges.

    The sample behind them is chosen by a hash of the key, so equal tables give equal ranges
    however they are partitioned. Only sampled keys reach the driver.
    """
    ranges = min(ranges, MOST_RANGES)
    if ranges <= 1:
        return []
    sample = (df.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("k")).distinct()
              .orderBy(F.xxhash64("k"), "k").limit(ranges * KEYS_PER_RANGE))
    keys = sorted(row.k for row in sample.collect())
    step = max(1.0, len(keys) / ranges)
    return sorted({keys[math.ceil(i * step) - 1] for i in range(1, ranges) if math.ceil(i * step) < len(keys)})


def range_of(key: Column, splits: list[int]) -> Column:
    """Which range a key lies in: 0 up to and including the first split, and so on."""
    if not splits:
        return F.lit(0)
    bounds = np.array(splits, np.int64)

    @F.pandas_udf("int")
    def find(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(np.int64), side="left"))

    return find(key)


def on_split(key: Column, splits: list[int]) -> Column:
    """Whether a key is one of the splits."""
    if not splits:
        return F.lit(False)
    bounds = np.array(splits, np.int64)

    @F.pandas_udf("boolean")
    def found(keys: pd.Series) -> pd.Series:
        return pd.Series(np.isin(keys.to_numpy(np.int64), bounds))

    return found(key)
