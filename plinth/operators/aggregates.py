"""Grouped and whole-table aggregates.

All of these aggregate map-side first (partial aggregation), so a hot key is reduced inside
each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.functions.scalars import nan_to_null


def _revenue(quantity: str = "quantity", price: str = "price") -> Column:
    return F.col(quantity) * nan_to_null(F.col(price))


def total_revenue(df: DataFrame, quantity: str = "quantity", price: str = "price") -> DataFrame:
    """One row: sum of quantity * price over rows with a known price; 0.0 when none."""
    return df.agg(F.coalesce(F.sum(_revenue(quantity, price)), F.lit(0.0)).alias("total_revenue"))


def unique_count(df: DataFrame, column: str, out: str) -> DataFrame:
    """One row: exact number of distinct non-NULL values."""
    return df.agg(F.count_distinct(F.col(column)).alias(out))


def approx_unique_count(df: DataFrame, column: str, out: str, rsd: float = 0.01) -> DataFrame:
    """One row: HyperLogLog++ estimate of the distinct non-NULL values (relative error ``rsd``)."""
    return df.agg(F.approx_count_distinct(F.col(column), rsd).alias(out))


def count_per_key(df: DataFrame, key: str, out: str) -> DataFrame:
    """Rows per key value, as a 64-bit count."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def compare_periods(df: DataFrame, ts_column: str, period_one: tuple[str, str],
                    period_two: tuple[str, str],
                    comparator: Callable[[Column, Column], Column],
                    quantity: str = "quantity", price: str = "price") -> DataFrame:
    """Revenue of two closed periods (which may overlap) in one scan, and comparator(r1, r2).

    The comparator works on Columns and must produce a boolean column; anything else is a
    TypeError raised before any job runs.
    """
    ts = F.col(ts_column)

    def revenue_in(period: tuple[str, str]) -> Column:
        lo = F.lit(period[0]).cast(T.TimestampNTZType())
        hi = F.lit(period[1]).cast(T.TimestampNTZType())
        inside = (ts >= lo) & (ts <= hi)
        return F.coalesce(F.sum(F.when(inside, _revenue(quantity, price))), F.lit(0.0))

    sums = df.agg(revenue_in(period_one).alias("revenue_one"),
                  revenue_in(period_two).alias("revenue_two"))
    result = comparator(F.col("revenue_one"), F.col("revenue_two"))
    if not isinstance(result, Column):
        raise TypeError("comparator must return a boolean Column")
    out = sums.select("revenue_one", "revenue_two", result.alias("result"))
    if not isinstance(out.schema["result"].dataType, T.BooleanType):
        raise TypeError("comparator must produce a boolean result")
    return out


COMPARATORS: Mapping[str, Callable[[Column, Column], Column]] = {
    "less": lambda a, b: a < b,
    "less or equal": lambda a, b: a <= b,
    "equal": lambda a, b: a == b,
    "greater or equal": lambda a, b: a >= b,
    "greater": lambda a, b: a > b,
}


def value_counts(df: DataFrame, key: str, out: str = "num_listings") -> DataFrame:
    """Rows per value of ``key`` (NULL is its own value), largest first, ties by value."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias(out))
            .orderBy(F.col(out).desc(), F.col(key).asc_nulls_first()))


def grouped_means(df: DataFrame, keys: Sequence[str], values: Mapping[str, str],
                  drop_null_keys: bool = False) -> DataFrame:
    """Mean of each value column per group; ``values`` maps output name -> input column."""
    src = df.dropna(subset=list(keys)) if drop_null_keys else df
    return src.groupBy(*keys).agg(*[F.avg(c).alias(name) for name, c in values.items()])


def rank_groups(df: DataFrame, key: str = "neighbourhood_group", value: str = "price",
                drop_null_keys: bool = True) -> DataFrame:
    """Per group: row count and mean value, largest count first, then lowest mean."""
    src = df.filter(F.col(key).isNotNull()) if drop_null_keys else df
    return (src.groupBy(key)
            .agg(F.count(F.lit(1)).alias("total_listings"), F.avg(value).alias("average_price"))
            .orderBy(F.col("total_listings").desc(), F.col("average_price").asc_nulls_last(),
                     F.col(key).asc_nulls_first()))


def rate_by_group(df: DataFrame, keys: Sequence[str], flag: str = "Survived",
                  out: str = "SurvivalRate") -> DataFrame:
    """Per group, 100 times the mean of a 0/1 flag."""
    return df.groupBy(*keys).agg((F.avg(flag) * F.lit(100.0)).alias(out))
