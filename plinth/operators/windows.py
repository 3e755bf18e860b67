"""Ranks, running offsets and rolling means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.operators.ordered import rolling_mean, running_sum


def rank_in_group(df: DataFrame, group_col: str, value: str, descending: bool = True,
                  nulls_first: bool = True, rank_col: str = "rank") -> DataFrame:
    """SQL ``rank()`` of each row within its group (ties share a rank and leave a gap).

    The rank is 1 + the number of rows of the group ordered strictly before the row. Rows are
    first counted per (group, value), a running sum over those counts gives each value's
    rank, and the ranks are joined back, so a group with many rows is never sorted in one
    task and the join key is the (group, value) pair rather than the group alone.
    """
    v = F.col(value)
    if descending:
        order = v.desc_nulls_first() if nulls_first else v.desc_nulls_last()
    else:
        order = v.asc_nulls_first() if nulls_first else v.asc_nulls_last()
    counts = df.groupBy(group_col, value).agg(F.count(F.lit(1)).alias("__n"))
    ranked = running_sum(counts, [group_col], [order], F.col("__n"), "__through")
    ranks = ranked.select(F.col(group_col).alias("__g"), F.col(value).alias("__v"),
                          (F.col("__through") - F.col("__n") + F.lit(1))
                          .cast(T.IntegerType()).alias(rank_col))
    joined = df.join(ranks, df[group_col].eqNullSafe(ranks["__g"])
                     & df[value].eqNullSafe(ranks["__v"]))
    return joined.select(*[df[c] for c in df.columns], ranks[rank_col])


def stack_offsets(totals: DataFrame, group_col: str, order_col: str, value: str,
                  out: str = "stack_offset") -> DataFrame:
    """Per group, the sum of ``value`` over rows that sort before each row (0 for the first)."""
    w = Window.partitionBy(group_col).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn(out, F.coalesce(F.sum(value).over(w), F.lit(0)).cast(T.LongType()))


def group_rolling_mean(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                       value: str, rows: int = 30, out: str = "rolling_avg") -> DataFrame:
    """Mean of ``value`` over each row and up to ``rows - 1`` earlier rows of its group."""
    return rolling_mean(df, group_cols, order, value, rows, out)
