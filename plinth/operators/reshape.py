"""Pivots, unpivots and monthly time series."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The room types every listings grid has a column for, whether or not they occur.
STANDARD_ROOM_TYPES = ["Entire home/apt", "Private room", "Shared room"]


def column_label(value: str) -> str:
    """Lower-case ``value`` and turn each run of characters other than (Unicode) letters and
    digits into one '_'."""
    return re.sub(r"(?:[^\w]|_)+", "_", value.lower())


def pivot_grid(df: DataFrame, row_key: str, col_key: str,
               cells: Mapping[str, Column], fill: Mapping[str, object] | None = None,
               always: Sequence[str] = ()) -> DataFrame:
    """Aggregate per (row_key, col_key) and spread col_key values into columns.

    ``cells`` maps a suffix ("" for a single cell) to an aggregate expression; the column for
    value ``v`` and suffix ``s`` is ``column_label(v) + s``. Values in ``always`` get columns
    even when absent. Of values with equal labels (``Private room``, ``private room``) the first
    keeps the label, the next ones get ``_2``, ``_3`` and so on. NULL row keys are dropped; rows whose col_key is NULL still make their
    row key appear. Finding the other column values runs one small distinct-values job.
    """
    src = df.filter(F.col(row_key).isNotNull())
    found = [r[0] for r in src.filter(F.col(col_key).isNotNull())
             .select(col_key).distinct().collect()]
    values = list(dict.fromkeys([*always, *sorted(found)]))
    # Spark ignores case in column names, so columns are pivoted by number and named at the end.
    names, used = {}, set()
    for value in values:
        label, n = column_label(value), 1
        while label in used:
            n += 1
            label = f"{column_label(value)}_{n}"
        used.add(label)
        names[value] = label
    number = F.lit(None).cast("int")
    if values:
        number = F.create_map(*(F.lit(x) for pair in zip(values, range(len(values))) for x in pair))[F.col(col_key)]
    aggs = [expr.alias(f"cell{i}") for i, expr in enumerate(cells.values())]
    grouped = src.withColumn("__column", number).groupBy(row_key).pivot("__column", list(range(len(values)))).agg(*aggs)
    out = [F.col(row_key)]
    for at, value in enumerate(values):
        for i, suffix in enumerate(cells):
            col = F.col(f"`{at}_cell{i}`" if len(cells) > 1 else f"`{at}`")
            if fill and suffix in fill and fill[suffix] is not None:
                col = F.coalesce(col, F.lit(fill[suffix]))
            out.append(col.alias(names[value] + suffix))
    return grouped.select(*out)


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str],
         variable: str = "metrics", value: str = "value") -> DataFrame:
    """Long format: one row per input row and value column; NULL values stay as rows."""
    return df.unpivot(list(ids), list(values), variable, value)


def month_calendar(df: DataFrame, date_col: str, label: str) -> DataFrame:
    """Every month from the earliest to the latest date, labelled by its last day.

    Built from a one-row min/max aggregate exploded into a month sequence: no driver round
    trip, and its size is the number of months spanned.
    """
    bounds = df.agg(F.trunc(F.min(date_col), "month").alias("lo"),
                    F.trunc(F.max(date_col), "month").alias("hi"))
    months = F.explode(F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 MONTH")))
    return (bounds.filter(F.col("lo").isNotNull()).select(months.alias("__m"))
            .select(F.last_day("__m").alias(label)))


def monthly_series(df: DataFrame, date_col: str, aggs: Mapping[str, Column],
                   fill: Mapping[str, object] | None = None) -> DataFrame:
    """Aggregate rows per calendar month (labelled by month end), empty months included.

    Rows without a date drop out. ``fill`` gives values for empty months (default NULL).
    """
    dated = df.filter(F.col(date_col).isNotNull())
    per_month = (dated.groupBy(F.last_day(date_col).alias(date_col))
                 .agg(*[expr.alias(name) for name, expr in aggs.items()]))
    calendar = month_calendar(dated, date_col, date_col)
    out = calendar.join(per_month, date_col, "left")
    cols = [F.col(date_col)]
    for name in aggs:
        c = F.col(name)
        if fill and name in fill:
            c = F.coalesce(c, F.lit(fill[name]))
        cols.append(c.alias(name))
    return out.select(*cols)


def to_date_column(df: DataFrame, column: str) -> DataFrame:
    from plinth.functions.parsing import parse_date
    if isinstance(df.schema[column].dataType, T.DateType):
        return df
    return df.withColumn(column, parse_date(F.col(column)))
