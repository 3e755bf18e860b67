"""Row filters, missing-value handling and the listings cleaning chains.

All of these are narrow transformations (no shuffle) except :func:`fill_earliest_date`, which
adds one small aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.functions.bands import price_category, price_range, stay_category
from plinth.functions.parsing import parse_date
from plinth.functions.scalars import price_per_review, round_half_even


def select_columns(df: DataFrame, columns: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Keep (and optionally rename, given a mapping old -> new) columns; duplicates stay."""
    if isinstance(columns, Mapping):
        return df.select(*[F.col(old).alias(new) for old, new in columns.items()])
    return df.select(*columns)


def filter_above(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Rows whose ``column`` is greater than ``threshold`` (NULL and NaN rows are removed)."""
    c = F.col(column)
    cond = c > F.lit(threshold)
    if isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType)):
        cond = cond & ~F.isnan(c)
    return df.filter(cond)


def filter_equal(df: DataFrame, column: str, value, select: Sequence[str] | None = None) -> DataFrame:
    """Rows whose ``column`` equals ``value``, optionally projected to ``select``."""
    out = df.filter(F.col(column) == F.lit(value))
    return out.select(*select) if select else out


def filter_period(df: DataFrame, ts_column: str, lo: str, hi: str) -> DataFrame:
    """Rows with ``lo <= ts <= hi``; a date bound means midnight at the start of that day.

    Bounds are compared as zone-less timestamps, like the column itself.
    """
    ts = F.col(ts_column)
    lo_ts = F.lit(lo).cast(T.TimestampNTZType())
    hi_ts = F.lit(hi).cast(T.TimestampNTZType())
    return df.filter((ts >= lo_ts) & (ts <= hi_ts))


def popular_listings(df: DataFrame, min_price: float = 100, min_reviews: int = 10) -> DataFrame:
    """Listings with price above ``min_price`` and more than ``min_reviews`` reviews."""
    return df.filter((F.col("price") > min_price) & (F.col("number_of_reviews") > min_reviews))


def invalid_prices(df: DataFrame, key: str = "id") -> DataFrame:
    """Key and price of rows whose price is present but zero or negative."""
    return df.filter(F.col("price") <= 0).select(key, "price")


def drop_invalid_prices(df: DataFrame, keep_null: bool = False) -> DataFrame:
    """Remove rows with a price <= 0; NULL prices are kept only when ``keep_null``."""
    valid = F.col("price") > 0
    return df.filter(valid | F.col("price").isNull() if keep_null else valid)


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``columns``."""
    return df.dropna(how="any", subset=list(columns))


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULLs (and NaN in floating columns) by per-column constants."""
    return df.fillna(dict(values))


def fill_earliest_date(df: DataFrame, column: str, by: Sequence[str] | None = None,
                       default: str = "1970-01-01", few_groups: bool = False) -> DataFrame:
    """Fill NULL dates with the earliest date present (per ``by`` group if given).

    Without ``by`` the minimum is a one-row scalar subquery. With ``by`` it is a per-group
    aggregate joined back on the group key. A group (a landed file) may hold a large share of
    all rows, so the join must not shuffle the rows by group: with ``few_groups`` the caller
    guarantees a small number of groups and the minimums are broadcast; otherwise the choice
    is left to adaptive execution, which broadcasts them once their real size is known.
    """
    fallback = F.lit(default).cast(T.DateType())
    if not by:
        earliest = df.agg(F.min(column)).scalar()
        return df.withColumn(column, F.coalesce(F.col(column), earliest, fallback))
    mins = df.groupBy(*by).agg(F.min(column).alias("__earliest"))
    joined = df.join(F.broadcast(mins) if few_groups else mins, list(by), "left")
    filled = F.coalesce(F.col(column), F.col("__earliest"), fallback)
    return joined.withColumn(column, filled).select(*df.columns)


def filter_facets(df: DataFrame, selections: Mapping[str, object], all_value: str = "All") -> DataFrame:
    """Equality filters that are switched off when the selection is ``all_value``."""
    cond = F.lit(True)
    for column, chosen in selections.items():
        if chosen is None or chosen == all_value:
            continue
        cond = cond & (F.col(column).cast(T.StringType()) == F.lit(str(chosen)))
    return df.filter(cond)


def _as_date(df: DataFrame, column: str) -> Column:
    if isinstance(df.schema[column].dataType, T.DateType):
        return F.col(column)
    return parse_date(F.col(column))


def clean_listings_parts(df: DataFrame) -> tuple[dict[str, Column], Column]:
    """The cleaning as column expressions over ``df``'s columns and a row filter.

    Missing names and host names become 'Unknown', prices and stays are banded, and rows with
    a price <= 0 are dropped (NULL prices stay). Having the steps as expressions lets a job
    profile the input and the cleaned table in the same pass over the rows.
    """
    exprs = {c: F.col(c) for c in df.columns}
    for c in ("name", "host_name"):
        exprs[c] = F.coalesce(F.col(c), F.lit("Unknown"))
    exprs["price_category"] = price_category(F.col("price"))
    exprs["length_of_stay_category"] = stay_category(F.col("minimum_nights"))
    keep = (F.col("price") > 0) | F.col("price").isNull()
    return exprs, keep


def clean_listings(df: DataFrame) -> DataFrame:
    """Name missing names, band prices and stays, and drop prices <= 0 (NULL prices stay)."""
    exprs, keep = clean_listings_parts(df)
    return df.filter(keep).select(*[e.alias(c) for c, e in exprs.items()])


def _prepare_reviews(df: DataFrame, by: Sequence[str] | None, drop_null_ids: bool,
                     few_groups: bool = False) -> DataFrame:
    """Shared steps of the enrich and stage chains, in their required order.

    Prices NULL or <= 0 go first; the earliest review date is taken from the rows kept so far
    and before rows without coordinates are dropped.
    """
    kept = drop_invalid_prices(df)
    if drop_null_ids:
        kept = kept.filter(F.col("id").isNotNull())
    dated = kept.withColumn("last_review", _as_date(kept, "last_review"))
    filled = fill_earliest_date(dated, "last_review", by, few_groups=few_groups)
    rate = F.col("reviews_per_month")
    return filled.withColumn("reviews_per_month", F.coalesce(rate, F.lit(0.0)))


def enrich_listings(df: DataFrame, by: Sequence[str] | None = None,
                    drop_null_ids: bool = False, few_groups: bool = False) -> DataFrame:
    """Clean one listings file and add ``price_range`` and ``price_per_review``.

    ``by`` names the column(s) that identify a file when several files are cleaned at once;
    each file then gets its own earliest review date (``few_groups``: see
    :func:`fill_earliest_date`).
    """
    prepared = _prepare_reviews(df, by, drop_null_ids, few_groups)
    return (drop_missing(prepared, ["latitude", "longitude"])
            .withColumn("price_range", price_range(F.col("price")))
            .withColumn("price_per_review",
                        price_per_review(F.col("price"), F.col("reviews_per_month"))))


def stage_listings(df: DataFrame) -> DataFrame:
    """Stage a listings file for loading: the enrich steps with the review rate rounded to
    two places (half to even) instead of the added columns."""
    prepared = _prepare_reviews(df, None, False)
    rounded = prepared.withColumn("reviews_per_month",
                                  round_half_even(F.col("reviews_per_month"), 2))
    return drop_missing(rounded, ["latitude", "longitude"])
