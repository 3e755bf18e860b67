"""Order-dependent computations that stay parallel when one group is huge.

A plain ``Window.partitionBy(g).orderBy(o)`` sends every row of a group to one task. When a
single group (a borough, a bestseller, the whole table) holds a large share of the rows, that
task becomes the job. The helpers here instead range-partition on ``group + order`` so a big
group is cut into contiguous slices that run in parallel, then stitch the slices together with
a small table of per-slice totals.

The last range key is a per-row tie-breaker taken from the input's scan position, so even a
group of identical copies is spread over many slices and every row has a distinct place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plinth.session import checkpoint_base

_TIE = "__plinth_tie"
_SLICE = "__plinth_slice"
_SEQ = "__plinth_seq"


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """Null-safe equality of ``left[c]`` and ``right["__k_" + c]`` for every column."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[f"__k_{c}"])
    return cond


def _renamed(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(f"__k_{c}") if c in cols else F.col(c) for c in df.columns])


def _sliced(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
            num_slices: int | None) -> tuple[DataFrame, list[Column]]:
    keyed = df.withColumn(_TIE, F.monotonically_increasing_id())
    order_keys = [*order, F.col(_TIE).asc()]
    range_keys = [F.col(g).asc_nulls_first() for g in group_cols] + order_keys
    # Without an explicit slice count the range exchange takes the session's shuffle
    # partitions and adaptive execution may merge neighbouring ranges of a small input; merged
    # ranges stay contiguous, so partition ids still follow the order.
    by_range = (keyed.repartitionByRange(num_slices, *range_keys) if num_slices
                else keyed.repartitionByRange(*range_keys))
    ranged = (by_range.sortWithinPartitions(*range_keys)
              .withColumn(_SLICE, F.spark_partition_id())
              .withColumn(_SEQ, F.monotonically_increasing_id()))
    # The slices are read twice (rows and per-slice totals). Range bounds come from a sample
    # that Spark seeds per plan, so two evaluations could cut the data differently; a
    # checkpoint in the shared checkpoint folder fixes one cut and also cuts the lineage.
    checkpoint_base(df.sparkSession)
    return ranged.checkpoint(eager=True), order_keys


def ordered_index(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                  index_col: str = "index", num_slices: int | None = None) -> DataFrame:
    """Add the 0-based position of each row within its group in the given order.

    ``order`` holds sort expressions (``F.col("price").desc_nulls_last()``); rows that tie on
    it are numbered in scan order. With no group columns the index is global.
    """
    ranged, _ = _sliced(df, group_cols, order, num_slices)
    stats = ranged.groupBy(*group_cols, _SLICE).agg(
        F.min(_SEQ).alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group_cols).orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = _renamed(stats.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0))),
                       [*group_cols, _SLICE])
    joined = ranged.join(offsets, _null_safe_on(ranged, offsets, [*group_cols, _SLICE]))
    keep = [ranged[c] for c in df.columns]
    index = (offsets["__offset"] + ranged[_SEQ] - offsets["__first"]).alias(index_col)
    return joined.select(*keep, index)


def running_sum(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                value: Column, out_col: str, num_slices: int | None = None,
                total_col: str | None = None) -> DataFrame:
    """Add the inclusive running sum of ``value`` within each group in the given order.

    With ``total_col`` each row also gets its group's grand total. Both come from the small
    per-slice totals table, joined back on (group, slice), so no step gathers a group.
    """
    ranged, order_keys = _sliced(df, group_cols, order, num_slices)
    ranged = ranged.withColumn("__value", value)
    local_w = Window.partitionBy(*group_cols, _SLICE).orderBy(*order_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("__local", F.sum("__value").over(local_w))
    totals = ranged.groupBy(*group_cols, _SLICE).agg(F.sum("__value").alias("__total"))
    before = Window.partitionBy(*group_cols).orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (totals.withColumn("__offset", F.sum("__total").over(before))
               .withColumn("__grand", F.sum("__total").over(Window.partitionBy(*group_cols))))
    offsets = _renamed(offsets, [*group_cols, _SLICE])
    joined = local.join(offsets, _null_safe_on(local, offsets, [*group_cols, _SLICE]))
    keep = [local[c] for c in df.columns]
    total = (F.coalesce(offsets["__offset"], F.lit(0)) + local["__local"]).alias(out_col)
    extra = [offsets["__grand"].alias(total_col)] if total_col else []
    return joined.select(*keep, total, *extra)


def rolling_mean(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                 value: str, rows: int, out_col: str, chunk_rows: int = 1 << 16,
                 num_slices: int | None = None) -> DataFrame:
    """Mean of ``value`` over each row and up to ``rows - 1`` rows before it in its group.

    Rows are numbered within their group (see :func:`ordered_index`), cut into chunks of
    ``chunk_rows``, and each chunk also receives the last ``rows - 1`` rows of the chunk before
    it as read-only context, so every window is computed inside one chunk.
    """
    if rows < 1 or chunk_rows < rows:
        raise ValueError("need 1 <= rows <= chunk_rows")
    indexed = ordered_index(df, group_cols, order, "__idx", num_slices)
    chunk = F.floor(F.col("__idx") / F.lit(chunk_rows))
    is_tail = (F.col("__idx") % F.lit(chunk_rows)) >= F.lit(chunk_rows - (rows - 1))
    copies = F.when(is_tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    spread = (indexed.withColumn("__copy", F.explode(copies))
              .withColumn("__chunk", chunk + F.col("__copy")))
    w = Window.partitionBy(*group_cols, "__chunk").orderBy("__idx").rowsBetween(-(rows - 1), 0)
    averaged = spread.withColumn(out_col, F.avg(value).over(w))
    return averaged.filter(F.col("__copy") == 0).drop("__idx", "__copy", "__chunk")
