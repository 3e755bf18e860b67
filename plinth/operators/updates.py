"""Set-based table updates and change tracking.

Row-at-a-time procedures and triggers become functions that take the current table (and a
batch of changes) and return the new table or the change log; persisting a result is the job
of :mod:`plinth.sources.versioned`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.operators.ordered import ordered_index, running_sum


class ConstraintViolation(RuntimeError):
    """A write was refused because rows would break a key, NOT NULL or reference rule."""


def reprice_genre(books: DataFrame, genre_id: int, pct: float,
                  price_type: str = "decimal(10,2)") -> tuple[DataFrame, Observation]:
    """Multiply prices in one genre by ``1 + pct / 100`` (rounded half away from zero).

    Returns the whole updated table and an Observation whose ``matched`` metric, filled in
    by the first action on the table, is the number of books in the genre.
    """
    match = F.col("genre_id") == F.lit(genre_id)
    factor = F.lit(1).cast("decimal(10,4)") + F.lit(str(pct)).cast("decimal(10,4)") / F.lit(100)
    scale = T.DataType.fromDDL(price_type).scale
    new_price = F.round(F.col("price") * factor, scale).cast(price_type)
    observation = Observation("genre_reprice")
    updated = books.withColumn("price", F.when(match, new_price).otherwise(F.col("price")))
    observed = updated.observe(observation, F.count_if(match).alias("matched"))
    return observed, observation


def sync_join_dates(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Move join dates up to the customer's first dated sale when missing or earlier."""
    first = (sales.filter(F.col("sale_date").isNotNull()).groupBy("customer_id")
             .agg(F.min("sale_date").alias("__first")))
    joined = customers.join(first, "customer_id", "left")
    jd, fs = F.col("join_date"), F.col("__first")
    moved = F.when(fs.isNotNull() & (jd.isNull() | (jd < fs)), fs).otherwise(jd)
    return joined.withColumn("join_date", moved).select(*customers.columns)


def audit_changes(customers: DataFrame, updates: DataFrame, key: str = "customer_id",
                  columns: Sequence[str] = ("first_name", "last_name", "email"),
                  order: Sequence[str] = ("updated_at", "update_id"),
                  update_key: str = "update_id", actor: str = "changed_by") -> DataFrame:
    """Change log of a series of full-row updates: one row per update and changed column.

    Updates of a row are numbered in order; each update is compared with the row image left
    by the update before it (or the stored row for the first one). The pairing is an equi-join
    on (key, number), so a row updated very often is still spread over many tasks. NULL
    versus a value is a change, NULL versus NULL is not.
    """
    applied = updates.join(customers.select(key), key, "left_semi")
    numbered = ordered_index(applied, [key], [F.col(c).asc() for c in order], "__n")
    images = (customers.select(key, F.lit(-1).cast(T.LongType()).alias("__n"), *columns)
              .unionByName(numbered.select(key, "__n", *columns)))
    old = images.select(F.col(key).alias("__k"), (F.col("__n") + 1).alias("__next"),
                        *[F.col(c).alias(f"__old_{c}") for c in columns])
    pairs = numbered.join(old, (numbered[key] == old["__k"]) & (numbered["__n"] == old["__next"]))
    changes = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__old_{c}").cast("string").alias("old_value"),
                 F.col(c).cast("string").alias("new_value"),
                 (~F.col(f"__old_{c}").eqNullSafe(F.col(c))).alias("__changed"))
        for c in columns])
    return (pairs.select(update_key, key, actor, F.inline(changes))
            .filter(F.col("__changed"))
            .select(update_key, key, "column_name", "old_value", "new_value", actor))


def _growth_cap(factor: float, precision: int, scale: int) -> int:
    """Steps after which repeated ``round(p * factor)`` has either overflowed or stopped moving.

    With rounding unit u, a price p with |p| (factor - 1) >= u / 2 grows by at least one unit
    per step, and once |p| >= u / (factor - 1) by at least a factor (1 + factor) / 2; any
    smaller price is a fixed point. So a growing price leaves decimal(precision, scale) within
    the returned number of steps, and folding more steps than this changes nothing.
    """
    unit = 10.0 ** -scale
    top = 10.0 ** (precision - scale)
    g = factor - 1
    climb = math.ceil(1 / g) + 1
    grow = math.ceil(math.log(top * g / unit) / math.log((1 + factor) / 2)) + 1
    return climb + grow + 2


def demand_repricing(books: DataFrame, sales: DataFrame, threshold: int = 5,
                     factor: str = "1.10", price_type: str = "decimal(10,2)",
                     statement: str = "statement_id") -> DataFrame:
    """Compound a price increase once per sale inserted after a book's sales reach a total.

    Sales go in by statement (rows of one statement see the same running total, the whole
    statement included). Every sale row whose statement total is at least ``threshold``
    multiplies the book's price by ``factor``, rounding half away from zero after each step.
    The running totals are computed per (book, statement) with range-sliced prefix sums, and
    the repeated rounding is folded in the executor over at most :func:`_growth_cap` steps,
    which is exact. A price that outgrows ``price_type`` at any step becomes NULL, while its
    increases still count. Returns one row per priced book with at least one increase, even if
    rounding left the price as it was: bumps, old and new price.
    """
    dtype = T.DataType.fromDDL(price_type)
    if not isinstance(dtype, T.DecimalType):
        raise TypeError("price_type must be a decimal type, such as decimal(10,2)")
    if float(factor) <= 1:
        raise ValueError(f"demand raises prices, so the factor must be above 1, not {factor}")
    per_statement = (sales.join(books.select("book_id"), "book_id", "left_semi")
                     .groupBy("book_id", statement)
                     .agg(F.sum("quantity").alias("__q"), F.count(F.lit(1)).alias("__rows")))
    totals = running_sum(per_statement, ["book_id"], [F.col(statement).asc()], F.col("__q"),
                         "__total")
    bumps = (totals.groupBy("book_id")
             .agg(F.sum(F.when(F.col("__total") >= threshold, F.col("__rows")).otherwise(0))
                  .cast(T.LongType()).alias("bumps"))
             .filter(F.col("bumps") > 0))
    cap = _growth_cap(float(factor), dtype.precision, dtype.scale)
    priced = books.filter(F.col("price").isNotNull()).select(
        "book_id", F.col("price").cast(dtype).alias("old_price")).join(bumps, "book_id")
    steps = F.array_repeat(F.lit(1), F.least(F.col("bumps"), F.lit(cap)).cast(T.IntegerType()))
    mult = F.lit(factor).cast(T.DecimalType(10, 4))
    folded = F.aggregate(steps, F.col("old_price"),
                         lambda acc, _: F.round(acc * mult, dtype.scale).try_cast(dtype))
    return priced.select("book_id", "bumps", "old_price", folded.alias("new_price"))


def mark_archive(sales: DataFrame, books: DataFrame, customers: DataFrame, cutoff: str,
                 date_col: str = "sale_date") -> DataFrame:
    """Mark which sales move to the archive, and which rules keep due ones from it.

    A sale is due when dated strictly before ``cutoff``; NULL dates never are. The archive takes
    only sales of a known book and customer with a quantity. Adds ``archived`` and
    ``broken_rules``, the rules that a due sale breaks (empty for all others).
    """
    def known(table: DataFrame, key: str) -> DataFrame:
        return table.select(key).distinct().withColumn(f"__has_{key}", F.lit(True))

    joined = (sales.join(known(books, "book_id"), "book_id", "left")
              .join(known(customers, "customer_id"), "customer_id", "left"))
    due = F.coalesce(F.col(date_col) < F.lit(cutoff).cast(T.DateType()), F.lit(False))
    rules = {"missing_book": F.col("__has_book_id").isNull(),
             "missing_customer": F.col("__has_customer_id").isNull(),
             "null_quantity": F.col("quantity").isNull()}
    broken = F.array_compact(F.array(*[F.when(due & bad, F.lit(name)) for name, bad in rules.items()]))
    return joined.select(*sales.columns, (due & (F.size(broken) == 0)).alias("archived"),
                         broken.alias("broken_rules"))
