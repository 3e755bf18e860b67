"""Histories: from a sequence of states per key to the periods in which a state held."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.operators.ordered import ordered_index


def runs(states: DataFrame, key: str, order: Sequence[Column], state: Sequence[str], start: str) -> DataFrame:
    """The runs of equal ``state`` of each key, in the given order.

    A run's row is the first of its rows, with ``run`` (from 1), ``rows`` (how many it has), and
    ``previous`` and ``next``: structs of the state and ``start`` of the runs around it, NULL
    at the ends. NULL equals only NULL.

    Rows are numbered by key in slices, and neighbours found by joining on key and number, so a
    long history is spread over many tasks.
    """
    def beside(rows: DataFrame, number: str, step: int, columns: Sequence[str], name: str) -> DataFrame:
        """Each row with a struct of the ``columns`` of the row ``step`` places after it."""
        other = rows.select(F.col(key).alias("__key"), (F.col(number) - step).alias("__at"), F.struct(*columns).alias(name))
        return rows.join(other, (F.col(key) == F.col("__key")) & (F.col(number) == F.col("__at")), "left").drop("__key", "__at")

    # Numbers come from a checkpoint, so both sides of the joins see the same ones.
    numbered = ordered_index(states, [key], order, "__place")
    last = numbered.groupBy(F.col(key).alias("__key")).agg(F.max("__place").alias("__last"))
    changed = F.col("__before").isNull()
    for column in state:
        changed = changed | ~F.col(column).eqNullSafe(F.col(f"__before.{column}"))
    first = beside(numbered, "__place", -1, state, "__before").filter(changed).drop("__before")
    placed = ordered_index(first, [key], [F.col("__place").asc()], "__run").withColumn("run", F.col("__run") + 1)
    around = [*state, start, "__place"]
    placed = beside(beside(placed, "run", -1, around, "previous"), "run", 1, around, "next")
    end = F.coalesce(F.col("next.__place"), F.col("__last") + 1)
    return (placed.join(last, F.col(key) == F.col("__key")).withColumn("rows", end - F.col("__place"))
            .drop("__key", "__last", "__place", "__run"))
