"""Forecasts of monthly demand by exponential smoothing."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARES = tuple(n / 10 for n in range(1, 11))


def _smooth(history: Column, share: float) -> Column:
    """The level after the last month and the sum of squared errors on the way there."""
    def month(state: Column, units: Column) -> Column:
        error = units - state["level"]
        return F.struct((state["level"] + F.lit(share) * error).alias("level"),
                        (state["squares"] + error * error).alias("squares"))

    start = F.struct(F.get(history, F.lit(0)).alias("level"), F.lit(0.0).alias("squares"))
    return F.aggregate(history, start, month, lambda end: F.struct(F.lit(share).alias("smoothing"), end["level"].alias("level"),
                                                                   end["squares"].alias("squares")))


def monthly_demand(sales: DataFrame, key: str, date: str, quantity: str, month: dt.date,
                   shares: Sequence[float] = SHARES) -> DataFrame:
    """Each key's expected ``quantity`` in the calendar month that starts on ``month``.

    The history runs from a key's first month with a sale to the month before; months without
    sales count 0. Each month moves the level by a share of its error. Of ``shares`` (in rising
    order) the first is taken whose squared errors are the least, but for a billionth.
    Returns ``key, months, smoothing, forecast_units``.

    Sales shrink to one row per key and month inside every task, so a bestseller is as small as
    any other key when its history is put together.
    """
    if month.day != 1:
        raise ValueError("month must be the first day of a month")
    ago = F.months_between(F.lit(month), F.trunc(date, "month")).cast("int")
    monthly = (sales.filter(F.col(date) < F.lit(month)).groupBy(key, ago.alias("ago"))
               .agg(F.sum(quantity).cast("double").alias("units")))
    known = (monthly.groupBy(key).agg(F.max("ago").alias("months"),
                                      F.map_from_entries(F.collect_list(F.struct("ago", "units"))).alias("units")))
    history = F.transform(F.sequence("months", F.lit(1), F.lit(-1)),
                          lambda at: F.coalesce(F.try_element_at("units", at), F.lit(0.0)))
    fitted = (known.select(key, "months", history.alias("history"))
              .withColumn("fits", F.array(*(_smooth(F.col("history"), share) for share in shares))))
    least = F.array_min(F.transform("fits", lambda fit: fit["squares"]))
    best = F.get(F.filter("fits", lambda fit: fit["squares"] <= F.col("least") * (1 + 1e-9)), F.lit(0))
    return (fitted.withColumn("least", least).withColumn("best", best)
            .select(key, "months", "best.smoothing", F.col("best.level").alias("forecast_units")))
