"""Banding: map a numeric column onto labelled intervals.

Every banding rule of the listings and passenger jobs is one call of :func:`band`; each
cut point says on which side its own value falls, and missing values get their own label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cut's value belongs to the band above it ("upper", as in [a, b)) or below it ("lower", (a, b]).
UPPER = "upper"
LOWER = "lower"


def band(value: Column, cuts: Sequence[tuple[float, str]], labels: Sequence[str],
         null_label: str | None = None) -> Column:
    """Label ``value`` by the interval it falls in.

    ``cuts`` are ascending ``(edge, side)`` pairs; ``labels`` has one more entry than ``cuts``.
    ``side`` is ``UPPER`` when the edge value itself belongs to the band above the edge, and
    ``LOWER`` when it belongs to the band below. NULL values get ``null_label``.
    """
    if len(labels) != len(cuts) + 1:
        raise ValueError("band needs exactly one more label than cut points")
    expr = F.when(value.isNull(), F.lit(null_label))
    for (edge, side), label in zip(cuts, labels[:-1]):
        if side not in (UPPER, LOWER):
            raise ValueError(f"unknown cut side {side!r}")
        below = value < F.lit(edge) if side == UPPER else value <= F.lit(edge)
        expr = expr.when(below, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def price_category(price: Column) -> Column:
    """Low below 100, Middle from 100 up to 300, High from 300; NULL stays NULL."""
    return band(price, [(100, UPPER), (300, UPPER)], ["Low", "Middle", "High"], None)


def price_range(price: Column) -> Column:
    """budget up to and including 100, midrange up to and including 300, else luxury."""
    return band(price, [(100, LOWER), (300, LOWER)], ["budget", "midrange", "luxury"], "luxury")


def stay_category(minimum_nights: Column) -> Column:
    """short-term up to 3 nights, medium-term above 3 and below 14, else long-term (NULL too)."""
    return band(minimum_nights, [(3, LOWER), (14, UPPER)],
                ["short-term", "medium-term", "long-term"], "long-term")


def availability_status(availability: Column) -> Column:
    """Rarely Available below 50, Highly Available above 200, else Occasionally (NULL too)."""
    return band(availability, [(50, UPPER), (200, LOWER)],
                ["Rarely Available", "Occasionally Available", "Highly Available"],
                "Occasionally Available")


def age_group(age: Column) -> Column:
    """Child below 18, Young Adult below 35, Adult below 60, else Senior."""
    return band(age, [(18, UPPER), (35, UPPER), (60, UPPER)],
                ["Child", "Young Adult", "Adult", "Senior"], "Senior")
