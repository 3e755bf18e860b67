"""Strict parsing of text fields into typed values.

A number is trimmed of surrounding spaces and must then have exactly the expected form, as must a
date as it stands; anything else parses to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_integer(text: Column, data_type: T.DataType = T.IntegerType()) -> Column:
    """Whole number of the given integer type; out-of-range or malformed text gives NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast(data_type))


def parse_double(text: Column) -> Column:
    """Decimal number as a double; the text NaN and malformed text give NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast(T.DoubleType()))


def parse_date(text: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """A real calendar date written as ``fmt``; anything else (2019-02-30, 07/14/2019) is NULL."""
    if fmt == "yyyy-MM-dd":
        return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, fmt))
    return F.try_to_date(text, fmt)
