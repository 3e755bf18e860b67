"""Scalar column functions used by the operators and jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A whole word "the" in any letter case: not preceded or followed by a Unicode letter, digit
# or underscore. Lookarounds keep accented neighbours ("Thé", "éthe") from counting as breaks.
WORD_THE_PATTERN = r"(?i)(?<![\p{L}\p{N}_])the(?![\p{L}\p{N}_])"


def word_pattern(word: str) -> str:
    """Case-insensitive whole-word pattern for a literal word (Java regex syntax)."""
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in word)
    return rf"(?i)(?<![\p{{L}}\p{{N}}_]){escaped}(?![\p{{L}}\p{{N}}_])"


def contains_word(text: Column, word: str = "the") -> Column:
    """True where ``text`` contains ``word`` as a whole word, ignoring case."""
    return text.rlike(WORD_THE_PATTERN if word == "the" else word_pattern(word))


def nan_to_null(value: Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.when(~F.isnan(value), value)


def round_half_even(value: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` places the way NumPy and pandas do.

    Scales by a power of ten, rounds half to even, and scales back, so 0.125 becomes 0.12 and
    0.545 becomes 0.55 exactly as ``numpy.around`` gives them. Spark's ``round`` and ``bround``
    work on the decimal expansion instead and differ on such values.
    """
    scale = float(10 ** digits)
    return F.rint(value * F.lit(scale)) / F.lit(scale)


def price_per_review(price: Column, reviews_per_month: Column) -> Column:
    """price / reviews_per_month where the rate is positive, else 0.0."""
    return F.when(reviews_per_month > 0, price / reviews_per_month).otherwise(F.lit(0.0))


def increase_price(price: Column, fraction: float) -> Column:
    """price + price * fraction for a fraction in [0, 1]; NaN prices give NULL."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie in [0, 1]")
    clean = nan_to_null(price)
    return clean + clean * F.lit(float(fraction))


def truncate_to_long(price: Column) -> Column:
    """Truncate toward zero to a 64-bit integer; NaN gives NULL."""
    return nan_to_null(price).cast(T.LongType())


def map_labels(value: Column, mapping: Mapping[object, str]) -> Column:
    """Look ``value`` up in a small literal mapping; keys not in it give NULL."""
    pairs = []
    for key, label in mapping.items():
        pairs += [F.lit(key), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), value)


def composite_label(*parts: Column) -> Column:
    """A struct label built from the row's own values, each rendered as text."""
    return F.struct(*[p.cast(T.StringType()) for p in parts])
