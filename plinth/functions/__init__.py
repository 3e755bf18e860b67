"""Column expressions: banding, labels, parsing, rounding and matching."""

from plinth.functions.bands import (
    age_group, availability_status, band, price_category, price_range, stay_category,
)
from plinth.functions.scalars import (
    composite_label, contains_word, increase_price, map_labels, nan_to_null, price_per_review,
    round_half_even, truncate_to_long,
)
