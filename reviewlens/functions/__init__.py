"""Column expressions (Column -> Column), all built from Spark SQL functions."""

from reviewlens.functions.calendar import utc_date, utc_month, utc_year
from reviewlens.functions.places import (
    CUISINES, US_STATES, clean_state, first_match, has_tag, in_states, tags,
)
from reviewlens.functions.ratings import rating_label, rating_polarity
from reviewlens.functions.text import (
    cleaned_length, drop_negated, negated_words, normalize, space_split, strip_symbols,
    whitespace_split, word_tokens,
)

__all__ = [
    "CUISINES", "US_STATES", "clean_state", "cleaned_length", "drop_negated", "first_match",
    "has_tag", "in_states", "negated_words", "normalize", "rating_label", "rating_polarity",
    "space_split", "strip_symbols", "tags", "utc_date", "utc_month", "utc_year",
    "whitespace_split", "word_tokens",
]
