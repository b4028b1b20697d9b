"""Location and category expressions for the restaurant catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 50 US state codes plus DC, alphabetical as listed by the catalogue job.
US_STATES = (
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DC", "DE", "FL", "GA",
    "HI", "ID", "IL", "IN", "IA", "KS", "KY", "LA", "ME", "MD",
    "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ",
    "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC",
    "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY",
)

# The 16 cuisines in priority order: the first one found in a business's
# categories string wins, whatever its position in that string.
CUISINES = (
    "American", "Mexican", "Italian", "Japanese", "Chinese", "Thai", "Mediterranean",
    "French", "Vietnamese", "Greek", "Indian", "Korean", "Hawaiian", "African",
    "Spanish", "Middle_eastern",
)

RESTAURANT_TAG = "Restaurants"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_states(state: Column | str, states: Sequence[str] = US_STATES) -> Column:
    """Exact, case-sensitive membership; null is not a member."""
    return _col(state).isin(list(states))


def has_tag(categories: Column | str, tag: str = RESTAURANT_TAG) -> Column:
    """Non-null categories containing ``tag`` as a case-sensitive substring."""
    c = _col(categories)
    return c.isNotNull() & c.contains(tag)


def first_match(categories: Column | str,
                labels: Sequence[str | tuple[str, str]] = CUISINES) -> Column:
    """The label of the first pattern that is a substring of ``categories``.

    ``labels`` holds labels (each its own pattern) or ``(pattern, label)``
    pairs, in priority order. Null when nothing matches or the input is null.
    """
    c = _col(categories)
    expr = None
    for item in labels:
        pattern, label = (item, item) if isinstance(item, str) else item
        cond = c.contains(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def tags(categories: Column | str, sep: str = ",") -> Column:
    """Category tags: split at ``sep``, trim spaces, drop empty pieces, keep case."""
    pieces = F.split(_col(categories), sep, -1)
    return F.filter(F.transform(pieces, lambda p: F.trim(p)), lambda p: p != "")


def clean_state(state: Column | str) -> Column:
    """Trimmed, upper-cased state when that is two ASCII letters, else null."""
    s = F.upper(F.trim(_col(state)))
    return F.when(s.rlike(r"\A[A-Z]{2}\z"), s)
