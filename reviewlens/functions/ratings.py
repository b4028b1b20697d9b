"""Rating expressions.

The word reports and the classifier treat three stars differently: for word
counts three stars is neither positive nor negative, for training it is
positive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "positive"
NEGATIVE = "negative"


def rating_polarity(stars: Column | str, pivot: float = 3.0) -> Column:
    """'positive' above ``pivot``, 'negative' below it, null at it or for null."""
    s = F.col(stars) if isinstance(stars, str) else stars
    return F.when(s > pivot, F.lit(POSITIVE)).when(s < pivot, F.lit(NEGATIVE))


def rating_label(stars: Column | str, threshold: float = 3.0) -> Column:
    """1 for ``stars >= threshold``, else 0; null stars give null."""
    s = F.col(stars) if isinstance(stars, str) else stars
    return (s >= threshold).cast("int")
