"""Text expressions used by the reports: all built-in, JVM-side column functions.

The word reports lower-case, then delete symbols, then remove ``not <word>``
phrases, then split on single spaces; that order is part of the meaning.
Lengths are measured on the cleaned text without lower-casing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: \s is exactly space, tab, newline, vertical tab, form feed and
# carriage return, and \w is [a-zA-Z_0-9].
# Spelled out, as Java matches the negated class [^a-zA-Z0-9\s] several times slower.
SYMBOLS = r"[\x00-\x08\x0E-\x1F!-/:-@\[-`{-\x{10FFFF}]"
NEGATED = r"not \w+"
NEGATED_WHOLE_WORD = r"(?<![a-zA-Z0-9_])not\s+\w+"
WHITESPACE_RUN = r"\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_symbols(c: Column | str) -> Column:
    """Delete every character that is not an ASCII letter, digit or whitespace.

    Characters are deleted, not replaced: ``Café top-notch!`` gives
    ``Caf topnotch``. Case and whitespace stay.
    """
    return F.regexp_replace(_col(c), SYMBOLS, "")


def cleaned_length(c: Column | str) -> Column:
    """Number of characters left after :func:`strip_symbols`; null for null."""
    return F.length(strip_symbols(c))


def normalize(c: Column | str) -> Column:
    """Lower-case (full Unicode), then delete symbols."""
    return strip_symbols(F.lower(_col(c)))


def drop_negated(c: Column | str, whole_word: bool = False) -> Column:
    """Delete ``not`` plus one space plus the following word.

    By default there is no word boundary (``cannot recommend`` loses ``not
    recommend``) and exactly one space must follow. With ``whole_word`` the
    ``not`` must start a word and any run of whitespace may follow it.
    """
    return F.regexp_replace(_col(c), NEGATED_WHOLE_WORD if whole_word else NEGATED, "")


def negated_words(c: Column | str) -> Column:
    """The words that :func:`drop_negated` deletes, in order, as an array."""
    return F.regexp_extract_all(_col(c), F.lit(r"not (\w+)"), 1)


def space_split(c: Column | str) -> Column:
    """Split on every single space, keeping empty tokens (also trailing ones)."""
    return F.split(_col(c), " ", -1)


def whitespace_split(c: Column | str) -> Column:
    """Split at runs of any whitespace and drop empty tokens."""
    return F.filter(F.split(_col(c), WHITESPACE_RUN, -1), lambda t: t != "")


def word_tokens(c: Column | str) -> Column:
    """Tokens of the word reports: normalise, drop negations, split on spaces."""
    return space_split(drop_negated(normalize(c)))
