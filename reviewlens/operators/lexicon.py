"""Sentiment-lexicon operators: tokens, lexicon hits, word counts and top words.

Plan shape, chosen for very large review tables: the text is tokenised and
matched against the broadcast lexicon on the map side, so the text itself
never crosses a shuffle; only the (few) hits do. Re-delivered review copies
are collapsed on the hit key ``(review_id, position)``, which identifies a
token occurrence whichever copy it came from. Counts are then partial
aggregates per word.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.calendar import utc_year
from reviewlens.functions.ratings import NEGATIVE, POSITIVE, rating_polarity
from reviewlens.functions.text import (
    drop_negated, negated_words, normalize, space_split, strip_symbols, whitespace_split,
    word_tokens,
)
from reviewlens.operators.reviews import catalog_side, distinct_reviews, restaurant_review_rows
from reviewlens.operators.sizing import broadcast_if_bounded

# Generic praise words left out of the praise report, as the report defines them.
GENERIC_POSITIVE = (
    "amazing", "awesome", "best", "better", "decent", "enjoyed", "enough", "excellent",
    "excited", "fabulous", "fantastic", "favorite", "fine", "gem", "glad", "good", "great",
    "happy", "impressed", "like", "love", "loved", "nice", "perfect", "perfectly", "pretty",
    "ready", "right", "super", "well", "wonderful",
)
# Generic complaint words left out of the complaint report.
GENERIC_NEGATIVE = (
    "bad", "disappoint", "disappointed", "disappointing", "horrible", "lacking", "sorry",
    "terrible", "unfortunately",
)

# Lexicons are word lists of fixed size; anything larger is joined by shuffle.
LEXICON_BROADCAST_ROWS = 5_000_000

Tokenizer = Callable[[Column], Column]


def default_tokens(text: Column) -> Column:
    """Normalise, drop ``not <word>`` phrases, split on single spaces."""
    return word_tokens(text)


def whole_word_negation_tokens(text: Column) -> Column:
    """As :func:`default_tokens`, but ``not`` must be a whole word and any
    whitespace may follow it."""
    return space_split(drop_negated(normalize(text), whole_word=True))


def whitespace_tokens(text: Column) -> Column:
    """As :func:`default_tokens`, but split at whitespace runs, no empty tokens."""
    return whitespace_split(drop_negated(normalize(text)))


def lexicon_table(lexicon: DataFrame) -> DataFrame:
    """Distinct ``(polarity, word)``; words kept exactly as given."""
    return lexicon.select("polarity", "word").distinct()


def match_words(lexicon: DataFrame) -> DataFrame:
    """Lexicon entries that can match a token: distinct and non-empty."""
    return lexicon_table(lexicon).where(F.col("word") != "")


def normalized_match_words(lexicon: DataFrame) -> DataFrame:
    """Entries lower-cased and cleaned like the text; entries left empty or
    holding whitespace are dropped."""
    cleaned = strip_symbols(F.lower("word"))
    return (lexicon.select("polarity", cleaned.alias("word"))
            .where((F.col("word") != "") & ~F.col("word").rlike(r"\s"))
            .distinct())


def _lexicon_side(words: DataFrame) -> DataFrame:
    side, _ = broadcast_if_bounded(words, LEXICON_BROADCAST_ROWS)
    return side


def review_tokens(review: DataFrame, tokenizer: Tokenizer = default_tokens) -> DataFrame:
    """One row per token of each distinct review with text: ``review_id, position, token``."""
    texts = distinct_reviews(review.select("review_id", "text")).where(F.col("text").isNotNull())
    return texts.select("review_id", F.posexplode(tokenizer(F.col("text"))).alias("position", "token"))


def rated_restaurant_texts(business: DataFrame, review: DataFrame,
                           polarity: Column | None = None,
                           max_broadcast_rows: int | None = None):
    """Review rows of catalogue restaurants with a rating polarity, not yet de-duplicated.

    Returns ``(rows, catalog_applied)``: ``rows`` has ``review_id,
    business_id, polarity, stars, text, date`` and, when the catalogue is
    small enough to broadcast, is already restricted to catalogue restaurants
    (``catalog_applied``); otherwise the caller restricts the narrow hits.
    """
    pol = rating_polarity("stars") if polarity is None else polarity
    rows = review.select("review_id", "business_id", pol.alias("polarity"), "stars", "text", "date")
    cat, small = catalog_side(business, max_broadcast_rows)
    if small:
        rows = rows.join(cat.select("business_id", "category"), "business_id")
    return rows, (cat, small)


def hits_with_context(business: DataFrame, review: DataFrame, lexicon: DataFrame,
                      tokenizer: Tokenizer = default_tokens,
                      words: DataFrame | None = None,
                      own_polarity: bool = True,
                      context: Sequence[str] = ()) -> DataFrame:
    """Lexicon hits of restaurant reviews.

    One row per distinct ``(review_id, position, polarity)`` with ``word``
    and the ``context`` columns asked for (any of ``business_id``, ``stars``,
    ``date``, ``category``); only those travel through the shuffle that
    collapses re-delivered copies. With ``own_polarity`` only reviews with a
    rating polarity are used and a token matches the lexicon of its review's
    polarity; otherwise every restaurant review is used and a token matches
    either lexicon.
    """
    lex = _lexicon_side(match_words(lexicon) if words is None else words)
    if own_polarity:
        rows, (cat, small) = rated_restaurant_texts(business, review)
        rows = rows.where(F.col("polarity").isNotNull())
    else:
        rows, (cat, small) = rated_restaurant_texts(business, review, F.lit(None).cast("string"))
        rows = rows.where(F.col("text").isNotNull())
    want_category = "category" in context
    keep = ["review_id"] + [c for c in ("business_id", "stars", "date") if c in context]
    if small and want_category:
        keep.append("category")
    if not small and "business_id" not in keep:
        keep.append("business_id")
    toks = rows.select(*keep, "polarity",
                       F.posexplode(tokenizer(F.col("text"))).alias("position", "token"))
    if own_polarity:
        hits = toks.join(lex, (toks.polarity == lex.polarity) & (toks.token == lex.word),
                         "left_semi").withColumnRenamed("token", "word")
    else:
        unrated = toks.drop("polarity")
        hits = unrated.join(lex, unrated.token == lex.word).drop("token")
    # Every column is fixed by (review_id, position, polarity), so collapsing
    # equal rows collapses copies with a hash aggregate.
    hits = hits.distinct()
    if small:
        return hits
    # A catalogue too large to broadcast meets the (narrow, collapsed) hits
    # in a shuffle join instead of the reviews.
    if want_category:
        hits = hits.join(cat.select("business_id", "category"), "business_id")
    else:
        hits = hits.join(cat.select("business_id"), "business_id", "left_semi")
    return hits if "business_id" in context else hits.drop("business_id")


def lexicon_hits(business: DataFrame, review: DataFrame, lexicon: DataFrame,
                 tokenizer: Tokenizer = default_tokens,
                 words: DataFrame | None = None) -> DataFrame:
    """Tokens of positive or negative restaurant reviews found in the lexicon of
    the review's own polarity: ``review_id, position, polarity, word``."""
    hits = hits_with_context(business, review, lexicon, tokenizer, words)
    return hits.select("review_id", F.col("position").cast("int"), "polarity", "word")


def word_counts(hits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences per ``(*by, polarity, word)``; repeats within a review all count."""
    return hits.groupBy(*by, "polarity", "word").agg(F.count(F.lit(1)).alias("count"))


def sentiment_word_counts(business: DataFrame, review: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Lexicon word occurrences per polarity in rated restaurant reviews."""
    return word_counts(lexicon_hits(business, review, lexicon))


def exclude_generic(counts: DataFrame, positive: Sequence[str] = GENERIC_POSITIVE,
                    negative: Sequence[str] = GENERIC_NEGATIVE) -> DataFrame:
    """Drop generic words, each only under its own polarity."""
    generic = (((F.col("polarity") == POSITIVE) & F.col("word").isin(list(positive)))
               | ((F.col("polarity") == NEGATIVE) & F.col("word").isin(list(negative))))
    return counts.where(~generic)


def specific_words(business: DataFrame, review: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Word counts per polarity without the generic words."""
    return exclude_generic(sentiment_word_counts(business, review, lexicon))


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows with the highest count, ties by word ascending (a top-k)."""
    return counts.orderBy(F.desc("count"), F.asc("word")).limit(k)


def top_polarity_words(business: DataFrame, review: DataFrame, lexicon: DataFrame,
                       polarity: str, k: int = 20, tokenizer: Tokenizer = default_tokens,
                       words: DataFrame | None = None) -> DataFrame:
    """Top ``k`` specific words of one polarity: ``word, count``."""
    counts = exclude_generic(word_counts(lexicon_hits(business, review, lexicon, tokenizer, words)))
    return top_words(counts.where(F.col("polarity") == polarity).select("word", "count"), k)


def top_per_group(counts: DataFrame, groups: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent words per group, ranked 1..k, ties by word.

    Each window partition holds one group's distinct lexicon words, so its
    size is bounded by the lexicon, not by the reviews.
    """
    w = Window.partitionBy(*groups).orderBy(F.desc("count"), F.asc("word"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*groups, "rank", "word", "count")


def top_words_by_cuisine(business: DataFrame, review: DataFrame, lexicon: DataFrame,
                         k: int = 10) -> DataFrame:
    hits = hits_with_context(business, review, lexicon, context=["category"])
    counts = exclude_generic(word_counts(hits, ["category"]))
    return top_per_group(counts, ["category", "polarity"], k)


def yearly_top_words(business: DataFrame, review: DataFrame, lexicon: DataFrame,
                     k: int = 10) -> DataFrame:
    hits = hits_with_context(business, review, lexicon, context=["date"]).withColumn(
        "year", utc_year("date"))
    counts = exclude_generic(word_counts(hits, ["year"]))
    return top_per_group(counts, ["year", "polarity"], k)


def review_lexicon_score(business: DataFrame, review: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per restaurant review: praise hits, complaint hits, score and agreement.

    Every distinct restaurant review gets a row (0 hits when none or null
    text). Hit counts are aggregated per review before meeting the review
    list; both sides are keyed by review_id.
    """
    hits = hits_with_context(business, review, lexicon, own_polarity=False)
    per_review = hits.groupBy("review_id").agg(
        F.count_if(F.col("polarity") == POSITIVE).alias("positive_hits"),
        F.count_if(F.col("polarity") == NEGATIVE).alias("negative_hits"))
    reviews = restaurant_review_rows(business, review, [F.col("stars").alias("review_star")])
    scored = reviews.join(per_review, "review_id", "left")
    pos = F.coalesce("positive_hits", F.lit(0).cast("bigint"))
    neg = F.coalesce("negative_hits", F.lit(0).cast("bigint"))
    score = pos - neg
    pol = rating_polarity("review_star")
    agrees = F.when(pol.isNotNull(),
                    ((score > 0) & (pol == POSITIVE)) | ((score < 0) & (pol == NEGATIVE)))
    return scored.select("review_id", "business_id", "category", "review_star",
                         pos.alias("positive_hits"), neg.alias("negative_hits"),
                         score.alias("score"), agrees.alias("agrees"))


def lexicon_coverage(business: DataFrame, review: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per polarity: distinct entries, entries able to match, entries used."""
    entries = lexicon_table(lexicon).groupBy("polarity").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if((F.col("word") != "") & F.col("word").rlike(r"\A[a-z0-9]+\z")).alias("matchable"))
    used = (sentiment_word_counts(business, review, lexicon)
            .groupBy("polarity").agg(F.count(F.lit(1)).alias("used")))
    out = entries.join(used, "polarity", "left")
    return out.select("polarity", "entries", "matchable",
                      F.coalesce("used", F.lit(0).cast("bigint")).alias("used"))


def negated_praise_words(business: DataFrame, review: DataFrame, lexicon: DataFrame,
                         k: int = 20) -> DataFrame:
    """Praise words most often negated (``not <word>``) in negative reviews."""
    pos_words = _lexicon_side(match_words(lexicon).where(F.col("polarity") == POSITIVE)
                              .select("word"))
    rows, cat_info = rated_restaurant_texts(business, review)
    rows = rows.where(F.col("stars") < 3)
    negated = rows.select("review_id", "business_id",
                          F.posexplode(negated_words(normalize(F.col("text"))))
                          .alias("position", "word"))
    hits = negated.join(pos_words, "word", "left_semi").distinct()
    if not cat_info[1]:
        hits = hits.join(cat_info[0].select("business_id"), "business_id", "left_semi")
    counts = hits.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return top_words(counts, k)


def approx_top_words(business: DataFrame, review: DataFrame, lexicon: DataFrame,
                     k: int = 20, rsd: float = 0.005) -> DataFrame:
    """Estimated top praise-word counts in bounded memory.

    A word's count is the number of distinct token occurrences
    ``(review_id, position)`` holding it, estimated with a fixed-size
    HyperLogLog sketch per word. Copies of a review collapse inside the
    sketch, so no shuffle by review is needed: only sketches travel, merged
    map-side per word.
    """
    lex = _lexicon_side(match_words(lexicon).where(F.col("polarity") == POSITIVE))
    rows, cat_info = rated_restaurant_texts(business, review)
    rows = rows.where(F.col("polarity") == POSITIVE)
    toks = rows.select("review_id", "business_id",
                       F.posexplode(default_tokens(F.col("text"))).alias("position", "word"))
    hits = toks.join(lex.select("word"), "word", "left_semi")
    if not cat_info[1]:
        hits = hits.join(cat_info[0].select("business_id"), "business_id", "left_semi")
    hits = exclude_generic(hits.withColumn("polarity", F.lit(POSITIVE)))
    occurrence = F.concat_ws(":", "review_id", F.col("position").cast("string"))
    est = hits.groupBy("word").agg(
        F.approx_count_distinct(occurrence, rsd).cast("double").alias("count"))
    return top_words(est, k)
