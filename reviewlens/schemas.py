"""Declared schemas of the input tables.

Declaring schemas avoids an inference pass over the data and keeps types
stable (an inferred ``stars`` would be bigint for ``4`` and double for ``4.0``).
"""

from pyspark.sql import types as T

ATTRIBUTES = T.StructType([
    T.StructField("price_range", T.StringType()),
    T.StructField("wifi", T.StringType()),
    T.StructField("takeout", T.StringType()),
])

HOURS = T.StructType([
    T.StructField(day, T.StringType())
    for day in ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")
])

BUSINESS = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.LongType()),
    T.StructField("attributes", ATTRIBUTES),
    T.StructField("categories", T.StringType()),
    T.StructField("hours", HOURS),
])

REVIEW = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.TimestampType()),
])

LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("polarity", T.StringType()),
])

COMMENTS = T.StructType([
    T.StructField("comment_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("text", T.StringType()),
])

ARRIVALS = T.StructType([
    T.StructField("arrival_id", T.LongType()),
    T.StructField("review_id", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

TABLES = {"business": BUSINESS, "review": REVIEW, "lexicon": LEXICON, "comments": COMMENTS, "arrivals": ARRIVALS}
