"""reviewlens: review analytics on Spark.

Reads business listings, customer reviews, sentiment word lists and incoming
comments; builds a restaurant catalogue tagged by cuisine; reports review
length per rating and cuisine; ranks praise and complaint words; trains and
applies a TF-IDF naive Bayes sentiment model; and publishes results as keyed
result sets or search-index bulk files. Everything runs as Spark DataFrame,
Spark SQL, MLlib and Structured Streaming jobs.
"""

__version__ = "0.2.0"
