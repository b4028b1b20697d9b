"""Comparing classifiers on the same held-out reviews."""

from __future__ import annotations

from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.sentiment import FEATURES, TERM_COUNTS, split_reviews, term_counts

#: Scores are ranked within this many ranges of about equal size.
SCORE_RANGES = 200
RESULT = "model string, test_rows bigint, accuracy double, area_under_roc double"


def classifiers(iterations: int = 30) -> dict:
    """The classifiers to choose from, by name."""
    shared = {"featuresCol": FEATURES, "labelCol": "label"}
    return {
        "naive_bayes": NaiveBayes(smoothing=1.0, modelType="multinomial", **shared),
        "logistic_regression": LogisticRegression(maxIter=iterations, regParam=0.01, **shared),
        "linear_svc": LinearSVC(maxIter=iterations, regParam=0.01, **shared),
    }


def area_under_roc(scored: DataFrame) -> float | None:
    """The chance that a row with ``label`` 1 has a higher ``score`` than one with 0, ties counting half.

    Exact: computed from the counts of each distinct score. Null if only one
    label occurs.
    """
    counts = scored.groupBy("score").agg(F.count_if(F.col("label") == 1).cast("double").alias("pos"), F.count_if(F.col("label") == 0).cast("double").alias("neg")).persist()
    try:
        cuts = counts.agg(F.percentile_approx("score", [k / SCORE_RANGES for k in range(1, SCORE_RANGES)])).first()[0]
        placed = counts.withColumn("range", F.size(F.filter(F.array(*[F.lit(c) for c in sorted(set(cuts or []))]), lambda c: c < F.col("score"))))
        before = lambda window: F.coalesce(F.sum("neg").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        ranges = placed.groupBy("range").agg(F.sum("neg").alias("neg")).select("range", before(Window.orderBy("range")).alias("lower"))
        ranked = placed.withColumn("inside", before(Window.partitionBy("range").orderBy("score"))).join(F.broadcast(ranges), "range")
        pairs, pos, neg = ranked.agg(F.sum(F.expr("pos * (lower + inside + neg / 2)")), F.sum("pos"), F.sum("neg")).first()
    finally:
        counts.unpersist()
    return pairs / (pos * neg) if pos and neg else None


def compare_classifiers(review: DataFrame) -> DataFrame:
    """Fit every classifier on the training half of the reviews and measure it on the test half."""
    rows = term_counts(split_reviews(review)).select("split", F.col("label").cast("double").alias("label"), TERM_COUNTS)
    train = rows.where("split = 'train'")
    weighted = IDF(inputCol=TERM_COUNTS, outputCol=FEATURES, minDocFreq=0).fit(train).transform(rows).drop(TERM_COUNTS).persist()
    found = []
    try:
        train, test = (weighted.where(F.col("split") == half) for half in ("train", "test"))
        for name, classifier in classifiers().items():
            # The last entry is the score for label 1.
            scored = classifier.fit(train).transform(test).select(
                "label", "prediction", F.element_at(vector_to_array("rawPrediction" if name == "linear_svc" else "probability"), -1).alias("score")).persist()
            count, accuracy = scored.agg(F.count("*"), F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()
            found.append((name, count, accuracy, area_under_roc(scored)))
            scored.unpersist()
    finally:
        weighted.unpersist()
    return review.sparkSession.createDataFrame(found, RESULT)
