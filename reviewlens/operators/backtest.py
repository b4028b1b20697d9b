"""How well the sentiment classifier judges reviews written after its training."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.calendar import utc_date
from reviewlens.functions.ratings import rating_label
from reviewlens.operators.reviews import one_copy_each
from reviewlens.operators.sentiment import NUM_FEATURES, TERM_COUNTS, term_counts

JUDGED = "trained_through int, test_year int, train_rows bigint, test_rows bigint, right bigint"
RESULT = "trained_through int, test_year int, train_rows bigint, test_rows bigint, accuracy double"


def yearly_term_counts(review: DataFrame) -> DataFrame:
    """``year, label, terms, counts`` of each review with stars and text: its hashed terms and how often each occurs."""
    rows = one_copy_each(review.select("review_id", "stars", "text", "date").where("stars IS NOT NULL AND text IS NOT NULL AND date IS NOT NULL"))
    counted = term_counts(rows.select(F.year(utc_date("date")).alias("year"), rating_label("stars").cast("int").alias("label"), "text"))
    vector = F.unwrap_udt(TERM_COUNTS)
    return counted.select("year", "label", vector["indices"].alias("terms"), vector["values"].alias("counts"))


def yearly_models(counted: DataFrame, smoothing: float = 1.0) -> tuple[list[int], list[int], np.ndarray, np.ndarray]:
    """For each year but the last, the classifier trained on the reviews up to its end.

    Returns the years, the reviews learnt from, and each model's lean towards
    label 1: a base and a weight per term. TF-IDF naive Bayes needs only sums
    over reviews, so one pass adds them up per year and every model follows
    from running totals. What reaches the driver is bounded by years times terms.
    """
    reviews = {(r.year, r.label): r["count"] for r in counted.groupBy("year", "label").count().collect()}
    years = sorted({year for year, _ in reviews})
    sums = (counted.select("year", "label", F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy("year", F.col("t.terms").alias("term"))
            .agg(F.count("*").alias("reviews"), *[F.sum(F.when(F.col("label") == k, F.col("t.counts")).otherwise(0.0)).alias(f"label{k}") for k in (0, 1)]).toArrow())
    by_year, term = sums["year"].to_numpy(), sums["term"].to_numpy()
    holding, occurrences, seen = np.zeros(NUM_FEATURES), np.zeros((2, NUM_FEATURES)), np.zeros(2)
    trained, bases, weights = [], [], []
    for year in years[:-1]:
        now = by_year == year
        holding[term[now]] += sums["reviews"].to_numpy()[now]
        for k in (0, 1):
            occurrences[k, term[now]] += sums[f"label{k}"].to_numpy()[now]
            seen[k] += reviews.get((year, k), 0)
        rarity = np.log((seen.sum() + 1) / (holding + 1))
        mass = occurrences * rarity + smoothing
        chance = np.log(mass) - np.log(mass.sum(axis=1, keepdims=True))
        trained.append(int(seen.sum()))
        # With one label only, that label is always the answer.
        bases.append(np.log((seen[1] + smoothing) / (seen[0] + smoothing)) if seen.all() else np.inf if seen[1] else -np.inf)
        weights.append(rarity * (chance[1] - chance[0]))
    return years[:-1], trained, np.array(bases), np.array(weights)


def backtest(review: DataFrame) -> DataFrame:
    """Accuracy of the classifier trained through each year on the reviews of each later year.

    Two passes over the hashed terms, however many years there are: one to
    train all models, one in which each review is judged by every model older
    than itself.
    """
    spark = review.sparkSession
    counted = yearly_term_counts(review).persist()
    try:
        models = spark.sparkContext.broadcast(yearly_models(counted))

        def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                year, label = batch["year"].to_numpy(), batch["label"].to_numpy()
                terms, counts = (pc.list_flatten(batch[c]).to_numpy(zero_copy_only=False) for c in ("terms", "counts"))
                row = np.repeat(np.arange(len(year)), pc.list_value_length(batch["terms"]).to_numpy())
                found = []
                for through, trained, base, weights in zip(*models.value):
                    if through >= year.max(initial=through):
                        break
                    right = (base + np.bincount(row, weights[terms] * counts, minlength=len(year)) > 0) == (label == 1)
                    found += [(through, y, trained, (year == y).sum(), right[year == y].sum()) for y in np.unique(year[year > through])]
                columns = list(zip(*found)) or [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array([int(v) for v in c], t) for c, t in zip(columns, [pa.int32()] * 2 + [pa.int64()] * 3)],
                                                 ["trained_through", "test_year", "train_rows", "test_rows", "right"])

        judged = counted.mapInArrow(judge, JUDGED).groupBy("trained_through", "test_year", "train_rows").agg(
            F.sum("test_rows").alias("test_rows"), (F.sum("right") / F.sum("test_rows")).alias("accuracy")).collect()
    finally:
        counted.unpersist()
    return spark.createDataFrame(judged, RESULT)
