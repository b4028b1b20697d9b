"""TF-IDF + multinomial naive Bayes sentiment classifier on MLlib.

Tokenise raw text (lower-case, split at each whitespace character), remove
standard English stop words, hash term counts into 262,144 buckets, weight by
inverse document frequency fitted on the training rows, and fit multinomial
naive Bayes with smoothing 1.0. Training reads raw text of all reviews; the
word reports' cleaning is deliberately not applied here.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.ratings import rating_label
from reviewlens.sinks.result_set import HadoopFiles

NUM_FEATURES = 262_144
SPLIT_SEED = 1234
TEXT = "text"
WORDS = "ml_words"
FILTERED = "ml_filtered"
TERM_COUNTS = "ml_term_counts"
FEATURES = "ml_features"


def train_test_split(labelled: DataFrame, key: str = "review_id", seed: int = SPLIT_SEED,
                     train_share_sixteenths: int = 8) -> DataFrame:
    """Add ``split``: 'train' or 'test', from the MD5 digest of ``"<seed>:<key>"``.

    The first hex digit of the digest decides (below ``train_share_sixteenths``
    is training), so a row's half never depends on other rows, their order or
    the partitioning, and the halves are disjoint and complete.
    """
    digit = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key))), 1, 1), 16, 10)
    return labelled.withColumn(
        "split", F.when(digit.cast("int") < train_share_sixteenths, F.lit("train"))
        .otherwise(F.lit("test")))


def labelled_reviews(review: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Distinct reviews with stars and text: ``review_id, text, label``."""
    rows = (review.select("review_id", "stars", "text")
            .where(F.col("stars").isNotNull() & F.col("text").isNotNull())
            .distinct())
    return rows.select("review_id", "text", rating_label("stars", threshold).alias("label"))


def split_reviews(review: DataFrame) -> DataFrame:
    """Labelled reviews with their train/test half."""
    return train_test_split(labelled_reviews(review))


def tokenizer(text_col: str = TEXT) -> Tokenizer:
    return Tokenizer(inputCol=text_col, outputCol=WORDS)


def stop_words_remover() -> StopWordsRemover:
    return StopWordsRemover(inputCol=WORDS, outputCol=FILTERED)


def hashing_tf(input_col: str = FILTERED) -> HashingTF:
    return HashingTF(inputCol=input_col, outputCol=TERM_COUNTS, numFeatures=NUM_FEATURES)


def term_counts(df: DataFrame, text_col: str = TEXT) -> DataFrame:
    """``df`` with the hashed term counts of its texts, which may not be null, in place of the texts."""
    for stage in (tokenizer(text_col), stop_words_remover(), hashing_tf()):
        df = stage.transform(df)
    return df.drop(text_col, WORDS, FILTERED)


def fit_term_counts(counted: DataFrame, text_col: str = TEXT, smoothing: float = 1.0) -> PipelineModel:
    """The five-stage model (tokens, stop words, hashed counts, IDF, naive Bayes) fitted on :func:`term_counts` rows."""
    weigh = IDF(inputCol=TERM_COUNTS, outputCol=FEATURES, minDocFreq=0).fit(counted)
    bayes = NaiveBayes(featuresCol=FEATURES, labelCol="label", smoothing=smoothing,
                       modelType="multinomial").fit(weigh.transform(counted))
    return PipelineModel([tokenizer(text_col), stop_words_remover(), hashing_tf(), weigh, bayes])


def fit_sentiment(train: DataFrame, text_col: str = TEXT) -> PipelineModel:
    """Fit on ``(text, label)`` rows; null text is skipped.

    IDF and naive Bayes each pass over the training rows, so their hashed term
    counts are persisted for the fit.
    """
    rows = train.select(text_col, F.col("label").cast("double").alias("label")).where(F.col(text_col).isNotNull())
    counted = term_counts(rows, text_col).persist()
    try:
        return fit_term_counts(counted, text_col)
    finally:
        counted.unpersist()


def predict(model: PipelineModel, df: DataFrame, text_col: str = TEXT) -> DataFrame:
    """``df`` plus ``prediction`` (1.0 positive, 0.0 negative); null for null text.

    Null text is scored as an empty string and then masked, so no row fails
    and the plan stays a single pass without a union.
    """
    original = "__original_text"
    staged = df.withColumn(original, F.col(text_col)).withColumn(
        text_col, F.coalesce(F.col(text_col), F.lit("")))
    scored = model.transform(staged)
    prediction = F.when(F.col(original).isNotNull(), F.col("prediction"))
    keep = [c for c in df.columns if c != text_col]
    return scored.select(*keep, F.col(original).alias(text_col),
                         prediction.cast("double").alias("prediction"))


def accuracy(predictions: DataFrame) -> DataFrame:
    """One row: ``test_rows`` and ``accuracy`` (share of prediction == label)."""
    return predictions.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("label").cast("double")).cast("double")).alias("accuracy"))


def confusion(predictions: DataFrame) -> DataFrame:
    """Rows per ``(label, prediction)``."""
    return predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("rows"))


def _saved_models(files: HadoopFiles, path: str) -> list[str]:
    """Names of the complete models below ``path``, oldest first."""
    return sorted(n.removesuffix(".saved") for n in files.list_names(path) if n.endswith(".saved"))


def has_model(spark: SparkSession, path: str) -> bool:
    """Whether a complete model is saved at ``path``."""
    return bool(_saved_models(HadoopFiles(spark, path), path))


def save_model(model: PipelineModel, path: str) -> None:
    """Save the model as the newest at ``path``; until it is complete, the one before stays in use."""
    spark = SparkSession.getActiveSession()
    files, path = HadoopFiles(spark, path), path.rstrip("/")
    number = len(_saved_models(files, path)) + 1
    name = f"{number:08d}-{uuid.uuid4().hex[:12]}"
    model.write().save(f"{path}/{name}")
    files.write_text(f"{path}/{name}.saved", name)


def load_model(path: str) -> PipelineModel:
    """The newest complete model saved at ``path``."""
    path = path.rstrip("/")
    names = _saved_models(HadoopFiles(SparkSession.getActiveSession(), path), path)
    if not names:
        raise FileNotFoundError(f"no complete model at {path}")
    return PipelineModel.load(f"{path}/{names[-1]}")


def vector_nonzeros(c: Column) -> Column:
    """Number of non-zero entries of an ML vector column."""
    return F.size(F.filter(F.unwrap_udt(c)["values"], lambda x: x != 0)).cast("long")


def vector_sum(c: Column) -> Column:
    """Sum of the entries of an ML vector column."""
    return F.aggregate(F.unwrap_udt(c)["values"], F.lit(0.0), lambda total, x: total + x)
