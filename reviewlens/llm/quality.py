"""Quality classifier: supervised subword embeddings.

Words and character n-grams are hashed to learned vectors; a document is the
mean of its vectors, and a softmax over that mean gives the probability of good
quality. The vectors are trained by stochastic gradient descent in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.text import PLACES, held_out, read, sample_rate, unit_hash, word_hashes

BUCKETS = 1 << 16
NGRAM_SIZES = (3, 5)
REPEATS = (1, 2)
_TO_BUCKET = np.uint64(48)
_SLICE = 1 << 20


def subwords(data: bytes | None) -> Iterator[np.ndarray]:
    """Buckets of the words and character n-grams of a UTF-8 text, a slice of a long text at a time.

    A word that repeats the word before it, or the one before that, also gives
    a bucket of its own, so that looping texts have a vector to learn.
    """
    data = data or b""
    for at in range(0, len(data), _SLICE):
        part = data[at:at + _SLICE]
        words = word_hashes(part)
        yield (words >> _TO_BUCKET).astype(np.int64)
        for back in REPEATS:
            yield np.full(np.count_nonzero(words[back:] == words[:-back]), back)
        # Eight bytes from each place on, as one number; the mask cuts them to the n-gram's size.
        ahead = np.ndarray(len(part), dtype="<u8", buffer=part + bytes(8), strides=(1,))
        for size in NGRAM_SIZES:
            grams = ahead[:max(0, len(part) - size + 1)] & np.uint64((1 << 8 * size) - 1)
            yield (grams * PLACES[size] >> _TO_BUCKET).astype(np.int64)


def counted(data: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text's subwords and how often each occurs."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for found in subwords(data):
        counts += np.bincount(found, minlength=BUCKETS)
    seen = np.flatnonzero(counts)
    return seen, counts[seen]


@dataclass
class QualityModel:
    """``weight[bucket]``: each subword's contribution to the log-odds of good quality; ``bias``.

    The softmax over two classes is linear in the mean vector, so a trained
    model folds its vectors and output layer into one number per bucket.
    """

    weight: np.ndarray
    bias: float

    def score(self, data: bytes | None) -> float:
        total = n = 0
        for found in subwords(data):
            total += self.weight[found].sum(dtype=np.float64)
            n += len(found)
        logit = self.bias + total / max(1, n)
        return float(1.0 / (1.0 + np.exp(-np.clip(logit, -60, 60))))


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], size: int = 8, epochs: int = 4,
        rate: float = 0.5, seed: int = 1) -> QualityModel:
    """Train on ``(buckets, counts, label)`` examples; without any, every score is 0.5."""
    rng = np.random.default_rng(seed)
    vectors = ((rng.random((BUCKETS, size)) - 0.5) / size).astype(np.float32)
    output, bias = np.zeros((size, 2)), np.zeros(2)
    steps, done = max(1, epochs * len(examples)), 0
    for _ in range(epochs):
        for k in rng.permutation(len(examples)):
            seen, counts, label = examples[k]
            step = rate * (1 - done / steps)
            done += 1
            share = (counts / max(1, counts.sum())).astype(np.float32)
            mean = share @ vectors[seen]
            odds = np.exp((z := mean @ output + bias) - z.max())
            error = odds / odds.sum()
            error[label] -= 1
            pull = output @ error
            output -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
            vectors[seen] -= np.outer(step * np.minimum(1.0, share * 50), pull).astype(np.float32)
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, max_docs: int = 4000) -> QualityModel:
    """Fit the model to the texts of ``docs`` marked by ``labels`` (doc_id, quality).

    About ``max_docs`` labelled documents are used, chosen by a hash of their
    id, which bounds what the training process holds. Null labels are left out.
    """
    labels = labels.select("doc_id", "quality").where("quality is not null").distinct()
    rate = labels.agg(sample_rate(F.greatest(F.count("*"), F.lit(1)), max_docs)).first()[0]
    chosen = labels.where(unit_hash("doc_id") < rate)

    def featurize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [counted(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype(str), "quality": batch["quality"],
                                "seen": [x[0].astype(np.uint16).tobytes() for x in found],
                                "counts": [x[1].astype(np.uint32).tobytes() for x in found]})

    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(chosen, "doc_id")
            .mapInPandas(featurize, "doc_id string, quality int, seen binary, counts binary")
            .toPandas().sort_values(["doc_id", "quality"]))
    return fit([(np.frombuffer(s, np.uint16).astype(np.int64), np.frombuffer(c, np.uint32), int(q > 0))
                for s, c, q in zip(rows["seen"], rows["counts"], rows["quality"])])


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for each row of ``docs``, from its whole text alone.

    Null and empty texts have no subwords and get the model's base rate.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "score": [shared.value.score(text) for text in batch["text"]]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        apply, f"doc_id {id_type}, score double")


def document_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """The quality of every document, learned from the labelled ones outside the held-out fifth."""
    docs = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return score(docs, train(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
