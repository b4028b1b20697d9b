"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.text import PLACES, held_out, read, sample_rate, unit_hash

UNDETERMINED = "und"
BUCKETS = 1 << 15
_SLICE = 1 << 20
_fold: np.ndarray | None = None


def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space where it is no letter."""
    global _fold
    if _fold is None:
        table = np.full(0x110000, 32, dtype=np.uint32)
        for code in range(0x110000):
            char = chr(code)
            if char.isalpha():
                low = char.lower()
                table[code] = ord(low) if len(low) == 1 else code
        _fold = table
    return _fold


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of the text's character pairs and triples, a slice of a long text at a time.

    Case is folded and each run of other characters counts as one space.
    Yields nothing for a text without letters.
    """
    for at in range(0, len(text or ""), _SLICE):
        codes = _letters()[np.frombuffer(text[at:at + _SLICE].encode("utf-32-le"), dtype=np.uint32)]
        codes = np.concatenate(([32], codes, [32])).astype(np.uint64)
        keep = np.ones(len(codes), dtype=bool)
        keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
        codes = codes[keep]
        if len(codes) > 2:
            pairs = codes[:-1] << np.uint64(21) | codes[1:]
            triples = pairs[:-1] << np.uint64(21) | codes[2:]
            yield (np.concatenate((pairs, triples)) * PLACES[0] >> np.uint64(49)).astype(np.int64)


@dataclass
class LanguageModel:
    """``log_prob[bucket, language]`` and ``log_prior[language]`` of the learned languages."""

    languages: list[str]
    log_prob: np.ndarray
    log_prior: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability; ``und`` and 0 without letters."""
        total = None
        for grams in ngrams(text):
            part = self.log_prob[grams].sum(axis=0, dtype=np.float64)
            total = part if total is None else total + part
        if total is None or not self.languages:
            return UNDETERMINED, 0.0
        total += self.log_prior
        best = int(total.argmax())
        return self.languages[best], float(1.0 / np.exp(total - total[best]).sum())


def train(docs: DataFrame, max_docs_per_language: int = 3000, smoothing: float = 0.5) -> LanguageModel:
    """Fit the model to ``docs`` (doc_id, text, lang).

    About ``max_docs_per_language`` documents of each language are used, chosen
    by a hash of their id; that bounds the work, and the n-gram counts of the
    chosen whole texts are summed by Spark. Rows without text or language are
    left out. With no rows the model knows no language and answers ``und``.
    """
    docs = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["rate"] for r in docs.groupBy("lang").agg(
        sample_rate(F.count("*"), max_docs_per_language).alias("rate")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    rates = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])
    chosen = docs.where(unit_hash("doc_id") < rates[F.col("lang")])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                for grams in ngrams(text):
                    mine = totals.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                    mine += np.bincount(grams, minlength=BUCKETS)
        for lang, mine in totals.items():
            seen = np.flatnonzero(mine)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": mine[seen]})

    counted = (chosen.select("text", "lang").mapInPandas(count, "lang string, bucket long, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full((BUCKETS, len(languages)), smoothing)
    place = {lang: k for k, lang in enumerate(languages)}
    counts[counted["bucket"].to_numpy(dtype=np.int64), counted["lang"].map(place).to_numpy(dtype=np.int64)] += counted["n"].to_numpy(dtype=np.float64)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32),
                         np.full(len(languages), -np.log(len(languages))))


def language_of(spark: SparkSession, model: LanguageModel) -> Callable[[str], Column]:
    """A column function that gives ``lang_pred, score`` of a whole text.

    A null text or one without letters is ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang_pred", "score"])

    return predict


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the language labels of four documents in five."""
    docs = read(spark, folder, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       language_of(spark, model)("text").alias("found")).select("doc_id", "held_out", "found.*")
