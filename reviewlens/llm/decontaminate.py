"""Benchmark decontamination by spaced-seed hashing.

A seed is a mask over a run of words: words under a 0 are ignored, so a run
still hashes alike after a word there was replaced. Runs of the corpus whose
hash is also a benchmark hash are hits; around each hit the two texts are laid
over each other and compared word by word, which tolerates substitutions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.bloom import BlockedBloom
from reviewlens.llm.text import PLACES, mix, read, settle, word_chunks, word_hashes

#: With one word in six replaced, or two neighbours in eleven, one of these still fits between.
SEEDS = ("111101111", "110111011", "11111")
#: Words compared at a time, and the share of them that must agree. A shorter benchmark text is compared whole.
WINDOW, AGREE = 13, 0.8


def seed_hashes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``places, hashes``: the hash under each seed of each run of words that is long enough for it."""
    places, hashes = [], []
    for number, seed in enumerate(SEEDS):
        n = len(words) - len(seed) + 1
        if n > 0:
            total = np.full(n, number, dtype=np.uint64)
            for k, used in enumerate(seed):
                if used == "1":
                    total += words[k:k + n] * PLACES[k]
            places.append(np.arange(n))
            hashes.append(mix(total).view(np.int64))
    if not places:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    return np.concatenate(places), np.concatenate(hashes)


def _regions(batches: Iterator[pd.DataFrame], known: BlockedBloom) -> Iterator[pd.DataFrame]:
    """The parts of each text around runs that may be in a benchmark, with those runs."""
    for batch in batches:
        rows = []
        for first, words, bounds in word_chunks(batch["text"], lower=True):
            places, hashes = seed_hashes(words)
            hit = known.may_hold(hashes)
            order = np.argsort(places[hit], kind="stable")
            places, hashes = places[hit][order], hashes[hit][order]
            owner = np.searchsorted(bounds, places, side="right") - 1
            apart = (np.diff(places) > 2 * WINDOW) | (np.diff(owner) > 0)
            for part in np.split(np.arange(len(places)), np.flatnonzero(apart) + 1):
                if len(part):
                    text = owner[part[0]]
                    start = max(bounds[text], places[part[0]] - WINDOW)
                    end = min(bounds[text + 1], places[part[-1]] + 2 * WINDOW)
                    rows.append((batch["doc_id"].iloc[first + text], words[start:end].tobytes(),
                                 places[part] - start, hashes[part]))
        yield pd.DataFrame(rows, columns=["doc_id", "words", "places", "hashes"])


def _seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for item, text in zip(batch["item"], batch["text"]):
            places, hashes = seed_hashes(word_hashes(text, lower=True))
            yield pd.DataFrame({"item": item, "item_place": places, "hash": hashes})


def agreement(words: np.ndarray, item: np.ndarray, shift: int) -> float:
    """The largest share of equal words in a window, with ``item`` laid over ``words`` from ``shift`` on."""
    start, end = max(0, shift), min(len(words), shift + len(item))
    size = min(WINDOW, len(item))
    if not size or end - start < size:
        return 0.0
    equal = np.concatenate(([0], np.cumsum(words[start:end] == item[start - shift:end - shift])))
    return float((equal[size:] - equal[:-size]).max() / size)


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch["agreement"] = [
            agreement(np.frombuffer(words, dtype=np.uint64), word_hashes(text, lower=True), shift)
            for words, text, shift in zip(batch["words"], batch["text"], batch["shift"])]
        yield batch[["doc_id", "item", "agreement"]]


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, agreement`` for each document and benchmark text that share a passage.

    They share one where at least ``AGREE`` of ``WINDOW`` words in a row agree,
    A-Z and a-z alike. Benchmark texts of under five words can't be found. Null
    and empty texts on either side share nothing; repeated rows count once.
    """
    items = (benchmark.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null")
             .distinct().withColumn("item", F.xxhash64("item_id", "text")))
    seeds = settle(items.select("item", "text").mapInPandas(_seeds, "item long, item_place long, hash long"))
    known = docs.sparkSession.sparkContext.broadcast(BlockedBloom.of(seeds, "hash"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    regions = settle(docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        lambda batches: _regions(batches, known.value),
        f"doc_id {id_type}, words binary, places array<long>, hashes array<long>")
        .withColumn("region", F.monotonically_increasing_id()))
    runs = regions.select("region", F.explode(F.arrays_zip("places", "hashes")).alias("run"))
    laid = (runs.select("region", "run.places", F.col("run.hashes").alias("hash")).join(seeds, "hash")
            .select("region", "item", (F.col("places") - F.col("item_place")).alias("shift")).distinct())
    compared = (laid.join(regions.select("region", "doc_id", "words"), "region").join(items, "item")
                .select("doc_id", "item", "words", "text", "shift")
                .mapInPandas(_compare, f"doc_id {id_type}, item long, agreement double"))
    return (compared.where(F.col("agreement") >= AGREE).join(items.select("item", "item_id"), "item")
            .groupBy("doc_id", "item_id").agg(F.max("agreement").alias("agreement")))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark text, with that text."""
    return overlaps(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
