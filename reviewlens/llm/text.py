"""Words and shingles of a text as 64-bit hashes, and what else the operators share.

A word is a maximal run of bytes other than the six ASCII whitespace
characters. Hashes are the same in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.session import shared_dir

IS_SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", dtype=np.uint8))
#: Odd multipliers, one for each place in a run of words.
PLACES = np.random.default_rng(20).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(data: bytes | None, lower: bool = False) -> np.ndarray:
    """One hash per word of a UTF-8 text, in order; none for null or blank texts. ``lower`` folds A-Z."""
    words = ((data or b"").lower() if lower else data or b"").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def word_chunks(texts, lower: bool = False, most: int = 1 << 19) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The word hashes of many texts, joined in chunks of about ``most`` words.

    Yields the place of the chunk's first text, the words, and the bounds of
    each text in them (one more than there are texts).
    """
    first, held, bounds = 0, [], [0]
    for k, text in enumerate(texts):
        held.append(word_hashes(text, lower))
        bounds.append(bounds[-1] + len(held[-1]))
        if bounds[-1] >= most:
            yield first, np.concatenate(held), np.array(bounds)
            first, held, bounds = k + 1, [], [0]
    if held:
        yield first, np.concatenate(held), np.array(bounds)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; a shorter text is one run, an empty one has none."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        total += words[k:k + n] * PLACES[k]
    return mix(total)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the documents kept apart from training: one in ``folds``, by their id alone."""
    return F.crc32(doc_id.cast("string")) % folds == 0


def sample_rate(count: Column, most: int) -> Column:
    """The share of ``count`` rows to take so that about ``most`` are taken."""
    return F.least(F.lit(1.0), most / count)


def unit_hash(*columns: Column | str) -> Column:
    """A repeatable pseudo-random number in [0, 1) made from the columns' values."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) / float(1 << 40)


def settle(df: DataFrame) -> DataFrame:
    """Store ``df`` in the cluster's shared folder, so that later steps read it instead of redoing it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
