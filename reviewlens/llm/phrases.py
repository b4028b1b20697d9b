"""Phrase collocations, mined with Rabin-Karp fingerprints.

Prefix polynomials over the bytes of many texts give the fingerprint of every
run of words by two look-ups. Only fingerprints are dealt and added up, each
with a mark of where its phrase occurs; the phrases themselves are cut out of
the texts for the few frequent fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.bloom import BlockedBloom
from reviewlens.llm.text import mix, read, settle
from reviewlens.operators.sizing import bounded_rows, effective_bound
from reviewlens.operators.topk import top_k_per_group

LONGEST = 3
BLOCK_BYTES = 1 << 19
RUNS_PER_COUNT = 1 << 20
#: The low bits of a mark name a document, the others hold more bits of the phrase's fingerprint.
DOC_BITS = 44
WORD, BLANK, PIECE_END = 0, 1, 2
KIND = np.zeros(256, dtype=np.uint8)
KIND[list(b" \t")] = BLANK
KIND[list(b".,;:!?\n\v\f\r")] = PIECE_END
PIECE_ENDS = [bytes([k]) for k in np.flatnonzero(KIND == PIECE_END)]


@lru_cache(maxsize=2)
def _constants(seed: int) -> tuple[np.ndarray, int]:
    """A random value for each byte, the same for all that separate words, and an odd base."""
    rng = np.random.default_rng([11, seed])
    values = rng.integers(1, 2**64, 256, dtype=np.uint64)
    values[KIND != WORD] = values[ord(" ")]
    return values, int(rng.integers(2**62, dtype=np.uint64)) * 4 + 3


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    """``base`` to the power of 0, 1, ... ``size`` - 1, modulo 2**64."""
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


class Runs:
    """The words of many UTF-8 texts, A-Z folded, and fingerprints of the runs they form within pieces of a text."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b"\n".join([*texts, b""]).lower(), dtype=np.uint8)
        kind = KIND[data]
        edges = np.diff((kind == WORD).view(np.int8), prepend=np.int8(0))
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        self.piece = np.cumsum(kind == PIECE_END)[starts]
        self.text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
        # Words with one separator after each, so that equal phrases have equal bytes however they are spaced.
        kept = kind == WORD
        kept[ends] = True
        self.data = data[kept]
        self.starts = np.concatenate([[0], np.cumsum(ends - starts + 1)[:-1]]).astype(np.int64) if len(starts) else starts
        self.ends = self.starts + (ends - starts)

    def bounds(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each run of ``size`` words within a piece starts, and where its bytes end; one empty run a word for 0."""
        first = np.arange(len(self.starts) - max(size - 1, 0))
        if size == 0:
            return first, self.starts
        last = first + size - 1
        inside = self.piece[first] == self.piece[last]
        return first[inside], self.ends[last[inside]]

    def prefixes(self, seed: int) -> np.ndarray:
        values, base = _constants(seed)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        size = 1 << max(len(self.data), 1).bit_length()
        np.cumsum(values[self.data] * _powers(base, size)[:len(self.data)], out=sums[1:])
        return sums

    def hashes(self, prefixes: np.ndarray, seed: int, first: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The polynomial of each run's bytes, whatever its place."""
        inverse = pow(_constants(seed)[1], -1, 2**64)
        size = 1 << max(len(self.data), 1).bit_length()
        starts = self.starts[first]
        return (prefixes[ends] - prefixes[starts]) * _powers(inverse, size)[starts]

    def fingerprints(self, seed: int, languages: np.ndarray, sizes: Sequence[int],
                     common: BlockedBloom | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Each size with the first word, end, fingerprint and further bits of every run.

        ``languages`` has a number for each text; equal phrases of different
        languages get different fingerprints. With ``common`` only runs are
        given of which it may hold both parts that are a word shorter.
        """
        one, two = (self.prefixes(2 * seed + k) for k in range(2))

        def prints(first: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return mix(self.hashes(one, 2 * seed, first, ends) + languages[self.text[first]])

        for size in sizes:
            first, ends = self.bounds(size)
            if common is not None:
                part, part_ends = self.bounds(size - 1)
                held = np.zeros(len(self.starts), dtype=bool)
                held[part[common.may_hold(prints(part, part_ends).view(np.int64))]] = True
                both = held[first] & held[first + 1]
                first, ends = first[both], ends[both]
            if len(first):
                yield size, first, ends, prints(first, ends), mix(self.hashes(two, 2 * seed + 1, first, ends)) >> np.uint64(DOC_BITS)


def segments(text: bytes) -> Iterator[bytes]:
    """The text in parts of up to ``BLOCK_BYTES`` that end where a piece does; a longer piece is a part of its own."""
    start = 0
    while len(text) - start > BLOCK_BYTES:
        cut = max(text.rfind(end, start, start + BLOCK_BYTES) for end in PIECE_ENDS) + 1
        if cut <= start:
            cut = min((k for k in (text.find(end, start) for end in PIECE_ENDS) if k >= 0), default=len(text) - 1) + 1
        yield text[start:cut]
        start = cut
    yield text[start:]


def blocks(batch: pd.DataFrame) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Parts of consecutive texts with about ``BLOCK_BYTES`` in all, and the ``language`` and ``doc`` of each."""
    parts, rows, size = [], [], 0
    language, doc = (batch[c].to_numpy().view(np.uint64) for c in ("language", "doc"))
    for k, text in enumerate(batch["text"]):
        for part in segments(text):
            if parts and size + len(part) > BLOCK_BYTES:
                yield parts, language[rows], doc[rows]
                parts, rows, size = [], [], 0
            parts.append(part)
            rows.append(k)
            size += len(part)
    if parts:
        yield parts, language[rows], doc[rows]


def count_runs(batches: Iterator[pd.DataFrame], seed: int, bucket_bits: int, sizes: Sequence[int],
               common: BlockedBloom | None) -> Iterator[pd.DataFrame]:
    """``bucket, prints, marks, counts`` of the runs of ``text, language, doc``, added up over many texts at a time.

    A row holds arrays for all fingerprints with the same first ``bucket_bits``
    bits, which is about half as much to move as a row for each of them.
    """

    def added(prints: np.ndarray, marks: np.ndarray) -> pd.DataFrame:
        order = np.argsort(prints, kind="stable")
        prints, marks = prints[order], marks[order]
        more = (marks >> np.uint64(DOC_BITS)).astype(np.int32)
        change = np.flatnonzero(np.concatenate([[True], (prints[1:] != prints[:-1]) | (more[1:] != more[:-1])]))
        counts = np.diff(change, append=len(prints)).astype(np.int32)
        prints, marks = prints[change], marks[change]
        bucket = (prints >> np.uint64(64 - bucket_bits)).astype(np.int32)
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
        split = lambda values: np.split(values, cuts[1:])
        return pd.DataFrame({"bucket": bucket[cuts], "prints": split(prints.view(np.int64)), "marks": split(marks.view(np.int64)),
                             "counts": split(counts)})

    held = {words: [] for words in sizes}
    size = 0

    def release() -> Iterator[pd.DataFrame]:
        for runs in held.values():
            if runs:
                columns = [np.concatenate(x) for x in zip(*runs)]
                runs.clear()
                yield added(*columns)

    for batch in batches:
        for parts, languages, doc in blocks(batch):
            runs = Runs(parts)
            for words, first, _, prints, more in runs.fingerprints(seed, languages, sizes, common):
                held[words].append((prints, (more << np.uint64(DOC_BITS)) | doc[runs.text[first]]))
                size += len(prints)
            if size >= RUNS_PER_COUNT:
                yield from release()
                size = 0
    yield from release()


def cut_out(batches: Iterator[pd.DataFrame], seed: int) -> Iterator[pd.DataFrame]:
    """``print, more, lang, phrase`` for the fingerprints ``wanted`` of each row's text."""
    for batch in batches:
        found = []
        for text, language, lang, wanted in zip(batch["text"], batch["language"], batch["lang"], batch["wanted"]):
            wanted = np.asarray(wanted, dtype=np.int64).view(np.uint64)
            for part in segments(text):
                runs = Runs([part])
                for _, first, ends, prints, more in runs.fingerprints(seed, np.array([language]).view(np.uint64), range(LONGEST + 1)):
                    hits = np.flatnonzero(np.isin(prints, wanted))
                    for k in hits[np.unique(np.stack([prints[hits], more[hits]]), axis=1, return_index=True)[1]]:
                        words = runs.data[runs.starts[first[k]]:ends[k]]
                        phrase = np.where(KIND[words] == WORD, words, ord(" ")).astype(np.uint8).tobytes().decode()
                        found.append((prints[k:k + 1].view(np.int64)[0], int(more[k]), lang, phrase))
        yield pd.DataFrame(found, columns=["print", "more", "lang", "phrase"])


def frequent_runs(rows: DataFrame, least: int, seed: int, sizes: Sequence[int], common: BlockedBloom | None = None) -> DataFrame:
    """``print, more, n, low, high``: the fingerprints of at least ``least`` runs, and the first and last of their marks."""
    spark = rows.sparkSession
    # A few buckets for each partition of a shuffle keep the partitions even.
    bucket_bits = (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length()
    filtered = spark.sparkContext.broadcast(common)
    runs = rows.select("language", "text", "doc").mapInPandas(
        lambda batches: count_runs(batches, seed, bucket_bits, sizes, filtered.value),
        "bucket int, prints array<long>, marks array<long>, counts array<int>")
    # Each task has added up its own runs already, so buckets are dealt as they are and added up where they arrive.
    dealt = runs.repartition("bucket").select("bucket", F.inline(F.arrays_zip("prints", "marks", "counts")).alias("print", "mark", "n"))
    return settle(dealt.groupBy("bucket", "print", F.shiftrightunsigned("mark", DOC_BITS).alias("more")).agg(
        F.sum("n").alias("n"), F.min("mark").alias("low"), F.max("mark").alias("high")).where(F.col("n") >= least).drop("bucket"))


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, n`` for each run of up to ``LONGEST`` words that occurs ``least`` times in its language.

    The empty phrase has the number of all words. A phrase is no more frequent
    than its parts, so sizes are counted one after another, and a Bloom filter
    of the frequent runs of one size spares counting most runs of the next.
    Should two phrases share a
    fingerprint, which the texts at its first and last mark tell, all are
    counted anew with other polynomials.
    """
    lang = F.coalesce("lang", F.lit("und"))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("language"), text.cast("binary").alias("text"),
                       F.shiftrightunsigned(F.xxhash64(lang, text), 64 - DOC_BITS).alias("doc"))
    # Copies of a text have the same mark; one of them is enough to cut phrases out of.
    texts = rows.dropDuplicates(["doc", "lang"])
    seed = 0
    while True:
        frequent = longest = frequent_runs(rows, least, seed, (0, 1))
        for size in range(2, LONGEST + 1):
            longest = frequent_runs(rows, least, seed, (size,), BlockedBloom.of(longest, "print"))
            frequent = frequent.unionByName(longest)
        wanted = (frequent.select("print", F.explode(F.array("low", "high")).alias("mark"))
                  .groupBy(F.col("mark").bitwiseAND((1 << DOC_BITS) - 1).alias("doc")).agg(F.collect_set("print").alias("wanted")))
        found = (texts.join(wanted, "doc").select("text", "language", "lang", "wanted")
                 .mapInPandas(lambda batches, seed=seed: cut_out(batches, seed), "print long, more long, lang string, phrase string")
                 .groupBy("print", "more").agg(F.min("lang").alias("lang"), F.min("phrase").alias("phrase"), F.max("phrase").alias("other")))
        counts = settle(frequent.select("print", "more", "n").join(found, ["print", "more"]))
        if counts.where("phrase <> other").isEmpty():
            return counts.select("lang", "phrase", "n")
        seed += 1


def association(both: Column, left: Column, right: Column) -> Column:
    """A million times the squared count of a phrase over the counts of its parts, rounded down; exact for any counts."""
    whole = lambda c: c.cast("decimal(15,0)")
    return F.call_function("div", (whole(both) * whole(both) * F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(38,0)"),
                           whole(left) * whole(right)).cast("long")


def collocations(docs: DataFrame, least: int = 10, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``LONGEST`` words of each language whose words attract each other most.

    Gives ``lang, rank, phrase, a, l, r, n, score``: how often the phrase and
    its two parts occur, and all words of the language. A phrase is cut where
    its score is lowest. A phrase that mostly occurs within a longer frequent
    one is left out. Null languages count as ``und`` and null texts as empty;
    repeated rows count each time, and an empty table gives an empty result.
    """
    counts = phrase_counts(docs, least)
    small = bounded_rows(counts, effective_bound(counts, None))
    side = F.broadcast if small else lambda df: df
    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("size")).where("size > 1")

    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    k = F.col("k")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), k).alias("left"), part(k + 1, F.col("size") - k).alias("right"))
    for column, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(side(counts.select("lang", F.col("phrase").alias(column), F.col("n").alias(name))), ["lang", column])
    cuts = cuts.withColumn("score", association(F.col("a"), F.col("l"), F.col("r")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    within = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda start: part(start, size))))
    covered = (phrases.where("size > 2").select("lang", F.explode(within).alias("phrase"), "a")
               .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(covered, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    ranked = top_k_per_group(kept, ["lang"], [F.desc("score"), F.desc("a")], top, "phrase")
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return collocations(read(spark, folder, "documents"))
