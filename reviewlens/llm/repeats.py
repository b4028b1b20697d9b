"""Removal of repeated passages by a hash-compared suffix sort.

A passage is a string of ``LENGTH`` bytes that starts at more than one place of
the corpus. Sorting every suffix of a corpus would move it many times over, so
only anchors are sorted: every passage contains the place whose short string
has the smallest hash in it, and equal passages have it at the same distance.
The texts around anchors with the same short string are sorted by what follows
and by what precedes the anchor. Prefix polynomial hashes and binary search give
the common extension of two of them, which makes a comparison logarithmic; the
neighbours in both orders have the longest extensions, and their bytes are
compared before anything is removed. An anchor's string with more surroundings
than one task should sort has its passages counted by digest instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.bins import bins, join_counted, together, whole_bins
from reviewlens.llm.bloom import BlockedBloom, may_be_in
from reviewlens.llm.text import mix, read, settle
from reviewlens.operators.sizing import broadcast_if_bounded

#: Bytes of a passage, of an anchor's string, and before an anchor within a passage at most.
LENGTH, GRAM = 200, 50
BEFORE = LENGTH - GRAM
AROUND = BEFORE + LENGTH
#: What tells texts apart: the document's id, and a hash of the text for ids that are null or come with several texts.
ID = ["doc", "version"]
#: Texts around anchors that one task compares at a time.
MOST_AROUND = 8192
#: Rows that a task gathers before it hands them on.
MOST_ROWS = 20_000
_SLICE = 1 << 19
_PLACE = np.uint64((1 << 20) - 1)
_BYTE = np.random.default_rng(7).integers(0, 2**63, 257, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWER = np.cumprod(np.full(_SLICE + 4 * LENGTH, 0x9E3779B97F4A7C15, dtype=np.uint64))


def anchors(data: bytes) -> np.ndarray:
    """Rows ``place, gram, low, high``, with a column for each anchor of a text.

    ``gram`` is a hash of the anchor's string; its passages start ``low`` to
    ``high`` bytes before it.
    """
    found = []
    for at in range(0, max(0, len(data) - LENGTH + 1), _SLICE):
        left = max(0, at - BEFORE)
        buf = np.frombuffer(data[left:at + _SLICE + 2 * LENGTH], dtype=np.uint8)
        sums = np.zeros(len(buf) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[buf] * _POWER[:len(buf)], out=sums[1:])

        def hashed(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            return (sums[end] - sums[start]) * _POWER[len(_POWER) - 1 - start]

        start = np.arange(len(buf) - GRAM + 1)
        grams = mix(hashed(start, start + GRAM))
        # The smallest hash of each run of places, from running minima to both sides within blocks of that length.
        run, ranked = BEFORE + 1, (grams & ~_PLACE) | start.astype(np.uint64)
        blocks = np.full((len(ranked) // run + 2) * run, np.iinfo(np.uint64).max, dtype=np.uint64)
        blocks[:len(ranked)] = ranked
        blocks = blocks.reshape(-1, run)
        ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        behind = np.minimum.accumulate(blocks, axis=1).ravel()
        passages = np.arange(at - left, min(len(buf) - LENGTH, at - left + _SLICE - 1) + 1)
        least = np.minimum(ahead[passages], behind[passages + run - 1]) & _PLACE
        change = np.flatnonzero(np.diff(least, prepend=_PLACE))
        place = least[change].astype(np.int64)
        until = np.append(change[1:], len(least)) - 1
        found.append(np.stack((place + left, grams[place].view(np.int64), place - passages[until], place - passages[change])))
    rows = np.concatenate(found, axis=1) if found else np.empty((4, 0), dtype=np.int64)
    # An anchor with passages in two slices was found in both.
    _, once = np.unique(rows[0], return_index=True)
    if len(once) < rows.shape[1]:
        low, high = np.minimum.reduceat(rows[2], once), np.maximum.reduceat(rows[3], once)
        rows = np.concatenate((rows[:2, once], low[None], high[None]))
    return rows


def digest(text: bytes, before: int = 0) -> bytes:
    """Tells texts apart that no 64-bit hash should: equal only for equal bytes with the anchor at the same place."""
    return blake2b(text, digest_size=16, salt=before.to_bytes(2, "big")).digest()


class Suffixes:
    """Texts around anchors as rows of a table, aligned at the anchor, with their prefix hashes."""

    def __init__(self, texts: list[bytes], before: np.ndarray):
        self.codes = np.zeros((len(texts), AROUND), dtype=np.int16)
        for k, (text, n) in enumerate(zip(texts, before)):
            self.codes[k, BEFORE - n:BEFORE - n + len(text)] = np.frombuffer(text, dtype=np.uint8)
            self.codes[k, BEFORE - n:BEFORE - n + len(text)] += 1
        self.sums = np.zeros((len(texts), AROUND + 1), dtype=np.uint64)
        np.cumsum(_BYTE[self.codes] * _POWER[:AROUND], axis=1, out=self.sums[:, 1:])

    def common(self, a: np.ndarray, b: np.ndarray, start: np.ndarray, step: int) -> np.ndarray:
        """How far rows ``a`` and ``b`` agree from column ``start`` on, to the right (step 1) or left (-1)."""
        size = np.zeros(len(a), dtype=np.int64)
        for more in (256, 128, 64, 32, 16, 8, 4, 2, 1):
            end = start + step * (size + more)
            inside = (end >= 0) & (end <= AROUND)
            end = np.where(inside, end, start)
            equal = self.sums[a, end] - self.sums[a, start] == self.sums[b, end] - self.sums[b, start]
            size += more * (equal & inside)
        return size

    def above(self, a: np.ndarray, b: np.ndarray, start: np.ndarray, step: int) -> np.ndarray:
        """Where row ``a`` comes after row ``b``."""
        size = self.common(a, b, start, step)
        at = np.clip(start + step * size - (step < 0), 0, AROUND - 1)
        return self.codes[a, at] > self.codes[b, at]

    def sort(self, rows: np.ndarray, kind: np.ndarray, start: np.ndarray, step: int) -> np.ndarray:
        """Merge sort of ``rows`` within each run of equal ``kind``, all runs at once: the new order."""
        n = len(rows)
        first = np.flatnonzero(np.diff(kind, prepend=kind[:1] - 1)) if n else np.empty(0, np.int64)
        sizes = np.diff(np.append(first, n))
        base, size = np.repeat(first, sizes), np.repeat(sizes, sizes)
        order, width = np.arange(n), 1
        while n and width < sizes.max():
            live = np.flatnonzero(size > width)
            rank = live - base[live]
            mine = rank // width
            low = base[live] + np.minimum((mine ^ 1) * width, size[live])
            high = base[live] + np.minimum(((mine ^ 1) + 1) * width, size[live])
            begin = low.copy()
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                own, other = order[live[open_]], order[middle]
                later = np.where(mine[open_] % 2 == 0, self.above(rows[own], rows[other], start[own], step),
                                 ~self.above(rows[other], rows[own], start[own], step))
                low[open_] = np.where(later, middle + 1, low[open_])
                high[open_] = np.where(later, high[open_], middle)
            place = base[live] + mine // 2 * 2 * width + rank % width + low - begin
            merged = order.copy()
            merged[place] = order[live]
            order, width = merged, width * 2
        return order


def repeated(texts: list[bytes], before: np.ndarray, kind: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """``row, first, last`` of each part of a text that is in a passage shared with another row of its ``kind``.

    ``before`` is where a text's anchor is, and its own passages start ``low``
    to ``high`` bytes before that; rows of a kind stand together.
    """
    table, n = Suffixes(texts, before), len(texts)
    rows, at = np.arange(n), np.full(n, BEFORE)
    spans, reach = [], np.zeros((n, 2), dtype=np.int64)
    possible = np.arange(BEFORE + 1)[None]
    done = np.zeros((n, BEFORE + 1), dtype=bool)
    for step in (1, -1):
        order = table.sort(rows, kind, at, step)
        near = np.flatnonzero(kind[order][1:] == kind[order][:-1])
        for a, b in ((order[near], order[near + 1]), (order[near + 1], order[near])):
            equal = (table.codes[a] == table.codes[b]) & (table.codes[a] > 0)
            right = np.where(equal[:, BEFORE:].all(axis=1), LENGTH, equal[:, BEFORE:].argmin(axis=1))
            left = np.where(equal[:, :BEFORE].all(axis=1), BEFORE, equal[:, :BEFORE][:, ::-1].argmin(axis=1))
            np.maximum.at(reach, (a, 0), left)
            np.maximum.at(reach, (a, 1), right)
            long = left + right >= LENGTH
            spans.append(np.stack((a, before[a] - left, before[a] + right))[:, long])
            done[a] |= (possible <= left[:, None]) & (possible >= LENGTH - right[:, None])
    # A third row may share a passage with neither neighbour's extension: such passages are sorted themselves.
    may = (possible <= np.minimum(reach[:, :1], high[:, None])) & (possible >= np.maximum(LENGTH - reach[:, 1:], low[:, None]))
    unsure = may & ~done
    if unsure.any():
        first = np.flatnonzero(np.diff(kind, prepend=kind[:1] - 1))
        asked = np.repeat(np.logical_or.reduceat(unsure, first, axis=0), np.diff(np.append(first, n)), axis=0)
        offset, row = np.nonzero((may & asked).T)
        group = offset * (int(n) + 1) + np.searchsorted(first, row, side="right")
        start = BEFORE - offset
        order = table.sort(row, group, start, 1)
        near = np.flatnonzero(group[order][1:] == group[order][:-1])
        a, b = order[near], order[near + 1]
        passage = np.lib.stride_tricks.sliding_window_view(table.codes, LENGTH, axis=1)
        same = np.flatnonzero(table.common(row[a], row[b], start[a], 1) >= LENGTH)
        for part in np.array_split(same, len(same) // 16384 + 1):
            a_, b_ = a[part], b[part]
            equal = (passage[row[a_], start[a_]] == passage[row[b_], start[b_]]).all(axis=1)
            for k in (a_[equal], b_[equal]):
                begin = before[row[k]] - offset[k]
                spans.append(np.stack((row[k], begin, begin + LENGTH)))
    return np.concatenate(spans, axis=1) if spans else np.empty((3, 0), dtype=np.int64)


def maximal(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans (first, last) as maximal runs in order."""
    runs: list[list[int]] = []
    for first, last in sorted(spans):
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], last)
        else:
            runs.append([first, last])
    return [(a, b) for a, b in runs]


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``ID`` and ``first, last``: byte spans of ``docs`` (``ID``, binary text) whose union all repeated passages make up."""

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [anchors(text or b"")[1] for text in batch["text"]]
            gram, n = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"gram": gram, "n": n})

    shared = docs.mapInPandas(grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where("n > 1")
    known = docs.sparkSession.sparkContext.broadcast(BlockedBloom.of(settle(shared.select("gram")), "gram"))

    columns = [*ID, "first", "last", "place", "gram", "around", "low", "high"]

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, version, text in zip(batch["doc"], batch["version"], batch["text"]):
                if len(rows) > MOST_ROWS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
                found = anchors(text or b"")
                for place, gram, low, high in found[:, known.value.may_hold(found[1])].T.tolist():
                    first, last = max(0, place - BEFORE), min(len(text), place + LENGTH)
                    rows.append((doc, version, first, last, place, gram, digest(text[first:last], place - first), low, high))
            yield pd.DataFrame(rows, columns=columns)

    found = settle(docs.mapInPandas(places, "doc long, version long, first long, last long, place long, gram long, "
                                            "around binary, low long, high long"))
    texts = found.groupBy("gram", "around").agg(
        F.count("*").alias("n"), F.min(F.struct(*ID, "place", "first", "last", "low", "high")).alias("one"))
    # The same text around an anchor twice: all of it is repeated, and one of them stands for all.
    whole = join_counted(found, texts.where("n > 1").select("gram", "around", "n"), ["gram", "around"], "n").where(
        F.col("last") - F.col("first") >= LENGTH).select(*ID, "first", "last")
    chosen = texts.select("gram", "one.*", F.xxhash64("one").alias("member"))
    crowded, _ = broadcast_if_bounded(settle(chosen.groupBy("gram").count().where(F.col("count") > MOST_AROUND).select("gram")))
    alone = chosen.join(crowded, "gram", "left_semi").withColumn("bin", F.col("member"))
    chosen = settle(
        bins(chosen.join(crowded, "gram", "left_anti"), "gram", "member", F.lit(1), MOST_AROUND).withColumn("crowded", F.lit(False))
        .unionByName(alone.drop("gram").withColumn("crowded", F.lit(True))).drop("member"))
    cut = F.expr("substring(text, first + 1, last - first)")
    around = chosen.join(docs.where(may_be_in(chosen, ID)).dropDuplicates(ID), ID).select(
        "bin", "crowded", *ID, "first", "low", "high", (F.col("place") - F.col("first")).alias("before"), cut.alias("text"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_bins(batches):
            few, many = (rows[rows["crowded"] == c].reset_index(drop=True) for c in (False, True))
            if len(few):
                row, begin, end = repeated(list(few["text"]), *[few[c].to_numpy() for c in ("before", "bin", "low", "high")])
                start = few["first"].to_numpy()[row]
                yield pd.DataFrame({**{c: few[c].to_numpy()[row] for c in ID}, "first": start + begin, "last": start + end,
                                    "passage": None})
            asked = many[[*ID, "first", "low", "high", "before", "text"]]
            for at in range(0, len(asked), MOST_ROWS // BEFORE):
                yield pd.DataFrame(
                    [(doc, version, first + k, first + k + LENGTH, digest(text[k:k + LENGTH]))
                     for doc, version, first, low, high, before, text in asked[at:at + MOST_ROWS // BEFORE].itertuples(index=False)
                     for k in range(before - high, before - low + 1)],
                    columns=[*ID, "first", "last", "passage"])

    compared = settle(together(around).mapInPandas(compare, "doc long, version long, first long, last long, passage binary"))
    counted = compared.where("passage is not null")
    again = join_counted(counted, counted.groupBy("passage").agg(F.count("*").alias("n")).where("n > 1"), ["passage"], "n")
    return whole.unionByName(compared.where("passage is null").unionByName(again.drop("n")).drop("passage"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, text, n_bytes, n_removed, n_spans`` for every row of ``docs``, without its repeated passages.

    The texts are bytes. Each byte of a passage that starts anywhere else goes,
    in all its copies; passages never cross documents. A null text is empty.
    Repeated rows are copies of each other, and ids may be null or repeated.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    texts = texts.select("doc_id", "text", F.coalesce("doc_id", F.lit(0)).alias("doc"), F.xxhash64("text").alias("version"))
    spans = settle(repeated_spans(texts.select(*ID, "text")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, first, last in zip(batch["doc_id"], batch["text"], batch["firsts"], batch["lasts"]):
                runs = [] if first is None else maximal(list(zip(first, last)))
                ends = [0, *[end for _, end in runs]]
                kept = b"".join(text[a:b] for a, b in zip(ends, [*[start for start, _ in runs], len(text)]))
                rows.append((doc_id, kept, len(text), len(text) - len(kept), len(runs)))
            yield pd.DataFrame(rows, columns=["doc_id", "text", "n_bytes", "n_removed", "n_spans"])

    # Only texts that may have a repeated passage are moved to their spans.
    here = may_be_in(spans, ID)
    gathered = spans.distinct().groupBy(*ID).agg(F.collect_list(F.struct("first", "last")).alias("spans")).select(
        *ID, F.col("spans.first").alias("firsts"), F.col("spans.last").alias("lasts"))
    changed = texts.where(here).join(gathered, ID, "left").select("doc_id", "text", "firsts", "lasts").mapInPandas(
        cut, "doc_id long, text binary, n_bytes long, n_removed long, n_spans long")
    none = F.lit(0).cast("long")
    return texts.where(~here).select("doc_id", "text", F.octet_length("text").cast("long").alias("n_bytes"),
                                     none.alias("n_removed"), none.alias("n_spans")).unionByName(changed)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes or more that occur elsewhere."""
    return remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
