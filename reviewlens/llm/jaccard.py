"""N-gram Jaccard join: texts whose sets of word shingles are nearly equal, found by their count vectors.

Each shingle is hashed to one of a fixed number of groups, so a text is a point
whose coordinates count its shingles per group. Two sets can't have more in
common than the summed coordinate minima of their points; pairs whose bound is
too low are dropped without looking at the sets, as are whole boxes of an R-tree.

Unrelated texts of one length have similar points, so a tree over all points
would compare most texts of a corpus. The points are therefore first dealt into
small bins of texts that share a run of min-hashes, and searched there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.bins import bins, join_counted, together, whole_bins
from reviewlens.llm.bloom import may_be_in
from reviewlens.llm.components import components
from reviewlens.llm.text import mix, read, settle, window_hashes, word_hashes

#: Coordinates of a point.
GROUPS = 64
#: Min-hashes per bin key, and keys per text: two sets with a similarity of 0.8 share no key with a chance of 5e-8.
RUN, KEYS = 4, 32
#: Points and shingles that one task holds at a time; larger bins are compared part by part.
MOST_POINTS, MOST_SHINGLES = 8192, 4_000_000
#: Rows without an id get one above this while links are followed.
NO_ID = 1 << 62
_SEEDS = mix(np.arange(1, RUN * KEYS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """The sorted distinct hashes of the runs of ``size`` words, A-Z and a-z alike."""
    return np.unique(window_hashes(word_hashes(text, lower=True), size))


def bin_keys(found: np.ndarray) -> np.ndarray:
    """``KEYS`` hashes, each of ``RUN`` min-hashes of a non-empty set."""
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(found), 512):
        np.minimum(least, (found[at:at + 512, None] * _SEEDS).min(axis=0), out=least)
    return window_keys(least.reshape(KEYS, RUN))


def window_keys(runs: np.ndarray) -> np.ndarray:
    total = np.arange(KEYS, dtype=np.uint64)
    for k in range(RUN):
        total = mix(total + runs[:, k])
    return total.view(np.int64)


def point(found: np.ndarray, groups: int = GROUPS) -> np.ndarray:
    """How many of the shingles fall into each group."""
    return np.bincount((found >> np.uint64(40)).astype(np.int64) % groups, minlength=groups).astype(np.int32)


def profiles(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, the set's size ``n``, its fingerprint ``set_a, set_b``, and ``keys`` and ``point`` if it isn't empty."""

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingles(text, size)
                a, b = (int(x.view(np.int64)) for x in (found.sum(dtype=np.uint64), mix(found ^ np.uint64(1)).sum(dtype=np.uint64)))
                rows.append((doc_id, len(found), a, b, bin_keys(found) if len(found) else None,
                             point(found).tobytes() if len(found) else None))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "set_a", "set_b", "keys", "point"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        profile, "doc_id long, n long, set_a long, set_b long, keys array<long>, point binary")


class Tree:
    """R-tree of points, packed by halving: each node's points are split at the middle of their widest coordinate.

    A node's box is given by its largest coordinates, and by the smallest and
    largest size of a point. Node ``k`` of a level holds nodes ``2k`` and
    ``2k + 1`` of the next, and those of the last level hold at most ``page`` points.
    """

    def __init__(self, points: np.ndarray, page: int):
        n, sizes = len(points), points.sum(axis=1, dtype=np.int64)
        depth = max(0, -(-n // page) - 1).bit_length()
        self.order = np.arange(n)
        self.edges = [np.arange((1 << level) + 1) * n >> level for level in range(depth + 1)]
        for edges in self.edges[:-1]:
            for first, last in zip(edges, edges[1:]):
                rows = self.order[first:last]
                held, size = points[rows], sizes[rows]
                spread = np.ptp(held, axis=0)
                widest = size if np.ptp(size) >= spread.max() else held[:, spread.argmax()]
                self.order[first:last] = rows[np.argsort(widest, kind="stable")]
        self.points, self.sizes = points[self.order], sizes[self.order]
        self.boxes = [np.maximum.reduceat(self.points, e[:-1]) for e in self.edges]
        self.least = [np.minimum.reduceat(self.sizes, e[:-1]) for e in self.edges]
        self.most = [np.maximum.reduceat(self.sizes, e[:-1]) for e in self.edges]

    def near_pages(self, threshold: float, most: int = 4096) -> Iterator[tuple[slice, slice]]:
        """The pairs of pages, each also with itself, that may hold similar points; ``most`` pairs are tested at a time."""
        need = threshold / (1 + threshold)
        open_ = [(0, np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64))]
        while open_:
            level, a, b = open_.pop()
            least, largest = self.least[level], self.most[level]
            reach = np.minimum(self.boxes[level][a], self.boxes[level][b]).sum(axis=1) >= need * (least[a] + least[b]) - 1e-6
            reach &= np.maximum(least[a], least[b]) * threshold <= np.minimum(largest[a], largest[b]) + 1e-6
            a, b = a[reach], b[reach]
            if level == len(self.edges) - 1:
                edges = self.edges[level]
                yield from ((slice(edges[i], edges[i + 1]), slice(edges[j], edges[j + 1])) for i, j in zip(a, b))
                continue
            a, b = np.concatenate([2 * a, 2 * a, 2 * a + 1, 2 * a + 1]), np.concatenate([2 * b, 2 * b + 1, 2 * b, 2 * b + 1])
            a, b = a[a <= b], b[a <= b]
            open_ += [(level + 1, a[k:k + most], b[k:k + most]) for k in range(0, len(a), most)]


def search(points: np.ndarray, threshold: float, linked: Callable[[int, int], bool] | None = None,
           page: int = 64) -> np.ndarray:
    """For each row of ``points`` a number that it shares with the rows that links lead to.

    The summed minima of two boxes of the tree, and then of two points, bound
    the overlap of the sets behind them. ``linked`` has the last word on a
    pair; without it the bound decides. Pairs already connected are passed over.
    """
    tree = Tree(points, page)
    points, sizes, order = tree.points, tree.sizes, tree.order
    need = threshold / (1 + threshold)
    root = np.arange(len(points))
    for p, q in tree.near_pages(threshold):
        if root[p].min() == root[p].max() == root[q].min() == root[q].max():
            continue
        bound = np.minimum(points[p, None], points[None, q]).sum(axis=2)
        near = bound >= need * (sizes[p, None] + sizes[None, q]) - 1e-6
        near &= root[p, None] != root[None, q]
        for i, j in zip(*np.nonzero(np.triu(near, 1) if p == q else near)):
            a, b = p.start + i, q.start + j
            if root[a] != root[b] and (linked is None or linked(order[a], order[b])):
                root[root == root[b]] = root[a]
    found = np.empty_like(root)
    found[order] = root
    return found


def stars(ids: np.ndarray, found: np.ndarray) -> pd.DataFrame:
    """Links ``a, b`` from each row to the smallest id of those it is connected with."""
    rows = pd.DataFrame({"a": ids, "found": found})
    rows["b"] = rows.groupby("found")["a"].transform("min")
    return rows.loc[rows["a"] != rows["b"], ["a", "b"]]


def classes(docs: DataFrame, size: int, threshold: float) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents are linked if their sets of ``size``-word shingles (the whole
    text, if shorter) have a Jaccard similarity of at least ``threshold``; the
    smallest id that links lead to names the component. A null or blank text
    has no shingles and is linked with nothing. Ids are integers and name one
    text each; a row without one is linked like any other, but names no component.
    """
    own = F.lit(NO_ID) + F.shiftrightunsigned(F.xxhash64("text"), 2)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), own).alias("doc_id"), "text")
    known = settle(profiles(docs, size))
    sets = known.where("n > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("set"), F.count("*").alias("copies"))
    first = known.join(sets.withColumn("doc_id", F.col("set")), ["doc_id", "set_a", "set_b"]).dropDuplicates(["set"])

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, rows in (b for piece in whole_bins(batches) for b in piece.groupby("bin")):
            points = np.frombuffer(b"".join(rows["point"]), dtype=np.int32).reshape(-1, GROUPS)
            yield stars(rows["set"].to_numpy(), search(points, threshold))

    def equal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, rows in (b for piece in whole_bins(batches) for b in piece.groupby("bin")):
            found = [shingles(text, size) for text in rows["text"]]

            def linked(a: int, b: int) -> bool:
                common = len(np.intersect1d(found[a], found[b], assume_unique=True))
                return common >= threshold * (len(found[a]) + len(found[b]) - common) - 1e-9

            points = np.array([point(x, 4 * GROUPS) for x in found])
            yield stars(rows["set"].to_numpy(), search(points, threshold, linked))

    keyed = first.select("set", F.explode("keys").alias("key"))
    dealt = bins(keyed, "key", "set", F.lit(1), MOST_POINTS).join(first.select("set", "point"), "set")
    families = components(together(dealt).mapInPandas(near, "a long, b long"))
    members = families.select(F.col("node").alias("set"), F.col("component").alias("family")).join(first.select("set", "n"), "set")
    members = settle(members)
    texts = docs.select(F.col("doc_id").alias("set"), F.col("text").cast("binary").alias("text"))
    texts = texts.where(may_be_in(members, ["set"])).dropDuplicates(["set"])
    dealt = bins(members, "family", "set", F.col("n"), MOST_SHINGLES).join(texts, "set")
    links = together(dealt).mapInPandas(equal, "a long, b long")
    found = components(links).withColumnRenamed("node", "set")
    named = sets.join(found, "set", "left").select("set_a", "set_b", "copies", F.coalesce("component", "set").alias("component_id"))
    rows = known.select("doc_id", "n", "set_a", "set_b")
    all_rows = join_counted(rows.where("n > 0"), named, ["set_a", "set_b"], "copies").select("doc_id", "n", "component_id").unionByName(
        rows.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id")))
    return all_rows.select(*[F.when(F.col(c) < NO_ID, F.col(c)).alias(c) for c in ("doc_id", "component_id")],
                           F.col("n").alias("n_shingles")).select("doc_id", "n_shingles", "component_id")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document: four-word shingles, similarity of 0.85 or more."""
    return classes(read(spark, folder, "documents"), size=4, threshold=0.85)
