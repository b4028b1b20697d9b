"""Merkle manifest of a dataset: a digest for every document, every group and the whole, with proofs.

A document's place among the leaves of its group is its rank in the group's set
of ids. That set is held as bitmaps with directories of how many ids lie
before each, so a rank is looked up and no leaves are sorted. Places then deal
the nodes into slot arrays of bounded size, each reduced by one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.text import read, settle
from reviewlens.operators.sizing import broadcast_if_bounded

FAN = 3
#: Levels of the tree that one task reduces: up to FAN ** LEVELS nodes in a slot array.
LEVELS = 7
SLOTS = FAN ** LEVELS
#: A bitmap holds 64 ids, and a directory entry sums up 1,024 entries of the level below.
WORD_BITS, ENTRY_BITS = 6, 10
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "tree string, place long, total long, digest string"


def digest(parts: list[str]) -> str:
    """SHA-256 of the joined parts, in hex."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 of each value's bytes after their number and a colon; ``-`` for a null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def with_places(rows: DataFrame, tree: str, key: str) -> DataFrame:
    """``rows`` with their ``place`` among the ascending keys of their tree, and the tree's ``total``.

    ``key`` is a long column; equal keys of a tree get equal places.
    """
    # Shifting the sign bit makes the order of the words that of the signed keys.
    ordered = F.col(key).bitwiseXOR(F.lit(-2**63))
    rows = rows.withColumn("word", F.shiftrightunsigned(ordered, WORD_BITS)).withColumn("bit", F.col(key).bitwiseAND(63).cast("int"))
    words = settle(rows.groupBy(tree, "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
                   .withColumn("ids", F.bit_count("bits").cast("long")))
    low, high = words.agg(F.min("word"), F.max("word")).first()
    # Directories from the bitmaps upwards, until one entry spans all words of every tree.
    levels = [words.select(tree, F.col("word").alias("entry"), "ids")]
    shift = 0
    while (low or 0) >> shift != (high or 0) >> shift:
        shift += ENTRY_BITS
        levels.append(levels[-1].groupBy(tree, F.shiftrightunsigned("entry", ENTRY_BITS).alias("entry")).agg(F.sum("ids").alias("ids")))
    before = levels.pop().select(tree, "entry", F.lit(0).cast("long").alias("before"), F.col("ids").alias("total"))
    for level in reversed(levels):
        up = before.select(tree, F.col("entry").alias("up"), F.col("before").alias("base"), "total")
        beside = Window.partitionBy(tree, "up").orderBy("entry").rowsBetween(Window.unboundedPreceding, -1)
        before = (level.withColumn("up", F.shiftrightunsigned("entry", ENTRY_BITS)).join(up, [tree, "up"])
                  .select(tree, "entry", (F.col("base") + F.coalesce(F.sum("ids").over(beside), F.lit(0))).alias("before"), "total"))
    directory = before.withColumnRenamed("entry", "word").join(words, [tree, "word"]).drop("ids")
    lower = F.expr("bit_count(shiftleft(shiftleft(bits, 63 - bit), 1))").cast("long")
    return (rows.join(directory, [tree, "word"]).withColumn("place", F.col("before") + lower)
            .drop("word", "bit", "bits", "before"))


def levels_of(nodes: list[str], total: int) -> list[list[str]]:
    """The slot array and the levels above it: up to ``LEVELS``, or as many as leave one node of ``total``."""
    levels = [nodes]
    while total > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([digest(below[k:k + FAN]) for k in range(0, len(below), FAN)])
        total = -(-total // FAN)
    return levels


def slot_array(rows: pd.DataFrame) -> list[str]:
    """The digests of one array's nodes, each put into its slot; of several for one slot, the smallest."""
    slots: dict[int, str] = {}
    for slot, node in zip((rows["place"] % SLOTS).tolist(), rows["digest"]):
        slots[slot] = min(node, slots.get(slot, node))
    return [slots[k] for k in range(len(slots))]


def siblings(levels: list[list[str]], slot: int) -> list[tuple[str, str]]:
    """For each level below the top, what stands before and after the slot's node in its run."""
    found = []
    for nodes in levels[:-1]:
        first = slot - slot % FAN
        found.append(("".join(nodes[first:slot]), "".join(nodes[slot + 1:first + FAN])))
        slot //= FAN
    return found


def fold(node: str, path: list[tuple[str, str]]) -> str:
    """The digest at the top of a path of siblings."""
    for before, after in path:
        node = digest([before, node, after])
    return node


def _reduced(rows: pd.DataFrame) -> pd.DataFrame:
    total = int(rows["total"].iloc[0])
    top = levels_of(slot_array(rows), total)[-1][0]
    return pd.DataFrame({"tree": rows["tree"].iloc[:1], "place": int(rows["place"].iloc[0]) // SLOTS,
                         "total": -(-total // SLOTS), "digest": top})


def climb(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` (tree, place, total, digest) and, level by level, the tops of their slot arrays, up to one node a tree."""
    levels = [nodes]
    while (levels[-1].agg(F.max("total")).first()[0] or 0) > 1:
        levels.append(settle(levels[-1].groupBy("tree", array_of()).applyInPandas(_reduced, NODE)))
    return levels


def array_of() -> Column:
    """Which slot array of its tree a node lies in."""
    return F.floor(F.col("place") / SLOTS).alias("array")


def descend(nodes: DataFrame, paths: DataFrame, finish: Callable, schema: str) -> DataFrame:
    """``finish(rows, path of each row's node to the top of all trees)`` for each slot array of ``nodes``.

    ``paths`` has one row for each array: ``tree, array, path``, the siblings
    above the array's top as ``before,after`` strings.
    """

    def whole(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return finish(rows, [])
        levels = levels_of(slot_array(rows), int(rows["total"].iloc[0]))
        rest = [tuple(step.split(",")) for step in above["path"].iloc[0]]
        return finish(rows, [siblings(levels, slot) + rest for slot in (rows["place"] % SLOTS).tolist()])

    return nodes.groupBy("tree", array_of()).cogroup(paths.groupBy("tree", "array")).applyInPandas(whole, schema)


def _paths(rows: pd.DataFrame, paths: list) -> pd.DataFrame:
    """The path above each node, which is the top of an array below: of the node's tree, or of the tree it stands for."""
    below = rows["stands_for"] if "stands_for" in rows else rows["tree"]
    return pd.DataFrame({"tree": below, "array": 0 if "stands_for" in rows else rows["place"],
                         "path": [[",".join(step) for step in path] for path in paths]}).astype({"path": object})


def _checked(rows: pd.DataFrame, paths: list) -> pd.DataFrame:
    proofs = [digest([part for step in path for part in step]) for path in paths]
    folded = [fold(node, path) for node, path in zip(rows["found"], paths)]
    return pd.DataFrame({"doc_id": rows["doc_id"], "tree": rows["tree"], "leaf": rows["digest"], "proof_sha256": proofs, "folded_root": folded})


def audit(docs: DataFrame, found_text: Column) -> DataFrame:
    """Build the manifest of ``docs`` and check each document, as found later, against it.

    Every row gets ``doc_id, leaf, subroot, root, proof_sha256, folded_root,
    verified``. The leaves of a source ascend by ``doc_id``; runs of three nodes
    become one until the source's subroot is left, and the subroots, by source
    with null first, become the root in the same way. ``proof_sha256`` is the
    digest of the siblings on a leaf's way up; ``folded_root`` is what they give
    together with the document whose text is ``found_text``.

    Rows that repeat an id within a source, or have none, share one leaf: that
    with the smallest digest, so any other content isn't verified. An empty
    table gives an empty result.
    """
    fields = [F.col(c) for c in FIELDS]
    leaves = docs.select("doc_id", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"),
                         leaf_digest(fields).alias("digest"), leaf_digest([*fields[:-1], found_text]).alias("found"),
                         F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("key"))
    placed = settle(with_places(settle(leaves), "tree", "key").drop("key"))
    trees = climb(placed)
    tops = settle(trees[-1].where("total = 1").select("tree", "digest").distinct())

    # The subroots' order is numbered from where they lie after a distributed sort.
    ordered = settle(tops.orderBy("tree")).select(F.lit("").alias("tree"), F.col("tree").alias("stands_for"), "digest",
                                                  F.monotonically_increasing_id().alias("key"))
    groups = climb(settle(with_places(ordered, "tree", "key")))
    root = (groups[-1].select("digest").first() or [""])[0]

    step = "tree string, array long, path array<string>"
    paths = docs.sparkSession.createDataFrame([("", 0, [])], step)
    for levels in (groups, trees):
        for nodes in reversed(levels[1:-1]):
            paths = descend(nodes, paths, _paths, step)
        if levels is groups:
            paths = settle(descend(groups[0], paths, _paths, step))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    checked = descend(placed, paths, _checked, f"doc_id {id_type}, tree string, leaf string, proof_sha256 string, folded_root string")
    subroots, _ = broadcast_if_bounded(tops.select("tree", F.col("digest").alias("subroot")))
    return checked.join(subroots, "tree").select(
        "doc_id", "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, checked against copies of which some have lost their line breaks.

    The altered copies are those with an even CRC-32 of their id.
    """
    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    return audit(read(spark, folder, "documents"), F.when(altered, F.translate("text", "\n", "")).otherwise(F.col("text")))
