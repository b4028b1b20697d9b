"""Mixing sources to target weights by hierarchical budgeting.

A token budget is handed down a tree of groups (such as domain, language,
source) in proportion to the groups' weights. A group that has fewer tokens
than its share takes what it has, and its siblings get the rest; only what all
siblings together cannot use goes back to the level above. Each leaf then fills
its budget from epochs: passes over its documents, each in its own seeded order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.text import read, settle, unit_hash
from reviewlens.operators.sizing import broadcast_if_bounded

ROWS_PER_CELL = 20_000


def text_tokens(text: Column) -> Column:
    """An estimate of a text's tokens: one for each four UTF-8 bytes; none for a null text."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("long")


def group_path(levels: list[str], depth: int) -> Column:
    """Names a row's group ``depth`` levels below the root; nulls are a group of their own."""
    return F.concat_ws("\1", F.lit("all"), *[F.coalesce(F.col(c).cast("string"), F.lit("\2")) for c in levels[:depth]])


def group_weight(level: str, given: dict[str, float]) -> Column:
    """The weight of each row's group at ``level``: 1 where ``given`` has none for its value."""
    weight = F.lit(1.0)
    for value, w in given.items():
        weight = F.when(F.col(level).cast("string") == value, F.lit(float(w))).otherwise(weight)
    return weight


def budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: float) -> DataFrame:
    """``leaf, budget`` of every leaf of the tree, from ``leaves`` (levels, capacity).

    ``weights[level][value]`` is a group's weight among its siblings: 1 where
    nothing is given; a group at 0 is left out. Budgets never exceed the
    capacity, and add up to ``total`` if the weighted leaves hold that much.
    """
    weighted = leaves.select("*", *[group_weight(c, weights.get(c, {})).alias(f"weight_{k}") for k, c in enumerate(levels)])
    for k in range(len(levels)):
        weighted = weighted.where(F.col(f"weight_{k}") > 0)
    parents = leaves.sparkSession.range(1).select(F.lit("all").alias("parent"), F.lit(float(total)).alias("given"))
    for k in range(len(levels)):
        nodes = (weighted.groupBy(group_path(levels, k + 1).alias("node"), group_path(levels, k).alias("parent"))
                 .agg(F.sum("capacity").alias("capacity"), F.max(f"weight_{k}").alias("weight"))
                 .join(parents, "parent"))
        siblings = Window.partitionBy("parent").orderBy(F.col("capacity") / F.col("weight"), "node")
        before = F.coalesce(F.sum("capacity").over(siblings.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        rest = F.sum("weight").over(siblings.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("share", (F.col("given") - before) / rest)
        short = F.col("capacity") <= F.col("share") * F.col("weight")
        # What a unit of weight gets once the short groups have left their siblings what they cannot use.
        unit = F.max(F.when(~short, F.col("share"))).over(Window.partitionBy("parent"))
        parents = nodes.select(F.col("node").alias("parent"), F.when(short, F.col("capacity").cast("double"))
                               .otherwise(unit * F.col("weight")).alias("given"))
    return parents.select(F.col("parent").alias("leaf"), F.col("given").alias("budget"))


def mix(docs: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], share: float,
        epochs: int = 1, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that make up the mixture, with a column ``epoch`` (0, 1, ...).

    The budget is ``share`` of all tokens. A leaf whose budget exceeds its
    tokens is used again, in up to ``epochs`` passes, and a document then comes
    once for each. The last pass of a leaf takes the longest prefix of its
    seeded order that fits into what is left of its budget. A leaf without any
    tokens is kept once. Rows without a ``doc_id`` share one place in that
    order, so a prefix takes all of a leaf's or none. An empty table gives an empty result; an ``epoch``
    column of the input is replaced.
    """
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "epoch"]).alias("row"), "doc_id",
                       text_tokens(F.col("text")).alias("tokens"), group_path(levels, len(levels)).alias("leaf"), *levels)
    sized = settle(rows.drop("row"))
    leaves = sized.groupBy("leaf", *levels).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n"))
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0] * share
    budget = budgets(leaves.select(*levels, (F.col("tokens") * epochs).alias("capacity")), levels, weights, total)
    plan = settle(leaves.join(budget, "leaf").select(
        "leaf", F.ceil(F.col("n") / ROWS_PER_CELL).alias("cells"),
        F.expr("if(tokens = 0, 1, floor((budget + 1e-6) / tokens))").alias("passes"),
        F.expr("if(tokens = 0, 0, greatest(0, budget - floor((budget + 1e-6) / tokens) * tokens))").alias("left_over")))

    # The cut in a leaf's order is found from token sums of its slices; only the slice it lies in is read row by row.
    place = unit_hash(F.lit(seed), "passes", "doc_id")
    cell = F.floor(place * F.col("cells"))
    placed = sized.join(broadcast_if_bounded(plan)[0], "leaf").select("leaf", "tokens", "left_over", place.alias("place"), cell.alias("cell"))
    slices = Window.partitionBy("leaf").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cut_cells = (placed.groupBy("leaf", "cell", "left_over").agg(F.sum("tokens").alias("inside"))
                 .withColumn("earlier", F.coalesce(F.sum("inside").over(slices), F.lit(0)))
                 .where("earlier <= left_over and earlier + inside > left_over").select("leaf", "cell", "earlier"))
    used = F.col("earlier") + F.sum("tokens").over(Window.partitionBy("leaf").orderBy("place"))
    cuts = (placed.join(cut_cells, ["leaf", "cell"]).withColumn("used", used).groupBy("leaf", F.col("cell").alias("cut_cell"))
            .agg(F.max(F.when(F.col("used") <= F.col("left_over"), F.col("place"))).alias("cut_place")))
    schedule, _ = broadcast_if_bounded(settle(plan.join(cuts, "leaf", "left")))
    fits = (cell < F.col("cut_cell")) | ((cell == F.col("cut_cell")) & (place <= F.col("cut_place")))
    times = F.col("passes").cast("int") + F.coalesce(fits, F.lit(False)).cast("int")
    return (rows.select("row", "doc_id", "leaf").join(schedule, "leaf").withColumn("times", times).where("times > 0")
            .select("row.*", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch")))


#: Target weights of the corpus: long articles over short notes, and half of it in English.
CORPUS_WEIGHTS = {"domain": {"article": 0.7, "note": 0.3}, "lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}}


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents mixed to the corpus's target weights, with 60% of all tokens and up to two epochs."""
    docs = read(spark, folder, "documents")
    domain = F.when(text_tokens(F.col("text")) >= 250, "article").otherwise("note")
    mixed = mix(docs.withColumn("domain", domain), ["domain", "lang", "source"], CORPUS_WEIGHTS, share=0.6, epochs=2)
    return mixed.select("doc_id", "epoch", "domain", "lang", "source", text_tokens(F.col("text")).alias("tokens"))
