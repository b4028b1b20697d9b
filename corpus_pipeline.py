"""From raw documents to shards of a training corpus, in stages that each write what they keep.

Each stage takes the documents its predecessor kept and returns those that it
keeps, with all their columns; the last returns each document's place in a
shard. An empty table passes through every stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import decontaminate, jaccard, language, mixing, sharding
from reviewlens.llm.text import read, settle
from reviewlens.operators.sizing import broadcast_if_bounded
from reviewlens.session import shared_dir


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for those with a ``doc_id`` in ``ids``, which are broadcast only if proven few."""
    return docs.join(broadcast_if_bounded(ids)[0], "doc_id", "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tell the language of documents without a label, and drop those whose language can't be told.

    Null texts and texts without letters are dropped. A null ``lang`` becomes
    the predicted language, by which later stages mix. Where no document is
    labelled there is no language to learn, and ``lang`` stays null.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # A name longer than all columns' together can't clash. Marked so, the prediction isn't made once more for the filter.
    told = "_".join([*docs.columns, "told"])
    predict = language.language_of(spark, model).asNondeterministic()
    return docs.withColumn(told, predict("text")["lang_pred"]).where(F.col(f"`{told}`") != language.UNDETERMINED).select(
        *[F.coalesce("lang", f"`{told}`").alias(c) if c == "lang" else F.col(f"`{c}`") for c in docs.columns])


def one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates, and one row of each id.

    Rows without an id can't be told apart and are all kept.
    """
    found = settle(jaccard.classes(docs, size=5, threshold=0.8))
    unique = _without(docs, found.where("doc_id <> component_id").select("doc_id").distinct())
    again = found.groupBy("doc_id").count().where("count > 1").select("doc_id")
    again, _ = broadcast_if_bounded(again)
    return unique.join(again, "doc_id", "left_anti").unionByName(
        unique.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark text."""
    found = decontaminate.overlaps(docs, read(spark, folder, "benchmark"))
    return _without(docs, found.select("doc_id").distinct())


def to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix languages and sources to their weights, with nine tenths of the tokens and no document twice."""
    return mixing.mix(docs, ["lang", "source"], mixing.CORPUS_WEIGHTS, share=0.9).select(*docs.columns)


def into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's place in 16 shards of nearly equal bytes."""
    return sharding.shard(docs, shards=16)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_class),
    ("decontamination", without_benchmarks),
    ("mixing", to_target_weights),
    ("sharding", into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents of ``folder`` through all stages; each one's result is written before the next reads it."""
    out = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, folder, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{out}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
