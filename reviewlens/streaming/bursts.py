"""Bursts of comments about one business, kept right while late comments arrive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.running import with_earlier
from reviewlens.operators.sentiment import predict
from reviewlens.sinks.result_set import KeyedResultSet
from reviewlens.streaming.streams import upsert_batch

SIX_HOURS = 6 * 3600
BURSTS = "business_id string, started_at timestamp, ended_at timestamp, comments bigint, complaints bigint"


def comment_bursts(comments: DataFrame, seconds: int = SIX_HOURS) -> DataFrame:
    """The longest runs of a business's comments that each come at most ``seconds`` after the one before.

    ``comments`` has ``business_id, received_at, complaint`` and each comment once.
    """
    times = with_earlier(comments, "business_id", "received_at", latest=["received_at"])
    gap = F.unix_micros("received_at") - F.unix_micros("earlier_received_at")
    starts = times.withColumn("start", F.when(gap.isNull() | (gap > seconds * 1_000_000), F.col("received_at"))).drop("earlier_received_at")
    placed = with_earlier(starts, "business_id", "received_at", latest=["start"])
    return placed.groupBy("business_id", F.coalesce("start", "earlier_start").alias("started_at")).agg(
        F.max("received_at").alias("ended_at"), F.count("*").alias("comments"), F.count_if("complaint").alias("complaints"))


def run_complaint_watch(spark: SparkSession, comments: DataFrame, model: PipelineModel, output: str, checkpoint: str) -> DataFrame:
    """Count the complaints in each burst of the stream ``comments``, as ``BURSTS``.

    Comments are kept without their texts. A batch brings the bursts of all
    businesses it names up to date, from their whole history: a comment may
    lengthen a burst or join two, however late it comes. A business's bursts
    are one row of the result, so those that have gone disappear with it.
    """
    kept = KeyedResultSet(spark, f"{output}/comments", ["comment_id"])
    found = KeyedResultSet(spark, f"{output}/bursts", ["business_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        version = 2 * (batch_id + 1)
        new = batch.where(F.col("business_id").isNotNull()).dropDuplicates(["comment_id"])
        earlier = kept.read(before=version)
        if earlier is not None:
            new = new.join(earlier.select("comment_id"), "comment_id", "left_anti")
        scored = predict(model, new.select("comment_id", "business_id", "received_at", "text"))
        complaint = F.coalesce(F.col("prediction") == 0.0, F.lit(False))
        upsert_batch(kept, scored.select("comment_id", "business_id", "received_at", complaint.alias("complaint")), batch_id)
        named = kept.read_version(version).select("business_id").distinct()
        history = kept.read(before=version + 2).join(named, "business_id", "left_semi")
        bursts = F.struct("started_at", "ended_at", "comments", "complaints")
        upsert_batch(found, comment_bursts(history).groupBy("business_id").agg(F.collect_list(bursts).alias("bursts")), batch_id)

    query = (comments.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    result = found.read()
    return spark.createDataFrame([], BURSTS) if result is None else result.select("business_id", F.inline("bursts"))
