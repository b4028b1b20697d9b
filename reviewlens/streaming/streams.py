"""Structured Streaming jobs over arriving reviews and comments.

Every job checkpoints its progress and state in a checkpoint folder, so a
stopped job restarts where it left off without losing or double-counting
rows. Re-delivered copies are dropped with keyed de-duplication state (a
copy may arrive in a later batch than its original, and no row is dropped
for arriving late). Aggregated reports emit only changed keys per batch
(update mode) and upsert them into a keyed result set, numbering versions by
batch id so that a replayed batch changes nothing.

For large state, run with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions.ratings import rating_polarity
from reviewlens.functions.text import cleaned_length
from reviewlens.operators.catalog import restaurant_catalog
from reviewlens.operators.lexicon import LEXICON_BROADCAST_ROWS, default_tokens, match_words
from reviewlens.operators.sizing import broadcast_if_bounded
from reviewlens.operators.sentiment import predict
from reviewlens.schemas import COMMENTS, REVIEW
from reviewlens.sinks.result_set import HadoopFiles, KeyedResultSet

LENGTH_KEYS = ["review_star", "category"]


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream in file order, with a declared schema.

    ``path`` is a folder that receives files, a glob pattern, or a single
    file, which is then streamed as the only matching file of its folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = HadoopFiles(spark, path)
    is_glob = any(ch in path for ch in "*?[{")
    if not is_glob and files.exists(path) and files.fs.getFileStatus(files.path(path)).isFile():
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def review_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, path, REVIEW, max_files_per_trigger)


def comment_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, path, COMMENTS, max_files_per_trigger)


def _run(writer, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def upsert_batch(target: KeyedResultSet, rows: DataFrame, batch_id: int) -> None:
    """Upsert one stream batch, idempotently, keeping reads bounded.

    Batch ``b`` is version ``2(b+1)``; when too many upserts have piled up,
    the compaction after it is version ``2(b+1)+1``. A replayed batch finds
    both numbers committed and changes nothing, and numbers never collide.
    """
    version = 2 * (batch_id + 1)
    if target.is_committed(version):
        # The stream stopped between this commit and its own: the rows must be
        # computed again all the same, or the stream's state is never saved.
        rows.write.format("noop").mode("overwrite").save()
    target.upsert(rows, version=version, keys_checked=True)
    if target.is_scattered():
        target.compact(version=version + 1)


def _upsert_batches(target: KeyedResultSet, finish: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Rows of a streaming aggregation are unique per grouping key.
        upsert_batch(target, finish(batch), batch_id)
    return write


def length_report_stream(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Running (sum, count) of cleaned length per (review_star, category).

    The static catalogue join comes first (map-side when the catalogue is
    proven small), so the de-duplication state only holds ids of restaurant
    reviews with stars.
    """
    catalog, _ = broadcast_if_bounded(restaurant_catalog(business).select("business_id", "category"))
    rows = (reviews.select("review_id", "business_id", F.col("stars").alias("review_star"),
                           cleaned_length("text").alias("length"))
            .where(F.col("review_star").isNotNull())
            .join(catalog, "business_id")
            .dropDuplicates(["review_id"]))
    return rows.groupBy(*LENGTH_KEYS).agg(F.sum("length").alias("length_sum"),
                                          F.count("length").alias("texts"))


def run_length_report(spark: SparkSession, reviews: DataFrame, business: DataFrame,
                      result_path: str, checkpoint: str) -> DataFrame:
    """Maintain the length report in the keyed set at ``result_path``."""
    target = KeyedResultSet(spark, result_path, LENGTH_KEYS)

    def finish(batch: DataFrame) -> DataFrame:
        avg = F.when(F.col("texts") > 0, F.col("length_sum") / F.col("texts")).cast("double")
        return batch.select(*LENGTH_KEYS, avg.alias("average_text_length"))

    agg = length_report_stream(reviews, business)
    _run(agg.writeStream.outputMode("update").foreachBatch(_upsert_batches(target, finish)),
         checkpoint)
    return target.read()


def word_count_stream(reviews: DataFrame, business: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Running lexicon word counts per polarity over restaurant reviews.

    Copies are dropped by review_id before tokenising, so the state holds
    review ids only (of rated restaurant reviews: the static catalogue filter
    is map-side and comes first); tokens are matched against the static
    broadcast lexicon.
    """
    catalog, _ = broadcast_if_bounded(restaurant_catalog(business).select("business_id"))
    words, _ = broadcast_if_bounded(match_words(lexicon), LEXICON_BROADCAST_ROWS)
    rated = (reviews.select("review_id", "business_id",
                            rating_polarity("stars").alias("polarity"), "text")
             .where(F.col("polarity").isNotNull())
             .join(catalog, "business_id", "left_semi")
             .dropDuplicates(["review_id"]))
    toks = rated.select("polarity", F.explode(default_tokens(F.col("text"))).alias("word"))
    hits = toks.join(words, ["polarity", "word"], "left_semi")
    return hits.groupBy("polarity", "word").agg(F.count(F.lit(1)).alias("count"))


def run_word_counts(spark: SparkSession, reviews: DataFrame, business: DataFrame,
                    lexicon: DataFrame, result_path: str, checkpoint: str) -> DataFrame:
    target = KeyedResultSet(spark, result_path, ["polarity", "word"])
    agg = word_count_stream(reviews, business, lexicon)
    _run(agg.writeStream.outputMode("update").foreachBatch(_upsert_batches(target, lambda b: b)),
         checkpoint)
    return target.read()


def run_comment_dedup(spark: SparkSession, comments: DataFrame, output: str,
                      checkpoint: str) -> DataFrame:
    """Append each comment once to the Parquet folder ``output``.

    The file sink commits every batch in its own log, so readers of
    ``output`` see each committed row exactly once, also across restarts.
    """
    unique = comments.dropDuplicates(["comment_id"])
    _run(unique.writeStream.outputMode("append").format("parquet").option("path", output),
         checkpoint)
    return spark.read.schema(COMMENTS).parquet(output)


def run_comment_scoring(spark: SparkSession, comments: DataFrame, model: PipelineModel,
                        output: str, checkpoint: str) -> DataFrame:
    """Score each distinct comment once with ``model`` (loaded once by the caller)."""
    unique = comments.dropDuplicates(["comment_id"]).select("comment_id", "text")
    scored = predict(model, unique)
    _run(scored.writeStream.outputMode("append").format("parquet").option("path", output),
         checkpoint)
    return spark.read.parquet(output).select("comment_id", "text", "prediction")


def windowed_comment_counts_stream(comments: DataFrame, window: str = "1 hour",
                                   lateness: str = "3 days") -> DataFrame:
    """Distinct comments per (hour window, channel), waiting ``lateness`` for late rows.

    Copies share their ``received_at``, so de-duplicating on (comment_id,
    received_at) under the watermark keeps the state bounded: ids are
    forgotten once the watermark passes them.
    """
    unique = (comments.withWatermark("received_at", lateness)
              .dropDuplicates(["comment_id", "received_at"]))
    return (unique.groupBy(F.window("received_at", window).alias("window"), "channel")
            .agg(F.count(F.lit(1)).alias("comments"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "channel", "comments"))


def run_windowed_comment_counts(spark: SparkSession, comments: DataFrame, output: str,
                                checkpoint: str, window: str = "1 hour",
                                lateness: str = "3 days") -> DataFrame:
    """Keep hourly counts in the keyed set at ``output``, keyed by (window_start, channel).

    Each batch upserts the windows it changed (update mode), so every hour is
    reported as soon as it has comments; comments up to ``lateness`` late
    still update their hour, after which its state is dropped and the count
    is final.
    """
    target = KeyedResultSet(spark, output, ["window_start", "channel"])
    counts = windowed_comment_counts_stream(comments, window, lateness)
    _run(counts.writeStream.outputMode("update").foreachBatch(
        _upsert_batches(target, lambda b: b)), checkpoint)
    out = target.read()
    if out is None:
        return spark.createDataFrame(
            [], "window_start timestamp, window_end timestamp, channel string, comments bigint")
    return out


def run_review_upsert(spark: SparkSession, reviews: DataFrame, target_path: str,
                      checkpoint: str) -> DataFrame:
    """Upsert every batch into the review table at ``target_path`` keyed by review_id."""
    target = KeyedResultSet(spark, target_path, ["review_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(target, batch.dropDuplicates(["review_id"]), batch_id)

    _run(reviews.writeStream.foreachBatch(write), checkpoint)
    out = target.read()
    return out if out is not None else spark.createDataFrame([], REVIEW)
