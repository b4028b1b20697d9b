"""Ingest jobs: land raw records as partitioned columnar folders, quarantine the rest.

Every delivery lands only the records whose id hasn't landed before, so a
repeated delivery changes nothing and a later one adds what is new. The landed
and quarantine folders are keyed result sets: a stopped run leaves them as they
were, and nothing is deleted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlens.functions.calendar import utc_year
from reviewlens.functions.places import clean_state
from reviewlens.schemas import BUSINESS, REVIEW
from reviewlens.sinks.result_set import KeyedResultSet

VALID_STARS = (1.0, 2.0, 3.0, 4.0, 5.0)


@dataclass
class Landed:
    landed: DataFrame
    quarantine: DataFrame


def split_businesses(business: DataFrame) -> Landed:
    """Businesses with a usable state (cleaned) and the rest with a reason."""
    state = clean_state("state")
    landed = business.where(state.isNotNull()).withColumn("state", state)
    rejected = business.where(state.isNull()).withColumn(
        "reason", F.when(F.col("state").isNull(), F.lit("null_state")).otherwise(F.lit("bad_state")))
    return Landed(landed, rejected)


def split_reviews(review: DataFrame) -> Landed:
    """Distinct reviews that are valid (with ``year``), and the rest with the first
    failing reason: 'null_stars', 'bad_stars' or 'null_text'."""
    distinct = review.distinct()
    reason = (F.when(F.col("stars").isNull(), F.lit("null_stars"))
              .when(~F.col("stars").isin(list(VALID_STARS)), F.lit("bad_stars"))
              .when(F.col("text").isNull(), F.lit("null_text")))
    tagged = distinct.withColumn("reason", reason)
    landed = (tagged.where(F.col("reason").isNull()).drop("reason")
              .withColumn("year", utc_year("date")))
    return Landed(landed, tagged.where(F.col("reason").isNotNull()))


def _land(spark: SparkSession, parts: Landed, key: str, partition: str, schema: StructType,
          landed_path: str, quarantine_path: str) -> Landed:
    """Add the new rows of both parts to their sets and read the sets back."""
    partition_type = StructType().add(partition, parts.landed.schema[partition].dataType)
    landed_schema = StructType([f for f in schema if f.name != partition] + list(partition_type))
    landed = KeyedResultSet(spark, landed_path, [key], partition_by=[partition], schema=landed_schema)
    quarantine = KeyedResultSet(spark, quarantine_path, [key], schema=StructType(list(schema)).add("reason", "string"))
    landed.add_new(parts.landed)
    quarantine.add_new(parts.quarantine)
    return Landed(landed.read(), quarantine.read())


def ingest_businesses(spark: SparkSession, business: DataFrame, landed_path: str,
                      quarantine_path: str) -> Landed:
    """Land new businesses partitioned by state; quarantine rows without a usable state."""
    # Business ids are unique in the source table, so no key check pass.
    out = _land(spark, split_businesses(business), "business_id", "state", BUSINESS, landed_path, quarantine_path)
    return Landed(out.landed.select(*BUSINESS.fieldNames()), out.quarantine)


def ingest_reviews(spark: SparkSession, review: DataFrame, landed_path: str,
                   quarantine_path: str) -> Landed:
    """Land new distinct valid reviews partitioned by year; quarantine invalid ones."""
    # Copies are identical rows, so distinct rows have distinct review ids:
    # no key check pass over the whole table.
    out = _land(spark, split_reviews(review), "review_id", "year", REVIEW, landed_path, quarantine_path)
    return Landed(out.landed.select(*REVIEW.fieldNames(), F.col("year").cast("int")), out.quarantine)
