"""Taking in review deliveries one after another, and accounting for every delivered record.

Every step of a delivery writes a version with the delivery's year as its
number, so a delivery that was stopped goes on where it ended, and one that is
taken in twice changes nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from reviewlens.functions.calendar import utc_year
from reviewlens.functions.text import cleaned_length
from reviewlens.operators.catalog import restaurant_catalog
from reviewlens.operators.reviews import one_copy_each
from reviewlens.operators.sizing import broadcast_if_bounded
from reviewlens.plans.jobs import LENGTH_KEYS, apply_lengths
from reviewlens.schemas import REVIEW
from reviewlens.sinks.result_set import KeyedResultSet
from reviewlens.sources.ingest import split_reviews

ACCOUNT = "year int, records bigint, landed bigint, rejected bigint, repeated bigint, unknown bigint, average_text_length double"


class Deliveries:
    """What the deliveries taken in so far have left below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        kept = lambda name, keys, schema=None: KeyedResultSet(spark, f"{self.folder}/{name}", keys, schema=schema)
        self.landed = kept("landed", ["review_id"], StructType(list(REVIEW)).add("year", IntegerType()))
        self.quarantine = kept("quarantine", ["review_id"], StructType(list(REVIEW)).add("reason", "string"))
        self.sums = kept("length_sums", LENGTH_KEYS)
        self.report = kept("text_length", LENGTH_KEYS)
        self.accounts = kept("accounts", ["year"])

    def _add_new(self, target: KeyedResultSet, rows: DataFrame, year: int) -> int:
        """Write the rows whose review no earlier delivery brought as this delivery's version; returns their number."""
        if not target.is_committed(year):
            # No review is in two versions, so their ids need no merging.
            earlier = [target.read_version(v).select("review_id") for v in target.committed_versions() if v < year]
            if earlier:
                rows = rows.join(reduce(DataFrame.union, earlier), "review_id", "left_anti")
            target.upsert(rows.select(*target.schema.fieldNames()), version=year, keys_checked=True)
        return target.read_version(year).count()

    def take_in(self, year: int, records: DataFrame, catalog: DataFrame) -> None:
        """Land the new valid reviews of one delivery, refresh the length report and account for its records.

        ``records`` has a row per delivered record: the review's columns, and
        ``known``, false where there is no such review.
        """
        if self.accounts.is_committed(year):
            return
        total, unknown = records.agg(F.count("*"), F.count_if(~F.col("known"))).first()
        parts = split_reviews(records.where("known").select(*REVIEW.fieldNames()))
        landed = self._add_new(self.landed, parts.landed.withColumn("year", F.col("year").cast("int")), year)
        rejected = self._add_new(self.quarantine, parts.quarantine, year)
        lengths = (self.landed.read_version(year).select("business_id", F.col("stars").alias("review_star"), cleaned_length("text").alias("length"))
                   .join(catalog, "business_id").groupBy(*LENGTH_KEYS)
                   .agg(F.sum("length").cast("bigint").alias("length_sum"), F.count("length").alias("texts")))
        apply_lengths(self.sums, self.report, lengths, year)
        mean = self.sums.read(before=year + 1).agg(F.sum("length_sum") / F.sum("texts")).first()[0]
        account = (year, total, landed, rejected, total - landed - rejected - unknown, unknown, mean)
        self.accounts.upsert(self.spark.createDataFrame([account], ACCOUNT), version=year, keys_checked=True)


def replay(spark: SparkSession, business: DataFrame, review: DataFrame, arrivals: DataFrame, folder: str) -> DataFrame:
    """Take in the deliveries of each UTC year of ``arrivals``, oldest first, and return one account for each.

    The records still to come are first written by delivery, so each delivery
    reads its own only.
    """
    taken = Deliveries(spark, folder)
    delivered = arrivals.select("review_id", utc_year("arrived_at").alias("delivery"))
    done = taken.accounts.committed_versions()
    years = sorted(r.delivery for r in delivered.select("delivery").distinct().collect() if r.delivery not in done)
    if years:
        catalog, _ = broadcast_if_bounded(restaurant_catalog(business).select("business_id", "category"))
        staged = f"{taken.folder}/deliveries/{uuid.uuid4().hex[:12]}"
        reviews = one_copy_each(review).withColumn("known", F.lit(True))
        (delivered.where(F.col("delivery").isin(years)).join(reviews, "review_id", "left").withColumn("known", F.coalesce("known", F.lit(False)))
         .write.partitionBy("delivery").parquet(staged))
        for year in years:
            taken.take_in(year, spark.read.parquet(f"{staged}/delivery={year}"), catalog)
    accounts = taken.accounts.read()
    return spark.createDataFrame([], ACCOUNT) if accounts is None else accounts
