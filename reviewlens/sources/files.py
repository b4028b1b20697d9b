"""Row-oriented file sources: JSON lines, CSV and word-per-line text files.

Every reader takes a declared schema (no inference pass) and keeps lines that
do not parse aside instead of dropping them silently.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.schemas import BUSINESS, REVIEW
from reviewlens.session import shared_dir

CORRUPT = "_corrupt_record"
# Null marker for CSV reads: a NUL character, which review text never holds.
NULL_MARKER = "\u0000"
# ISO-8601 with microseconds and an explicit UTC offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@dataclass
class ParsedFile:
    """Rows that parsed, and the raw text of lines that did not.

    Both are read from one stored parse of the input, so a line is judged the
    same way in both, whichever columns are used.
    """

    rows: DataFrame
    rejected: DataFrame

    def rejected_count(self) -> int:
        return self.rejected.count()


def _split_parsed(raw: DataFrame, schema: T.StructType) -> ParsedFile:
    # The corrupt-record column is only reliable when read together with all
    # data columns, so the parse is written once, as Parquet in the shared folder.
    spark = raw.sparkSession
    path = f"{shared_dir(spark)}/parsed/{uuid.uuid4().hex}"
    raw.write.parquet(path)
    stored = spark.read.schema(raw.schema).parquet(path)
    return ParsedFile(stored.where(F.col(CORRUPT).isNull()).select(*schema.fieldNames()),
                      stored.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("line")))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> ParsedFile:
    """JSON lines with a declared schema; malformed lines go to ``rejected``."""
    full = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    raw = (spark.read.schema(full)
           .option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT)
           .option("timestampFormat", TIMESTAMP_FORMAT)
           .json(path))
    return _split_parsed(raw, schema)


def read_business_json(spark: SparkSession, path: str) -> ParsedFile:
    """Business records from JSON lines, nested hours and attributes included."""
    return read_json_lines(spark, path, BUSINESS)


def read_review_json(spark: SparkSession, path: str) -> ParsedFile:
    """Review records from JSON lines; escaped newlines in text stay intact."""
    return read_json_lines(spark, path, REVIEW)


def read_review_csv(spark: SparkSession, path: str, schema: T.StructType = REVIEW) -> ParsedFile:
    """Review records from CSV with a header and quoted multi-line text.

    Quotes inside values are doubled; an empty unquoted field is null and
    ``""`` is the empty string. (The parser reports an empty unquoted field as
    its null marker; a marker no text holds keeps the two apart.) A file with
    multi-line text can't be split, so each is read by one task.
    """
    full = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    raw = (spark.read.schema(full)
           .option("header", "true")
           .option("multiLine", "true")
           .option("quote", '"')
           .option("escape", '"')
           .option("nullValue", NULL_MARKER)
           .option("emptyValue", "")
           .option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT)
           .option("timestampFormat", TIMESTAMP_FORMAT)
           .option("ignoreLeadingWhiteSpace", "false")
           .option("ignoreTrailingWhiteSpace", "false")
           .csv(path))
    return _split_parsed(raw, schema)


def csv_write_options() -> dict[str, str]:
    """Writer options that :func:`read_review_csv` reads back exactly."""
    return {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "quoteAll": "false",
        "nullValue": "",
        "emptyValue": '""',
        "timestampFormat": TIMESTAMP_FORMAT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "lineSep": "\n",
    }


def read_lexicon_text(spark: SparkSession, path: str, polarity: str) -> DataFrame:
    """A word-per-line file as ``(word, polarity)``; lines are kept as read."""
    return spark.read.text(path).select(F.col("value").alias("word"),
                                        F.lit(polarity).alias("polarity"))


def text_table(spark: SparkSession, texts: list[str | None], column: str = "text") -> DataFrame:
    """A one-column table of texts to score (nulls allowed), with a fixed schema."""
    schema = T.StructType([T.StructField(column, T.StringType(), True)])
    return spark.createDataFrame([(t,) for t in texts], schema)
