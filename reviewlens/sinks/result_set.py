"""Keyed result sets on plain files: upsert and atomic replace without a table format.

A result set is a folder of numbered versions::

    <path>/versions/<n>/attempt=<a>/         Parquet files of version n
    <path>/commits/<n>-<kind>-<a>.commit     commit marker; kind is replace or upsert

A version becomes visible only when its commit marker exists, and markers are
written after the data, so readers see the old or the new contents, never a
mix. ``replace`` versions hold the whole set; ``upsert`` versions hold only
the batch. The current contents are the latest ``replace`` version plus later
``upserts``, the newest row winning per key. Nothing is ever deleted or
overwritten in place: a new version never touches what readers read, and
``compact`` writes the merged contents as a new ``replace`` version.

Callers may pass a ``version`` number; writing a version that is already
committed does nothing, which makes replays after a restart idempotent. A
result set has one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION_COL = "__version"


class KeyRejected(ValueError):
    """A batch has a null or repeated key; nothing was written."""


def check_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`KeyRejected` if any key column is null or a key repeats.

    A distributed aggregate; only a single flag row reaches the driver.
    """
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    any_null = F.max(F.when(null_key, 1).otherwise(0))
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                    any_null.alias("has_null"))
    bad = per_key.where((F.col("n") > 1) | (F.col("has_null") == 1)).limit(1).collect()
    if bad:
        raise KeyRejected(f"null or repeated key in batch: {bad[0].asDict()}")


class HadoopFiles:
    """Minimal Hadoop file-system access for markers and listings."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._Path = jvm.org.apache.hadoop.fs.Path
        self.fs = self._Path(root).getFileSystem(self._conf)

    def path(self, p: str):
        return self._Path(p)

    def exists(self, p: str) -> bool:
        return self.fs.exists(self.path(p))

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path(p))]

    def size(self, p: str) -> int:
        """Bytes of all files below ``p``."""
        return self.fs.getContentSummary(self.path(p)).getLength()

    def write_text(self, p: str, text: str) -> None:
        """Write ``text`` to ``p`` atomically: a temporary file, then a rename."""
        tmp = f"{p}.{uuid.uuid4().hex}.tmp"
        out = self.fs.create(self.path(tmp), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self.fs.rename(self.path(tmp), self.path(p)):
            raise OSError(f"could not commit {p}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-supported) file system."""
    return HadoopFiles(spark, path).exists(path)


class KeyedResultSet:
    """A keyed result set stored at ``path`` (any Hadoop-supported URI)."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 partition_by: Sequence[str] = (), max_deltas: int = 8, schema: StructType | None = None):
        self.schema = schema
        self.max_deltas = max_deltas
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.partition_by = list(partition_by)
        self._files = HadoopFiles(spark, self.path)

    # -- versions -------------------------------------------------------
    def _commits(self) -> dict[int, dict]:
        """Committed versions from one listing of the marker folder."""
        out = {}
        for name in self._files.list_names(f"{self.path}/commits"):
            if not name.endswith(".commit"):
                continue
            number, kind, attempt = name[:-len(".commit")].split("-", 2)
            out[int(number)] = {"kind": kind, "attempt": attempt}
        return out

    def committed_versions(self) -> list[int]:
        return sorted(self._commits())

    def is_committed(self, version: int) -> bool:
        return version in self._commits()

    def _marker(self, version: int, kind: str, attempt: str) -> str:
        return f"{self.path}/commits/{version:010d}-{kind}-{attempt}.commit"

    def _data(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}"

    def _live_versions(self, before: int | None = None) -> list[int]:
        commits = self._commits()
        live = sorted(v for v in commits if before is None or v < before)
        bases = [v for v in live if commits[v]["kind"] == "replace"]
        start = bases[-1] if bases else (live[0] if live else None)
        return [v for v in live if start is not None and v >= start]

    def live_version_count(self) -> int:
        """Versions a read merges: the latest full version and the upserts after it."""
        return len(self._live_versions())

    def is_scattered(self) -> bool:
        """Whether compaction pays: many upserts lie on the latest full version and together rival its size.

        Waiting for that keeps the bytes rewritten in proportion to the bytes
        added; 16 times ``max_deltas`` upserts are merged whatever their size.
        """
        live = self._live_versions()
        if len(live) <= self.max_deltas + 1:
            return False
        base, *deltas = [self._files.size(self._data(v)) for v in live]
        return 2 * sum(deltas) >= base or len(deltas) > 16 * self.max_deltas

    # -- reading --------------------------------------------------------
    def exists(self) -> bool:
        return bool(self._live_versions())

    def read_version(self, version: int) -> DataFrame:
        """The rows written as ``version`` alone; with a declared schema also if there were none."""
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        return reader.parquet(f"{self._data(version)}/attempt={self._commits()[version]['attempt']}")

    def read(self, before: int | None = None) -> DataFrame | None:
        """Current contents (or as of just before version ``before``); None if empty."""
        live = self._live_versions(before)
        if not live:
            return None
        parts = [self.read_version(v).withColumn(VERSION_COL, F.lit(v)) for v in live]
        merged = parts[0]
        for p in parts[1:]:
            merged = merged.unionByName(p)
        if len(parts) == 1:
            return merged.drop(VERSION_COL)
        # Newest row per key. Keys are unique within a version, so this is a
        # plain per-key maximum: a shuffle on the key, evenly spread.
        w = Window.partitionBy(*self.keys).orderBy(F.desc(VERSION_COL))
        return (merged.withColumn("__rank", F.row_number().over(w))
                .where(F.col("__rank") == 1).drop("__rank", VERSION_COL))

    # -- writing --------------------------------------------------------
    def add_new(self, rows: DataFrame) -> None:
        """Add the rows whose keys the set doesn't hold yet; keys must be unique in ``rows``."""
        if not self.exists():
            self._write(rows, "replace", None, keys_checked=True)
            return
        fresh = rows.join(self.read().select(*self.keys), self.keys, "left_anti")
        if not fresh.isEmpty():
            self.upsert(fresh, keys_checked=True)

    def _next_version(self) -> int:
        versions = self.committed_versions()
        return (versions[-1] + 1) if versions else 1

    def _write(self, df: DataFrame, kind: str, version: int | None, keys_checked: bool = False) -> int:
        v = self._next_version() if version is None else version
        if self.is_committed(v):
            return v
        # Each attempt writes into its own folder, so a stopped attempt's
        # leftovers are never read and never need deleting.
        attempt = uuid.uuid4().hex[:12]
        target = f"{self._data(v)}/attempt={attempt}"
        if keys_checked:
            df.write.mode("errorifexists").partitionBy(*self.partition_by).parquet(target)
        else:
            # The check and the write read the batch once: keep it meanwhile.
            df = df.persist()
            try:
                check_keys(df, self.keys)
                df.write.mode("errorifexists").partitionBy(*self.partition_by).parquet(target)
            finally:
                df.unpersist()
        self._files.write_text(self._marker(v, kind, attempt),
                               json.dumps({"version": v, "kind": kind, "attempt": attempt}))
        return v

    def replace(self, df: DataFrame, version: int | None = None, keys_checked: bool = False) -> int:
        """Make ``df`` the whole contents; returns the committed version.

        ``keys_checked`` skips the key check for a batch whose keys are unique
        and non-null by construction (the output of a grouping on them).
        """
        return self._write(df, "replace", version, keys_checked)

    def upsert(self, batch: DataFrame, version: int | None = None, keys_checked: bool = False) -> int:
        """Insert new keys and replace the rows of matching keys, whole rows.

        A set whose upserts have piled up (:meth:`is_scattered`) is compacted,
        so a read merges a bounded number of versions.
        Only sets whose versions are numbered here are compacted automatically;
        callers that number versions themselves (e.g. by stream batch) call
        :meth:`compact` at a version number of their choice.
        """
        v = self._write(batch, "upsert" if self.exists() else "replace", version, keys_checked)
        if version is None and self.is_scattered():
            self.compact()
        return v

    def compact(self, version: int | None = None) -> int | None:
        """Write the merged contents as a single new ``replace`` version."""
        current = self.read()
        if current is None:
            return None
        return self.replace(current, version, keys_checked=True)
