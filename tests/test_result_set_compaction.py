"""Automatic compaction keeps contents and never takes a caller's version number."""

from __future__ import annotations

import os

from reviewlens.sinks.result_set import KeyedResultSet

SCHEMA = "word string, count bigint"


def test_auto_compaction_keeps_contents(spark, scratch_dir):
    target = KeyedResultSet(spark, os.path.join(scratch_dir, "s"), ["word"], max_deltas=2)
    for i in range(5):
        target.upsert(spark.createDataFrame([(f"w{i}", i), ("shared", i)], SCHEMA))
    got = dict(tuple(r) for r in target.read().collect())
    assert got == {"w0": 0, "w1": 1, "w2": 2, "w3": 3, "w4": 4, "shared": 4}
    assert len(target._live_versions()) <= 3


def test_caller_numbered_versions_are_not_compacted(spark, scratch_dir):
    target = KeyedResultSet(spark, os.path.join(scratch_dir, "s"), ["word"], max_deltas=1)
    for batch in range(4):
        target.upsert(spark.createDataFrame([(f"w{batch}", batch)], SCHEMA), version=batch + 1)
    assert target.committed_versions() == [1, 2, 3, 4]
    assert len(target.read().collect()) == 4


def test_stream_batches_compact_without_collisions(spark, scratch_dir):
    from reviewlens.streaming.streams import upsert_batch
    target = KeyedResultSet(spark, os.path.join(scratch_dir, "s"), ["word"], max_deltas=2)
    for batch in range(7):
        upsert_batch(target, spark.createDataFrame([(f"w{batch}", batch), ("shared", batch)], SCHEMA), batch)
    # Replays of any batch change nothing.
    for batch in range(7):
        upsert_batch(target, spark.createDataFrame([("bogus", -1)], SCHEMA), batch)
    got = dict(tuple(r) for r in target.read().collect())
    assert got == {**{f"w{i}": i for i in range(7)}, "shared": 6}
    assert target.live_version_count() <= 3


def test_empty_batches_are_harmless(spark, scratch_dir):
    target = KeyedResultSet(spark, os.path.join(scratch_dir, "s"), ["word"])
    empty = spark.createDataFrame([], SCHEMA)
    target.upsert(empty)
    assert target.read().collect() == []
    target.upsert(spark.createDataFrame([("a", 1)], SCHEMA))
    target.upsert(empty)
    assert [tuple(r) for r in target.read().collect()] == [("a", 1)]
