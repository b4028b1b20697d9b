"""Mixtures and shards: budgets, prefixes, balance and numbering, on rows built here; the pipeline end to end."""

from collections import Counter, defaultdict

import corpus_pipeline
from reviewlens.llm import mixing, sharding
from tests.conftest import data_dir


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000), (None, "x", 1000), ("c", "x", 1000)],
                                   "top string, low string, capacity long")
    found = {r.leaf.split("\1", 1)[1]: r.budget for r in mixing.budgets(leaves, ["top", "low"], {"top": {"a": 2.0, "c": 0.0}}, 400).collect()}
    assert found == {"a\1x": 10, "a\1y": 190, "b\1x": 100, "\2\1x": 100}


def test_mixture_keeps_to_its_budgets(spark):
    rows = [(k, "abcd" * 10, "en" if k % 4 else "de", "s", 1) for k in range(400)] + [(400, None, None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, epoch int")
    mixed = mixing.mix(docs, ["lang", "source"], {"lang": {"en": 1.0, "de": 1.0}}, share=0.8, epochs=2).collect()
    counts = Counter(r.lang for r in mixed)
    assert counts["de"] == 160 and counts["en"] == 160 and counts[None] == 1
    assert max(Counter((r.doc_id, r.epoch) for r in mixed).values()) == 1
    assert mixing.mix(docs.limit(0), ["lang"], {}, share=0.5).count() == 0


def test_differencing_balances():
    parts = sharding.differencing([8, 7, 6, 5, 4], 2)
    assert sorted(sum(s for s, p in zip([8, 7, 6, 5, 4], parts) if p == k) for k in (0, 1)) == [14, 16]
    assert sharding.differencing([], 4) == []


def test_shards_keep_groups_and_number_their_rows(spark):
    rows = [(k, "same text" if k % 3 == 0 else f"text {k} " * (k % 50)) for k in range(900)] + [(900, None), (901, ""), (1, "x"), (1, "x")]
    found = sharding.shard(spark.createDataFrame(rows, "doc_id long, text string"), shards=4).collect()
    assert len(found) == len(rows)
    slots, shards, size = defaultdict(list), defaultdict(set), Counter()
    for r in found:
        slots[r.shard].append(r.slot)
        shards[r.text_crc32].add(r.shard)
        size[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    assert max(size.values()) - min(size.values()) < 0.01 * sum(size.values())


def test_pipeline_places_every_document_it_keeps(spark):
    placed = corpus_pipeline.run(spark, data_dir("odd"))
    ids = [r.doc_id for r in placed.collect()]
    assert len(ids) == len(set(ids)) > 500
