"""Near duplicates and repeated passages against brute force, on texts made up for the tests."""

import itertools
import random

import numpy as np
import pytest

from reviewlens.llm import jaccard, repeats
from reviewlens.llm.components import components


def _texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 7)))
    base = [[word() for _ in range(rng.choice([3, 30, 90, 300]))] for _ in range(12)]
    texts = [None, "", " \n ", "one", "One", "ab " * 400, "x" * 5000]
    for _ in range(120):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words))
    return texts + texts[10:20]


def test_classes_equal_brute_force(spark):
    texts = _texts()
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if x == high else x for x in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.classes(docs, 4, 0.85).collect()}
    assert found == {k: (len(sets[k]), root[k]) for k in range(len(texts))}
    assert jaccard.classes(docs.limit(0), 4, 0.85).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 140)}}


@pytest.mark.parametrize("most", [8192, 3])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, most):
    """Also where nearly every anchor's string has more surroundings than one task sorts."""
    monkeypatch.setattr(repeats, "MOST_AROUND", most)
    texts = _texts() + ["ü" * 150, "start " + "passage of words " * 20 + "end", None]
    data = [(text or "").encode() for text in texts]
    seen = {}
    for text in data:
        for k in range(len(text) - 199):
            seen[text[k:k + 200]] = seen.get(text[k:k + 200], 0) + 1
    want = {}
    for doc, text in enumerate(data):
        gone = bytearray(len(text))
        for k in range(len(text) - 199):
            if seen[text[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        want[doc] = (bytes(b for b, g in zip(text, gone) if not g), sum(gone), len(list(filter(None, bytes(gone).split(b"\0")))))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (bytes(r.text), r.n_removed, r.n_spans) for r in repeats.remove_repeats(docs).collect()}
    assert found == want
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_tree_finds_every_pair_of_near_points():
    rng = np.random.default_rng(3)
    points = np.repeat(rng.poisson(3, (60, 16)), 10, axis=0) + (rng.random((600, 16)) < 0.05)
    sizes = points.sum(axis=1)
    bound = np.minimum(points[:, None], points[None]).sum(axis=2)
    near = 1.9 * bound >= 0.9 * (sizes[:, None] + sizes[None]) - 1e-6
    tree = jaccard.Tree(points, 8)
    tested = np.zeros_like(near)
    for p, q in tree.near_pages(0.9, most=50):
        assert p.stop - p.start <= 8
        tested[np.ix_(tree.order[p], tree.order[q])] = tested[np.ix_(tree.order[q], tree.order[p])] = True
    assert not (near & ~tested).any()
    assert tested.mean() < 0.5
