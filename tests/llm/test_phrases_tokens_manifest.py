"""Collocations, token counts and dataset manifests against plain versions, on rows made up for the tests."""

import collections
import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlens.llm import manifest, phrases, tokens

CLASHING = ("n", "a", "k", "l", "r", "print", "mark", "more", "size", "words", "rank", "key", "tree", "place", "total", "digest", "found",
            "word", "bit", "array", "path", "n_bytes", "n_tokens", "wanted", "doc", "language")


def documents(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    return docs.select("*", *[F.lit("kept").alias(c) for c in CLASHING])


def plain_collocations(rows, least, top):
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for _, _, lang, _, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                for k in range(len(words) - size + 1):
                    counts[lang][tuple(words[k:k + size])] += 1
    result = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for phrase, a in frequent.items():
            if any(len(p) == 3 and len(phrase) == 2 and phrase in (p[:2], p[1:]) and 100 * b >= 50 * a for p, b in frequent.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        result |= {(lang, rank, p.decode(), -a, left, right, total[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)}
    return result


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(5)
    words = ["new", "York", "city", "été", "of", "the", "a", "NEW", "\x1cx", "naïve"]
    join = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]) for _ in range(rng.randint(0, 60)))
    rows = [(k, "s", rng.choice(["en", "fr", "und", None]), 1, join()) for k in range(60)]
    rows += [(60, None, "en", None, None), (61, None, None, None, ""), (61, None, None, None, ""), (None, None, "en", 1, "new york " * 3000)]
    docs = documents(spark, rows)
    for least, top in ((3, 2000), (10, 7)):
        got = [tuple(r) for r in phrases.collocations(docs, least, top).collect()]
        assert len(got) == len(set(got)) and set(got) == plain_collocations(rows, least, top)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    cases = [(10, 10, 10), (999_999_999_999, 999_999_999_999, 10**12), (10**12 - 1, 10**12 + 7, 10**12 + 9), (3 * 10**11, 10**12, 7 * 10**11 + 1)]
    rows = spark.createDataFrame(cases, "a long, l long, r long")
    got = [r[0] for r in rows.select(phrases.association(F.col("a"), F.col("l"), F.col("r"))).collect()]
    assert got == [1_000_000 * a * a // (left * right) for a, left, right in cases]


def test_token_counts_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    rng = random.Random(3)
    pieces = ["The ", "it's", "don't ", "naïve", "é", "é", "ΣΑΣ", "İ", "ß", " ", "\n", "\x1c", " ", "12", "½", "…", "“quoted”", "🌶️", "漢字",
              "한", "하", "<|endoftext|>", "<|", "_", "zxqj", "ǅ", "K"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(3000)] + ["x" * 100_000, "hello world " * 2000, "", None, None]
    docs = documents(spark, [(k, None, None, None, t) for k, t in enumerate(texts)])
    found = {r.doc_id: r for r in tokens.token_counts(docs, path).collect()}
    for k, text in enumerate(texts):
        want = len(plain.encode(text or "", add_special_tokens=False).ids)
        assert (found[k].n_bytes, found[k].n_tokens, found[k].over_limit) == (len((text or "").encode()), want, want > 2048), text
    assert tokens.token_counts(docs.limit(0), path).count() == 0


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_manifest(rows, change):
    """Every row's leaf, subroot, root, proof and what its changed text folds to, from trees held whole."""
    def leaf(row, text):
        doc_id, source, lang, n_chars, _ = row
        return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])

    def tree(nodes):
        levels = [nodes]
        while len(levels[-1]) > 1:
            levels.append([sha(*levels[-1][k:k + 3]) for k in range(0, len(levels[-1]), 3)])
        return levels

    def way(levels, k):
        for nodes in levels[:-1]:
            yield nodes[k - k % 3:k], nodes[k + 1:k - k % 3 + 3]
            k //= 3

    groups = collections.defaultdict(list)
    for row in sorted(rows, key=lambda r: r[0]):
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf(r, r[4]) for r in groups[name]]) for name in names]
    top = tree([t[-1][0] for t in trees])
    for g, name in enumerate(names):
        for k, row in enumerate(groups[name]):
            path = [*way(trees[g], k), *way(top, g)]
            folded = leaf(row, change(row[4]))
            for before, after in path:
                folded = sha(*before, folded, *after)
            proof = sha(*[x for before, after in path for x in before + after])
            yield row[0], leaf(row, row[4]), trees[g][-1][0], top[-1][0], proof, folded, folded == top[-1][0]


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "": 1, "é": 9, "z": 10, "~": 28}, {"big": 2187 + 5, "small": 2}])
def test_manifest_equals_trees_held_whole(spark, sizes):
    rng = random.Random(7)
    ids = [rng.randrange(-2**63, 2**63) for _ in range(sum(sizes.values()) - 1)] + [5]
    rows = [(ids.pop(), source, rng.choice(["en", None]), rng.choice([3, None]), rng.choice(["a\nb", "x", "", None]))
            for source, n in sizes.items() for _ in range(n)]
    got = {tuple(r) for r in manifest.audit(documents(spark, rows), F.translate("text", "\n", "")).collect()}
    assert got == set(plain_manifest(rows, lambda text: text and text.replace("\n", "")))


def test_manifest_of_repeated_and_missing_ids(spark):
    rows = [(1, "s", "en", 1, "one"), (1, "s", "en", 1, "one"), (2, "s", "en", 1, "two"), (2, "s", "en", 1, "other"), (None, "s", None, None, None)]
    docs = documents(spark, rows)
    found = manifest.audit(docs, F.col("text")).collect()
    assert sorted((str(r.doc_id), r.verified) for r in found) == [("1", True), ("1", True), ("2", False), ("2", True), ("None", True)]
    assert manifest.audit(docs.limit(0), F.col("text")).count() == 0
