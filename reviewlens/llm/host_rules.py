"""Quality rules judged per host.

Each document's rule failures are counted per host; a host's failure rate is
shrunk towards the mean of all hosts by a beta prior fitted to them, so that a
host with few documents isn't judged by those few alone. The verdict on a host
then holds for all its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.text import IS_SPACE, read, settle, window_hashes, word_hashes
from reviewlens.operators.sizing import broadcast_if_bounded

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))


def count_text(data: bytes | None) -> tuple[int, int, int, int, int]:
    """The ``COUNTS`` of one UTF-8 text; all zero for a null or empty one.

    Words are runs of characters other than ASCII whitespace. A duplicate line
    has a word and equals an earlier line. Repeated words lie in a window of
    three words that occurs at least twice.
    """
    data = data or b""
    buf = np.frombuffer(data, dtype=np.uint8)
    words = word_hashes(data)
    n = len(words)
    lines, duplicates = set(), 0
    for line in data.split(b"\n"):
        if line.strip():
            duplicates += line in lines
            lines.add(line)
    repeated = 0
    if n > 3:
        windows = window_hashes(words, 3)
        order = np.argsort(windows)
        same = windows[order][1:] == windows[order][:-1]
        twice = np.zeros(n, dtype=bool)
        for shift in range(3):
            twice[order[1:][same] + shift] = True
            twice[order[:-1][same] + shift] = True
        repeated = int(twice.sum())
    chars = int(np.count_nonzero(~IS_SPACE[buf] & (buf & 0xC0 != 0x80)))
    return n, chars, int(np.count_nonzero(_SYMBOL[buf])), duplicates, repeated


def rule_counts(docs: DataFrame, host: str) -> DataFrame:
    """``doc_id, host`` and the ``COUNTS`` for each row of ``docs``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([count_text(x) for x in batch["text"]], columns=COUNTS)
            yield pd.concat([batch[["doc_id", "host"]].reset_index(drop=True), found], axis=1)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col(host).cast("string").alias("host"),
                       F.col("text").cast("binary").alias("text")).mapInPandas(
        count, f"doc_id {id_type}, host string, " + ", ".join(f"{c} long" for c in COUNTS))


def host_rates(judged: DataFrame) -> DataFrame:
    """``host, docs, failures, rate`` from ``host, failed``; ``rate`` is shrunk by the beta prior.

    The prior has the hosts' pooled failure rate as mean; its strength follows
    from how much more the hosts' own rates vary than chance alone explains.
    """
    hosts = (judged.where("host is not null").groupBy("host")
             .agg(F.count("*").alias("docs"), F.sum(F.col("failed").cast("long")).alias("failures")))
    own = F.col("failures") / F.col("docs")
    mean, spread, chance = hosts.agg(
        F.sum("failures") / F.sum("docs"), F.var_pop(own), F.avg(1 / F.col("docs"))).first()
    noise = (mean or 0.0) * (1 - (mean or 0.0))
    beyond_chance = max((spread or 0.0) - noise * (chance or 0.0), 1e-6)
    strength = max(noise / beyond_chance - 1, 1.0)
    return hosts.withColumn("rate", (F.col("failures") + (mean or 0.0) * strength) / (F.col("docs") + strength))


def judge(docs: DataFrame, host: str, max_host_rate: float = 0.5) -> DataFrame:
    """Every row's counts, its own verdict ``base_failed`` and the final one, ``kept``.

    A document fails by itself with under 50 words, or with more than half of
    its words in repeated windows. A host's failure rate also counts documents
    with a symbol to every five words or more; where the shrunk rate exceeds
    ``max_host_rate`` none of the host's documents is kept. Documents without a
    host are judged by themselves. A null or empty text has no words and fails.
    Repeated rows are judged and counted one by one; an empty table gives an
    empty result.
    """
    counted = settle(rule_counts(docs, host).withColumn(
        "base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")))
    rates = host_rates(counted.select("host", F.expr("base_failed or 5 * n_symbols >= n_words").alias("failed")))
    bad = rates.where(F.col("rate") > max_host_rate).select("host", F.lit(True).alias("bad_host"))
    return counted.join(broadcast_if_bounded(bad)[0], "host", "left").withColumn(
        "kept", ~F.col("base_failed") & F.col("bad_host").isNull())


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdicts of every document, with its source as host."""
    return judge(read(spark, folder, "documents"), "source").select("doc_id", *COUNTS, "base_failed", "kept")
