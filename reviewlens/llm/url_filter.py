"""URL filter: a blocked Bloom filter of listed canonical URLs, then an exact join.

A listing names a host, or a host and a folder such as ``example.com/en/``, and
fits that host, its subdomains and everything in the folder. Each URL therefore
has a few canonical keys, one for each parent domain and parent folder. Keys
that the filter passes are joined to the listings, which removes false hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.bloom import BlockedBloom
from reviewlens.llm.text import read

#: Verdicts for whole top-level domains and site sections.
SECTION_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
#: Words that mark a host as unwanted, by kind. Each is a whole run of letters in the
#: host; ``*`` stands for any more letters, where no ordinary name would fit by chance.
UNWANTED_WORDS = {
    "adult": "adult adults sex sexy xxx* *porn porno porntube pornhub nude nudes erotic* escort escorts fetish hentai* camgirls",
    "advertising": "ads adserver* adservice* advert adverts advertising adtracker* doubleclick popunder* popads",
    "gambling": "bet bets betting *casino* gambling* *poker* roulette slots lotto lottery bingo* jackpot* sportsbook* bookmaker*",
    "malware": "malware phishing warez* keygen*",
    "pharmacy": "*pharmacy* drugstore* pill pills meds *viagra* cialis levitra xanax tramadol",
    "spam": "spam spammer spammers",
}


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed(urls: DataFrame, listings: DataFrame) -> DataFrame:
    """The listing that decides on each ``host, path`` of ``urls``: ``host, path, entry, verdict, rank``.

    ``listings`` has ``entry, verdict, rank``; an entry ends with its host or
    with the ``/`` of a folder. The highest rank decides, then the longest
    entry. Rows without a fitting listing are left out and repeated URLs give
    one row. Of an entry listed with both verdicts, ``block`` wins.
    """
    listings = (listings.where("entry is not null").groupBy("entry", "rank").agg(F.max("verdict").alias("verdict"))
                .withColumn("key", F.xxhash64("entry")))
    known = urls.sparkSession.sparkContext.broadcast(BlockedBloom.of(listings, "key"))
    depth = listings.agg(F.max(F.size(F.split("entry", "/")))).first()[0] or 1
    parts = F.split("host", r"\.")
    folders = F.slice(F.split("path", "/"), 1, depth)
    keys = (urls.select("host", "path").where("host <> ''").distinct()
            .select("host", "path", F.explode(F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(
                F.slice(parts, k, F.size(parts)), "."))).alias("domain"))
            .select("host", "path", "domain", F.explode(F.transform(F.sequence(F.lit(0), F.size(folders) - 1), lambda k:
                F.when(k == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(folders, 1, k), "/"), F.lit("/"))))).alias("folder"))
            .select("host", "path", F.concat("domain", "folder").alias("entry"))
            .withColumn("key", F.xxhash64("entry")))

    def possible(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[known.value.may_hold(batch["key"].to_numpy(dtype=np.int64))]

    hits = keys.mapInPandas(possible, keys.schema).join(listings, ["key", "entry"])
    best = F.max(F.struct("rank", F.length("entry").alias("size"), "entry", "verdict")).alias("best")
    return hits.groupBy("host", "path").agg(best).select(
        "host", "path", "best.entry", "best.verdict", "best.rank")


def unwanted_hosts(urls: DataFrame) -> DataFrame:
    """Block listings of the hosts whose names hold one of the ``UNWANTED_WORDS``."""
    words = "|".join(" ".join(UNWANTED_WORDS.values()).replace("*", r"\p{L}*").split())
    return (urls.where(F.col("host").rlike(rf"(?<!\p{{L}})(?:{words})(?!\p{{L}})"))
            .select(F.col("host").alias("entry"), F.lit("block").alias("verdict")).distinct())


def judge(pages: DataFrame, rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    """``host, path, rule, verdict`` for every row of ``pages`` (page_id, url).

    The longest fitting rule decides; without one, a URL on the blocklist is
    blocked and any other allowed. A null url, or one without ``://``, has an
    empty host and path and is allowed.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    listings = rules.select("entry", "verdict", F.lit(1).alias("rank")).unionByName(
        blocklist.select("entry", "verdict", F.lit(0).alias("rank")))
    return urls.join(listed(urls, listings), ["host", "path"], "left").select(
        "page_id", "host", "path", F.when(F.col("rank") == 1, F.col("entry")).alias("rule"),
        F.coalesce("verdict", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by the section rules and the names of unwanted hosts."""
    pages = read(spark, folder, "pages")
    rules = spark.createDataFrame(list(SECTION_RULES), "entry string, verdict string")
    hosts = pages.select(url_host(F.col("url")).alias("host"))
    return judge(pages, rules, unwanted_hosts(hosts))
