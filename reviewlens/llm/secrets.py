"""Secret scans: credentials by pattern, and weak candidates confirmed by their other parts.

Access identifiers, assigned secrets and long hexadecimal keys are reported
wherever they stand. A bare key or a service address is weak evidence alone; it
is reported only where the parts that complete a credential stand within the
same scope of the text, which an interval join of the spans finds. Long paths
and digests in addresses look like keys, so a key within an address neither
confirms an address nor is confirmed by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.text import read, settle

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_NAMES = ("passw", "secret", "token", "api")


def _has(text: Column, *parts: str) -> Column:
    found = text.contains(parts[0])
    for part in parts[1:]:
        found |= text.contains(part)
    return found


#: Each kind's name and pattern, the condition on a match ``m``, and a cheap one that every text with matches meets.
STRONG = (
    ("assign", ASSIGN, lambda m: F.length(F.regexp_extract(m, ASSIGN, 1)) >= 6,
     lambda text: _has(text, ":", "=") & _has(F.lower(text), *ASSIGN_NAMES)),
    ("access", r"AKIA[A-Z0-9]{16,}", lambda m: F.lit(True), lambda text: _has(text, "AKIA")),
    ("hex", r"[0-9a-f]{24,}", lambda m: F.lit(True), lambda text: F.octet_length(text) >= 24),
)
#: The same for the kinds that need company; their texts must also hold what can confirm them.
WEAK = (
    ("key", r"[A-Za-z0-9+/]{32,}={0,2}", lambda m: m.rlike("[0-9]") & m.rlike("[A-Z]") & m.rlike("[a-z]"),
     lambda text: _has(text, "AKIA", "://")),
    # The lookbehind changes no match: it spares trying each letter of a long run, such as a hex dump, as a start.
    ("endpoint", r"""(?<![a-z][0-9+.-]{0,16})[a-z][a-z0-9+.-]*://[^\s"'<>]+""", lambda m: F.lit(True),
     lambda text: _has(text, "://")),
)
#: The kinds that confirm a weak one.
CONFIRMED_BY = {"key": ("access", "endpoint"), "endpoint": ("access", "assign", "hex", "key")}
KINDS = [kind[0] for kind in STRONG + WEAK]
ENDPOINT = KINDS.index("endpoint")


def matches(text: Column, kind: int) -> Column:
    """An array of ``kind, gap, size, holds`` for each leftmost non-overlapping match, in order.

    ``gap`` is the number of characters since the end of the match before. The
    text is split for the gaps only if it has a match.
    """
    _, pattern, holds, hint = (STRONG + WEAK)[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.split(text, pattern, -1), found, lambda gap, m: F.struct(
        F.lit(kind).alias("kind"), F.length(gap).alias("gap"), F.length(m).alias("size"), holds(m).alias("holds")))
    return F.when(hint(text) & text.rlike(pattern), F.filter(pairs, lambda p: p["size"].isNotNull())).otherwise(F.array())


def scan(docs: DataFrame, scope: int = 200) -> DataFrame:
    """``doc_id``, ``spans`` and ``strong`` for every row of ``docs``.

    Both are arrays of ``start, kind, end`` (code points, end exclusive; kind
    as a place in ``KINDS``) in order of start, then kind: ``strong`` has the
    spans reported wherever they stand, ``spans`` also the confirmed weak ones
    with a confirming span at most ``scope`` characters away. A null or empty
    text has none. Repeated rows are scanned one by one.
    """
    text = F.coalesce("text", F.lit(""))
    found = settle(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), text.alias("text")).select(
        "doc_id", "row", F.concat(*[matches(F.col("text"), k) for k in range(len(KINDS))]).alias("found")))
    so_far = Window.partitionBy("row", "kind").orderBy("place")
    spans = (found.where(F.size("found") > 0).select("row", F.posexplode("found").alias("place", "m"))
             .select("row", "place", "m.*").withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
             .where("holds").select("row", (F.col("end") - F.col("size")).alias("start"), "kind", "end"))
    address_end = F.max(F.when(F.col("kind") == ENDPOINT, F.col("end"))).over(Window.partitionBy("row").orderBy("start"))
    in_address = F.col("kind").isin(KINDS.index("hex"), KINDS.index("key")) & (address_end > F.col("start"))
    spans = settle(spans.withColumn("in_address", F.coalesce(in_address, F.lit(False))))
    strong = spans.where(F.col("kind") < len(STRONG))

    def blocks(first: Column, last: Column) -> Column:
        return F.explode(F.sequence(F.floor(first / scope), F.floor(last / scope)))

    near = spans.where("not in_address").select(
        F.col("row").alias("near_row"), blocks(F.col("start"), F.col("end")).alias("near_block"),
        F.col("kind").alias("near_kind"), F.col("start").alias("near_start"), F.col("end").alias("near_end"))
    completes = F.lit(False)
    for kind, others in CONFIRMED_BY.items():
        completes |= (F.col("kind") == KINDS.index(kind)) & F.col("near_kind").isin([KINDS.index(x) for x in others])
    weak = spans.where(F.col("kind") >= len(STRONG)).withColumn("block", blocks(F.col("start") - scope, F.col("end") + scope))
    linked = weak.join(near, (weak["row"] == near["near_row"]) & (weak["block"] == near["near_block"]) & completes
                       & ~(F.col("in_address") & (F.col("near_kind") == ENDPOINT))
                       & (F.col("near_start") <= F.col("end") + scope)
                       & (F.col("start") <= F.col("near_end") + scope), "left_semi").drop("block")

    # A weak span may be linked in several blocks; the set holds it once.
    span = F.struct("start", "kind", "end")
    gathered = strong.unionByName(linked).groupBy("row").agg(F.array_sort(F.collect_set(span)).alias("spans"))
    empty = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return (found.select("doc_id", "row").join(gathered, "row", "left")
            .select("doc_id", F.coalesce("spans", empty).alias("spans"))
            .withColumn("strong", F.filter("spans", lambda s: s["kind"] < len(STRONG))))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans: Column | str, kind: int) -> Column:
    """How many of the spans are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many credentials of each kind every document holds, and where they stand."""
    found = scan(read(spark, folder, "documents"))
    return found.select("doc_id", *[count_of("strong", n).alias(f"n_{kind}") for n, kind in enumerate(KINDS[:len(STRONG)])],
        F.sha2(joined(F.col("strong")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
