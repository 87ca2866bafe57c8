"""Finding secrets in texts, and telling live credentials from copied examples.

Patterns give candidates: values assigned to a telling name, access key ids, long hexadecimal
strings, and any other long string of letters and digits. What a candidate is worth shows in the
whole corpus: the hash of its value is counted over distinct repositories and owners. An example
from some manual turns up with many owners. A live credential stays with one or a few.

Everything is built-in Spark SQL. Texts are only scanned; what moves between tasks is one small
row per candidate, and counts are combined before they move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Patterns, and the group and shortest length that make a match a candidate. A match takes up
# its characters even when it is then too short to count.
ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (ASSIGNED, 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "bare": (r"[A-Za-z0-9+/_-]{20,}", 0, 20),
}
BASE_KINDS = ("assign", "access", "hex")


def matches(text: Column, kind: str) -> Column:
    """All matches of one pattern: the characters before each since the last, its own, its value."""
    pattern, group, _ = PATTERNS[kind]
    found = F.arrays_zip(
        F.split(text, pattern).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    return F.when(text.rlike(pattern), F.transform(found, lambda m, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("nth"), F.length(m["before"]).alias("gap"),
        F.length(m["whole"]).alias("size"), m["value"].alias("value"),
    ))).otherwise(F.array())


def candidates(docs: DataFrame, keys: list[str]) -> DataFrame:
    """One row per candidate: ``keys``, kind, start, end (code points, end exclusive), value."""
    kinds = F.concat(*[matches(F.col("text"), kind) for kind in PATTERNS])
    each = docs.select(*keys, F.explode(kinds).alias("m")).select(*keys, "m.*").where(F.col("size").isNotNull())
    so_far = Window.partitionBy(*keys, "kind").orderBy("nth")
    # Repeated rows give each match again, which would move the later ones.
    placed = each.distinct().withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
    long_enough = F.lit(False)
    for kind, (_, _, least) in PATTERNS.items():
        long_enough |= (F.col("kind") == kind) & (F.length("value") >= least)
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")
    return placed.where(long_enough & ((F.col("kind") != "bare") | mixed)).select(
        *keys, "kind", (F.col("end") - F.col("size")).alias("start"), "end", "value"
    )


def scan(docs: DataFrame, repository: str, owner: str, example_owners: int = 3) -> DataFrame:
    """The secrets of every document, with how widely each value is spread.

    Returns doc_id and ``secrets``, an array of (start, end, kind, value_sha256, repositories,
    owners, live) in the order of start, then kind. ``live`` is false for values found with
    ``example_owners`` or more distinct owners. Long strings without a telling name or form
    (kind ``bare``) count only if they are live and no other secret overlaps them. A null text
    is empty. A null repository or owner adds nothing to the counts. Every row gives one row;
    rows alike in doc_id and text share their secrets.
    """
    rows = docs.select(
        "doc_id", "text", F.col(repository).alias("_repository"), F.col(owner).alias("_owner"),
        F.xxhash64("doc_id", "text").alias("_row"),
    )
    found = candidates(rows.where("text is not null"), ["_row", "_repository", "_owner"])
    found = found.withColumn("value_sha256", F.sha2("value", 256)).drop("value").distinct()
    spread = found.groupBy("value_sha256").agg(
        F.count_distinct("_repository").alias("repositories"), F.count_distinct("_owner").alias("owners")
    )
    order = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    judged = found.join(spread, "value_sha256").select(
        "_row",
        F.struct(
            F.col("start").cast("long").alias("start"), order.alias("order"), F.col("end").cast("long").alias("end"), "kind", "value_sha256",
            "repositories", "owners", (F.col("owners") < example_owners).alias("live"),
        ).alias("s"),
    )
    named = F.filter("all", lambda s: s["kind"] != "bare")
    kept = F.filter("all", lambda s: (s["kind"] != "bare") | (s["live"] & ~F.exists(
        "named", lambda n: (n["start"] < s["end"]) & (s["start"] < n["end"])
    )))
    grouped = judged.groupBy("_row").agg(F.sort_array(F.collect_set("s")).alias("all"))
    grouped = grouped.withColumn("named", named).select("_row", kept.alias("secrets"))
    joined = rows.select("doc_id", "_row").join(grouped, "_row", "left")
    return joined.select("doc_id", F.coalesce("secrets", F.array().cast(grouped.schema["secrets"].dataType)).alias("secrets"))
