"""Dropping boilerplate: records whose log template recurs across documents.

A record is a line or, within a line, a sentence. Records go down a tree of fixed depth: first
by their number of tokens, then by their first two tokens. At the leaf, fields that hold digits
are variable, and so is whatever differs between records that otherwise agree: a record shares a
template with another if the first half of its tokens agrees, or the last half. One differing
field, wherever it is, leaves one of the two the same.

Copies of a document share all their records, which doesn't make these boilerplate. So a template
counts only where it stands beside other text, in documents that have a passage of their own.

Everything is built-in Spark SQL. The tree is a hash of the path, so counting the documents of
each template is one aggregation with a map-side combine, and no leaf is gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlake.sources.scratch import ScratchTables

# Records end after a line break and after a sentence; the mark is set there to split by it.
RECORD_ENDS = ("\n", ". ")
MARK = "\x01"
# Tokens with digits give way to one character, and so do several in a row: a row of figures has
# nothing in common with another.
VARIABLE_FIELD = r"\S*\d\S*"
FIELD = "\x02"
FIELDS = "[ \x02]*\x02[ \x02]*"


def records(text: Column) -> Column:
    """The text's records in order; joined again they are the text.

    A text that holds the mark itself is split into lines only.
    """
    marked = text
    for end in RECORD_ENDS:
        marked = F.replace(marked, F.lit(end), F.lit(end + MARK))
    return F.when(text.contains(MARK), F.split(text, r"(?<=\n)")).otherwise(F.split(marked, MARK))


def keyed_records(text: Column, min_chars: int, min_half: int) -> Column:
    """Per record: its place, its length, and up to three leaf templates as hashes.

    The templates are the whole record, if it has ``min_chars``, and each half of its tokens
    that has ``min_half``; shorter phrases recur by chance. Each step maps the one before, so
    that nothing is worked out twice.
    """

    def fields(record: Column) -> Column:
        masked = F.when(record.rlike(r"\d"), F.regexp_replace(F.regexp_replace(record, VARIABLE_FIELD, FIELD), FIELDS, FIELD)).otherwise(record)
        return F.struct(F.length(record).alias("size"), F.rtrim(masked).alias("text"))

    def halves(r: Column) -> Column:
        count = F.length(r["text"]) - F.length(F.replace(r["text"], F.lit(" "), F.lit(""))) + 1
        first = F.call_function("substring_index", r["text"], F.lit(" "), F.floor(count / 2).cast("int"))
        return F.struct(r["size"].alias("size"), r["text"].alias("text"), count.alias("count"), first.alias("first"))

    def keys(r: Column, place: Column) -> Column:
        last = F.substring(r["text"], F.length(r["first"]) + 1, F.length(r["text"]))
        path = (r["count"], F.substring_index(r["text"], " ", 2))
        parts = F.array(*[
            F.struct(F.lit(k).alias("part"), part.alias("text"), F.lit(least).alias("least"))
            for k, (part, least) in enumerate(((r["text"], min_chars), (r["first"], min_half), (last, min_half)))
        ])
        return F.struct(
            place.alias("place"), r["size"].alias("size"),
            F.transform(
                F.filter(parts, lambda part: F.length(part["text"]) >= part["least"]),
                lambda part: F.xxhash64(*path, part["part"], part["text"]),
            ).alias("keys"),
        )

    return F.transform(F.transform(F.transform(records(text), fields), halves), keys)


def drop_recurring(
    docs: DataFrame, min_docs: int = 3, min_chars: int = 16, min_half: int = 48, copy_share: float = 0.5, own_share: float = 0.15
) -> DataFrame:
    """Documents without the records whose template occurs in ``min_docs`` or more of them.

    Only ``text`` (and ``n_chars``, where there is one) changes. Copies of a document don't make
    its text recur: a document counts if records shared with others are at most ``copy_share`` of
    its characters, or if it has ``own_share`` of them in one passage of its own. Copies with
    scattered edits have neither. What recurs is dropped from every document, copies too, whatever
    its share. Null and empty texts stay as they are.
    """
    tables = ScratchTables(docs.sparkSession, "templates")
    row = ["_row", "_check"]
    found = docs.where(F.length("text") >= min_chars).select(
        F.xxhash64("doc_id", "text").alias("_row"),
        F.crc32(F.col("text").cast("binary")).alias("_check"),
        F.length("text").alias("_chars"),
        keyed_records(F.col("text"), min_chars, min_half).alias("_records"),
    )
    found = tables.save(found)

    def frequent(keys: Column, rows: DataFrame) -> DataFrame:
        each = rows.select(F.explode(F.array_distinct(keys)).alias("_key"))
        return tables.save(each.groupBy("_key").count().where(F.col("count") >= min_docs).select("_key"))

    shared = (
        found.select(*row, "_chars", F.explode("_records").alias("_r"))
        .select(*row, "_chars", "_r.place", "_r.size", F.explode("_r.keys").alias("_key"))
        .join(frequent(F.flatten("_records.keys"), found), "_key")
        .groupBy(*row, "_chars")
        .agg(F.collect_set(F.struct("place", "size")).alias("_hits"), F.collect_set(F.struct("place", "_key")).alias("_keys"))
        .withColumn("_size", F.aggregate("_hits.size", F.lit(0), lambda a, b: a + b))
        .select(*row, "_chars", F.col("_hits.place").alias("_places"), "_keys", "_size")
    )
    shared = tables.save(shared)

    def longer(run: Column, record: Column) -> Column:
        now = F.when(F.array_contains("_places", record["place"]), 0).otherwise(run["now"] + record["size"])
        return F.struct(now.alias("now"), F.greatest(run["longest"], now).alias("longest"))

    is_host = F.col("_size") <= F.col("_chars") * copy_share
    own = F.aggregate("_records", F.struct(F.lit(0).alias("now"), F.lit(0).alias("longest")), longer)["longest"]
    others = found.drop("_chars").join(shared.where(~is_host), row).where(own >= F.col("_chars") * own_share)
    hosts = shared.where(is_host).select("_keys").unionAll(others.select("_keys"))
    hits = (
        shared.select(*row, F.inline("_keys"))
        .join(frequent(F.col("_keys._key"), hosts), "_key")
        .groupBy(*row).agg(F.collect_set("place").alias("_places"))
    )
    marked = docs.withColumns(
        {"_row": F.xxhash64("doc_id", "text"), "_check": F.crc32(F.col("text").cast("binary"))}
    ).join(tables.save(hits), row, "left")
    rest = F.concat_ws("", F.filter(records(F.col("text")), lambda _, i: ~F.array_contains("_places", i)))
    changed = F.col("_places").isNotNull()
    out = marked.withColumn("text", F.when(changed, rest).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(changed, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return out.select(*docs.columns)
