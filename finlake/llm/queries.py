"""The corpus operators applied to the tables under a root folder, with production settings.

Each query takes (spark, root) and returns one row per document, page or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm import credentials, decontamination, fingerprints, idfiles, neighbours, packing, quality, similarity, surrogates, templates, warc
from finlake.session import hand_over_fewer_rows, work_dir
from finlake.sources.tables import read_table


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Documents packed into training sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = packing.cut_documents(read_table(spark, root, "documents"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_weights(spark: SparkSession, root: str):
    """Quality classifier learnt from the labelled documents that are not held out."""
    labels = read_table(spark, root, "labels").where(~held_out())
    return quality.train(read_table(spark, root, "documents"), labels)


def held_out():
    """Whether a document is kept from training, to measure the classifier on: a fixed quarter."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, and whether it is good enough for training (0.7 and up)."""
    scored = quality.score(read_table(spark, root, "documents").select("doc_id", "text"), quality_weights(spark, root))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= quality.GOOD).cast("int").alias("predicted")
    )


def boilerplate_free_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines and sentences whose template recurs across them."""
    return templates.drop_recurring(read_table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document, counted by kind and listed as kind:start:end.

    A source stands for an owner, and each of its documents for a repository.
    """
    found = credentials.scan(read_table(spark, root, "documents"), repository="doc_id", owner="source")
    secrets = F.col("secrets")

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind):
        return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter(secrets, lambda s: s["kind"].isin(*credentials.BASE_KINDS))
    return found.select(
        "doc_id", *[count(kind) for kind in credentials.BASE_KINDS], F.sha2(listed(base), 256).alias("base_sha256"),
        listed(secrets).alias("spans"), F.size(F.filter(secrets, lambda s: s["live"])).cast("long").alias("n_live"),
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or edited, with each item's best score."""
    found = decontamination.find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % or more of their runs of four words."""
    return similarity.similar_components(read_table(spark, root, "documents"), words=4, percent=85)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every text and of an edited one, and how alike they are.

    The edit replaces the last quarter of the text by the beginning of the next document.
    """
    hand_over_fewer_rows(spark)
    pairs = fingerprints.with_next(read_table(spark, root, "documents"))
    n, text = F.length("text"), F.col("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), n - quarter), F.substring(F.col("next_text"), F.lit(1), quarter))
    texts = pairs.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
        text.alias("fingerprint"), edited.alias("edited"), F.col("next_text").alias("next"),
    )
    found = fingerprints.compare_texts(texts, "fingerprint", ["edited", "next"])
    return found.drop("next").withColumnRenamed("edited", "edited_fingerprint")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages written to WARC archives and read back: responses with their payloads, revisits by header.

    Length and digest of a response are those of the payload that was read.
    """
    warc.register(spark)
    folder = work_dir(spark, "archives")
    warc.capture_records(read_table(spark, root, "pages"), "page_id", "url", "html").write.format("warc").mode("append").save(folder)
    archives = spark.read.format("warc")
    responses = archives.load(folder).where("record_type = 'response'").withColumns(
        {"payload_bytes": F.coalesce(F.length("payload"), F.lit(0)).cast("long"), "payload_digest": F.sha2(F.coalesce("payload", F.lit(b"")), 256)}
    )
    revisits = archives.option("payload", "false").load(folder).where("record_type = 'revisit'")
    found = responses.drop("payload").unionByName(revisits.drop("payload"))
    return found.select(
        warc.id_of("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.id_of("refers_to").cast("long").alias("refers_to"),
    )


def documents_without_personal_data(spark: SparkSession, root: str, key: bytes = b"corpus") -> DataFrame:
    """Documents with personal data replaced by surrogates. Use a secret ``key`` for data to publish."""
    return surrogates.replace_personal_data(read_table(spark, root, "documents"), key)


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of all documents, written to compressed files in the order of doc_id and read back."""
    folder = work_dir(spark, "token-ids")
    files = idfiles.write_ids(read_table(spark, root, "documents"), folder, end_id=2)
    found = idfiles.read_ids(spark, files)
    length = (F.length("ids") / 4).cast("long")
    return found.select("doc_id", "start", length.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)
