"""Catalog-driven masking jobs and catalog reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finlake.functions.dates import DateLike, as_date
from finlake.operators import masking, upserts
from finlake.session import work_dir
from finlake.sources.sinks import write_csv
from finlake.sources.tables import folder_exists, read_csv_text, read_table

PLAYERS = "players"


def catalog(spark: SparkSession, root: str) -> DataFrame:
    """The data catalog under ``root``: datasets, tagged fields and roles."""
    return read_table(spark, root, "data_catalog")


def mask_pii(spark: SparkSession, root: str, dataset_name: str = PLAYERS) -> DataFrame:
    """The dataset's rows with every PII-tagged column replaced by its SHA-256 digest."""
    entry = masking.catalog_entry(catalog(spark, root), dataset_name)
    return masking.mask_tagged(read_table(spark, root, entry.source), entry)


ANALYST = "risk-analysts@iam.test"


def role_view(
    spark: SparkSession, root: str, principal: str = ANALYST, dataset_name: str = PLAYERS
) -> DataFrame:
    """The dataset in clear or masked form for ``principal``; raises for a principal without a role."""
    entry = masking.catalog_entry(catalog(spark, root), dataset_name)
    return masking.view_for(read_table(spark, root, entry.source), entry, principal)


def mask_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Player transactions with the tagged player id pseudonymised."""
    return mask_pii(spark, root, "player_transactions")


def mask_dataset(
    spark: SparkSession, root: str, dataset_name: str, out_root: str
) -> str:
    """Mask the entry's source and write its destination under ``out_root`` as headed CSV.

    Fails before writing when a tagged column is missing. Returns the destination path.
    """
    entry = masking.catalog_entry(catalog(spark, root), dataset_name)
    masked = masking.mask_tagged(read_table(spark, root, entry.source), entry)
    # Timestamps are written as ISO-8601 text with offset so they read back unambiguously.
    as_text = masked.select(
        *[
            F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias(c)
            if isinstance(masked.schema[c].dataType, T.TimestampType)
            else F.col(c).cast("string").alias(c)
            for c in masked.columns
        ]
    )
    destination = f"{out_root.rstrip('/')}/{entry.destination}"
    write_csv(as_text, destination, mode="overwrite")
    return destination


def mask_dataset_csv(spark: SparkSession, root: str, dataset_name: str = PLAYERS) -> DataFrame:
    """Run ``mask_dataset`` into a fresh work folder and read the destination back as text."""
    destination = mask_dataset(spark, root, dataset_name, work_dir(spark, "masked-csv"))
    back = read_csv_text(spark, destination)
    return back.drop("updatedAt")


def catalog_pii_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every catalogued field tagged PII, per dataset."""
    return masking.catalog_tagged_columns(catalog(spark, root))


def catalog_role_members(spark: SparkSession, root: str) -> DataFrame:
    """Effective access (clear or masked) of every principal, per dataset."""
    return masking.catalog_role_members(catalog(spark, root))


def catalog_validation(spark: SparkSession, root: str) -> DataFrame:
    """Tagged columns missing from their source, unknown sources and entries without permissions.

    Each source the catalog names is looked up under ``root``; only the schemas of the tables
    found are read, never their data. The catalog is configuration (one row per dataset), so
    its list of sources is read on the driver.
    """
    cat = catalog(spark, root)
    sources = [r[0] for r in cat.select("source").where(F.col("source").isNotNull()).distinct().collect()]
    pairs = [
        (name, col)
        for name in sources
        if folder_exists(spark, f"{root.rstrip('/')}/{name}.parquet")
        for col in read_table(spark, root, name).columns
    ]
    source_columns = spark.createDataFrame(pairs, "source string, column_name string")
    return masking.catalog_problems(cat, source_columns)


def untagged_pii_scan(spark: SparkSession, root: str) -> DataFrame:
    """Contact data in the text columns of every catalogued dataset, tagged in the catalog or not.

    Each source table is scanned once, whatever its number of columns and datasets. The catalog
    is configuration, so its list of sources is read on the driver.
    """
    cat = catalog(spark, root)
    counts = spark.createDataFrame([], "source string, column_name string, filled long, emails long, phones long")
    for (name,) in cat.select("source").distinct().collect():
        if folder_exists(spark, f"{root.rstrip('/')}/{name}.parquet"):
            counts = counts.unionByName(masking.contact_counts(read_table(spark, root, name)).withColumn("source", F.lit(name)))
    return masking.untagged_contacts(cat, counts)


def erase_inactive_players(
    spark: SparkSession, root: str, out_root: str, as_of: DateLike = dt.date(2025, 10, 31), months: int = 12
) -> tuple[str, str]:
    """Write the players without the personal data of those inactive for ``months`` months.

    A player is inactive if neither an update nor a current transaction is as late as midnight
    UTC of ``as_of`` minus the months. In all stored versions of theirs, the columns that the
    catalog tags PII become null. All rows stay, so reports count as before, and a second run over
    the result changes nothing.

    Returns the paths of two tables under ``out_root``: the players, and the log of erased ones
    (playerId, last_activity). Rows without a playerId are left as they are.
    """
    entry = masking.catalog_entry(catalog(spark, root), PLAYERS)
    players = read_table(spark, root, entry.source)
    current = upserts.current_transactions(read_table(spark, root, "player_transactions").select("transaction_id", "player_id", "transaction_date", "loaded_at"))
    cutoff = F.unix_date(F.add_months(F.lit(as_date(as_of)), -months)).cast("long") * 86_400_000_000
    inactive = masking.last_activity(players, current).where(F.col("playerId").isNotNull() & (F.unix_micros("last_activity") < cutoff))
    cleaned, log = f"{out_root.rstrip('/')}/{PLAYERS}", f"{out_root.rstrip('/')}/erased_players"
    # A player who only has transactions has nothing to erase.
    inactive.join(players.select("playerId"), "playerId", "left_semi").write.parquet(log)
    erased = spark.read.parquet(log).select("playerId", F.lit(True).alias("_erased"))
    marked = players.join(erased, "playerId", "left")
    masking.erase_columns(marked, entry.tagged(), F.col("_erased").isNotNull()).select(*players.columns).write.parquet(cleaned)
    return cleaned, log


def inactive_player_erasure(spark: SparkSession, root: str, as_of: DateLike = dt.date(2025, 10, 31), months: int = 12) -> DataFrame:
    """The players table after ``erase_inactive_players``, written to a fresh work folder."""
    cleaned, _ = erase_inactive_players(spark, root, work_dir(spark, "erasure"), as_of, months)
    return spark.read.parquet(cleaned)
