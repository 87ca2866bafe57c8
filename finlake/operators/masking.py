"""Catalog-driven masking of personal data and role-based views.

The catalog is a small table of datasets, their columns with tags, and roles with principals.
Reading one entry to the driver only chooses which column expressions to build; the data
itself is masked by ``sha2`` inside Spark.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlake.functions.text import sha256_hex, strip

PII_TAG = "PII"
MASKED_ROLE = "masked"
CLEAR_ROLE = "unmasked"


class CatalogError(ValueError):
    """A catalog entry is missing, inconsistent with its data, or denies access."""


@dataclass(frozen=True)
class CatalogEntry:
    """One catalogued dataset: where it is read from and written to, its tags and its roles."""

    dataset_name: str
    source: str
    destination: str
    tags: dict[str, list[str]] = field(default_factory=dict)
    roles: dict[str, list[str]] | None = None

    def tagged(self, tag: str = PII_TAG) -> list[str]:
        """Names of fields whose tags hold exactly ``tag`` (case-sensitive), in catalog order."""
        return [name for name, tags in self.tags.items() if tag in (tags or [])]

    def access_for(self, principal: str) -> str:
        """'masked' or 'clear' for a principal; masked wins when it holds both roles."""
        roles = self.roles or {}
        if principal in (roles.get(MASKED_ROLE) or []):
            return "masked"
        if principal in (roles.get(CLEAR_ROLE) or []):
            return "clear"
        raise CatalogError(f"{principal!r} holds no role on dataset {self.dataset_name!r}")


def catalog_entry(catalog: DataFrame, dataset_name: str) -> CatalogEntry:
    """Fetch one catalog entry. The catalog is configuration, one row per dataset."""
    rows = catalog.where(F.col("dataset_name") == dataset_name).limit(2).collect()
    if len(rows) != 1:
        raise CatalogError(f"catalog has {len(rows)} entries named {dataset_name!r}")
    row = rows[0]
    tags = {f["name"]: list(f["tags"] or []) for f in (row["fields"] or [])}
    roles = None
    if row["permissions"]:
        roles = {}
        for p in row["permissions"]:
            roles.setdefault(p["role"], []).extend(p["iam"] or [])
    return CatalogEntry(row["dataset_name"], row["source"], row["destination"], tags, roles)


def mask_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each named column with the SHA-256 digest of its text; order is unchanged.

    Raises before any work when a named column is missing.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise CatalogError(f"tagged columns missing from the data: {missing}")
    return df.withColumns({c: sha256_hex(c) for c in columns})


def mask_tagged(df: DataFrame, entry: CatalogEntry, tag: str = PII_TAG) -> DataFrame:
    """Mask every column the entry tags ``tag``."""
    return mask_columns(df, entry.tagged(tag))


def view_for(df: DataFrame, entry: CatalogEntry, principal: str) -> DataFrame:
    """The data in clear for the clear role, masked for the masked role; error otherwise."""
    return df if entry.access_for(principal) == "clear" else mask_tagged(df, entry)


def catalog_tagged_columns(catalog: DataFrame, tag: str = PII_TAG) -> DataFrame:
    """Every catalogued field tagged exactly ``tag``, per dataset."""
    return (
        catalog.select("dataset_name", "source", F.explode("fields").alias("_f"))
        .where(F.array_contains(F.col("_f.tags"), tag))
        .select(
            "dataset_name",
            "source",
            F.col("_f.name").alias("field_name"),
            F.col("_f.type").alias("field_type"),
        )
    )


def catalog_role_members(catalog: DataFrame) -> DataFrame:
    """Effective access of every principal named in the catalog, per dataset."""
    members = (
        catalog.select("dataset_name", F.explode("permissions").alias("_p"))
        .select("dataset_name", F.col("_p.role").alias("role"), F.explode("_p.iam").alias("principal"))
        .where(F.col("principal").isNotNull())
        .groupBy("dataset_name", "principal")
        .agg(F.collect_set("role").alias("_roles"))
    )
    masked = F.array_contains("_roles", MASKED_ROLE)
    clear = F.array_contains("_roles", CLEAR_ROLE)
    return members.select(
        "dataset_name",
        "principal",
        F.when(masked, "masked").when(clear, "clear").alias("access"),
        (masked & clear).alias("inBoth"),
        F.size("_roles").cast("int").alias("roles"),
    )


def catalog_problems(catalog: DataFrame, source_columns: DataFrame, tag: str = PII_TAG) -> DataFrame:
    """Catalog entries that do not fit their data.

    ``source_columns`` lists (source, column_name) for every known table. Reports tagged
    fields missing from their source, sources that name no known table, and entries without
    permissions.
    """
    tagged = catalog_tagged_columns(catalog, tag)
    known_sources = source_columns.select("source").distinct()
    missing = (
        tagged.join(known_sources, "source", "left_semi")
        .join(
            source_columns.withColumnRenamed("column_name", "field_name"),
            ["source", "field_name"],
            "left_anti",
        )
        .select("dataset_name", "field_name", F.lit("missing_column").alias("problem"))
    )
    no_source = catalog.join(known_sources, "source", "left_anti").select(
        "dataset_name", F.lit(None).cast("string").alias("field_name"), F.lit("no_source").alias("problem")
    )
    no_perms = catalog.where(
        F.col("permissions").isNull() | (F.size("permissions") == 0)
    ).select(
        "dataset_name", F.lit(None).cast("string").alias("field_name"), F.lit("no_permissions").alias("problem")
    )
    return missing.unionByName(no_source).unionByName(no_perms)


EMAIL_PATTERN = r"^[^\s@]+@(?=[^\s@]*[^\s@]\.[^\s@])[^\s@]+$"
PHONE_PATTERN = r"^[0-9 +()-]+$"


def contact_counts(df: DataFrame) -> DataFrame:
    """How many values of each text column look like contact data; all columns in one scan.

    Values are taken without outer white space; null and empty ones don't count. Returns
    column_name, filled, emails and phones (9 to 15 digits with usual separators).
    """
    columns = [name for name, kind in df.dtypes if kind == "string"]
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], "column_name string, filled long, emails long, phones long")
    counts = []
    for name in columns:
        value = strip(F.col(f"`{name}`"))
        digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
        counts.append(
            F.struct(
                F.lit(name).alias("column_name"), F.count_if(value != "").alias("filled"),
                F.count_if(F.regexp_like(value, F.lit(EMAIL_PATTERN))).alias("emails"),
                F.count_if(F.regexp_like(value, F.lit(PHONE_PATTERN)) & digits.between(9, 15)).alias("phones"),
            )
        )
    return df.agg(F.array(*counts).alias("_columns")).select(F.inline("_columns"))


def untagged_contacts(catalog: DataFrame, counts: DataFrame, tag: str = PII_TAG) -> DataFrame:
    """Contact data per catalogued dataset and text column, and whether the catalog leaves it unmasked.

    ``counts`` is ``contact_counts`` of every source, with ``source``. A column is unmasked if it
    isn't tagged and at least half of its values look like emails or phone numbers.
    """
    tagged = F.exists(
        "fields", lambda f: (f["name"] == F.col("column_name")) & F.coalesce(F.array_contains(f["tags"], tag), F.lit(False))
    )
    contacts = (F.col("emails") * 2 >= F.col("filled")) | (F.col("phones") * 2 >= F.col("filled"))
    return (
        catalog.join(counts, "source")
        .withColumn("tagged", F.coalesce(tagged, F.lit(False)))
        .select(
            "dataset_name", "column_name", "filled", "emails", "phones", "tagged",
            (~F.col("tagged") & (F.col("filled") > 0) & contacts).alias("unmasked"),
        )
    )


def last_activity(players: DataFrame, current_transactions: DataFrame) -> DataFrame:
    """(playerId, last_activity): the later of a player's last update and last transaction, as UTC."""
    moved = F.timestamp_micros(
        F.datediff("transaction_date", F.lit("1970-01-01").cast("date")).cast("long") * 86_400_000_000
        + F.hour("transaction_date") * F.lit(3_600_000_000).cast("long") + F.minute("transaction_date") * F.lit(60_000_000).cast("long")
        + (F.extract(F.lit("SECOND"), "transaction_date") * 1_000_000).cast("long")
    )
    seen = current_transactions.select(F.col("player_id").alias("playerId"), moved.alias("at"))
    return players.select("playerId", F.col("updatedAt").alias("at")).unionByName(seen).groupBy("playerId").agg(F.max("at").alias("last_activity"))


def erase_columns(df: DataFrame, columns: list[str], erased: Column) -> DataFrame:
    """``df`` with the named columns null where ``erased`` holds. Raises when one is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise CatalogError(f"tagged columns missing from the data: {missing}")
    return df.withColumns({c: F.when(~erased, F.col(c)) for c in columns})
