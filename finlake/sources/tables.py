"""Readers for the landed tables, fact tables and catalogued files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` stored under ``root``.

    Single-file tables are named ``<name>.parquet``; folder tables written by this library are
    read from ``<root>/<name>``. Filters and projections on the result reach the scan.
    """
    if fmt == "parquet":
        return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return spark.read.format(fmt).load(f"{root.rstrip('/')}/{name}")


def read_path(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    merge_schema: bool = False,
) -> DataFrame:
    """Read a table by path. A schema lets an empty partitioned table be read back."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if merge_schema and fmt == "parquet":
        reader = reader.option("mergeSchema", "true")
    return reader.load(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a committed batch write is stored at ``path`` (its ``_SUCCESS`` marker exists).

    Asks the path's Hadoop file system directly, so it works for any storage Spark can write
    to and needs no failed read to find out.
    """
    sc = spark.sparkContext
    marker = sc._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return bool(marker.getFileSystem(sc._jsc.hadoopConfiguration()).exists(marker))


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder (or file) exists at ``path`` on its Hadoop file system."""
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path.rstrip("/"))
    return bool(p.getFileSystem(sc._jsc.hadoopConfiguration()).exists(p))


def read_json_records(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    mode: str = "PERMISSIVE",
    corrupt_column: str | None = None,
) -> DataFrame:
    """Read JSON Lines files with a declared, possibly nested schema.

    Permissive by default: unknown fields are ignored, a bad date becomes NULL and a broken
    line becomes a row of NULLs, whose raw text lands in ``corrupt_column`` when one is named.
    """
    reader = spark.read.schema(
        T.StructType(schema.fields + [T.StructField(corrupt_column, T.StringType())])
        if corrupt_column
        else schema
    ).option("mode", mode)
    if corrupt_column:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.json(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV folder with every column as text, names taken from the header.

    Quotes are escaped by doubling, quoted fields may span lines, and values keep their
    outer spaces.
    """
    return (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("inferSchema", "false")
        .csv(path)
    )
