"""Writers for fact tables, CSV and JSON exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | list[str] | None = None,
    mode: str = "errorifexists",
    fmt: str = "parquet",
    counter: Observation | None = None,
) -> None:
    """Write a table by path, optionally partitioned.

    ``counter`` observes the number of ``rows`` in the tasks that write them, behind any shuffle.

    The default mode refuses to replace an existing table; pass ``append`` or ``overwrite``.
    Before a partitioned write, rows are rebalanced on the partition columns so that each
    task writes few partition folders instead of one file per folder per task.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    if cols:
        df = df.hint("rebalance", *cols)
    if counter is not None:
        df = df.observe(counter, F.count(F.lit(1)).alias("rows"))
    writer = df.write.format(fmt).mode(mode)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.save(path)


def gather_folders(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Deal rows out by partition columns to as many tasks as there are shuffle partitions.

    For updates that bring little to each of many folders. Every folder gets one file instead of
    one from each task. Creating files takes most of the time then, and adaptive execution, which
    goes by bytes, would leave them all to one task; a fixed number of tasks shares them.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a headed CSV folder that ``read_csv_text`` reads back exactly.

    Quotes are escaped by doubling, every text value is quoted so that empty text stays
    distinguishable from NULL, and outer spaces are kept.
    """
    (
        df.write.mode(mode)
        .option("header", "true")
        .option("escape", '"')
        .option("quoteAll", "true")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def _as_text(dtype: T.DataType, c):
    """An expression that renders every leaf of ``c`` as text, dates as yyyy-mm-dd."""
    if isinstance(dtype, T.StructType):
        return F.when(
            c.isNotNull(),
            F.struct(*[_as_text(f.dataType, c[f.name]).alias(f.name) for f in dtype.fields]),
        )
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda e: _as_text(dtype.elementType, e))
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def records_as_text(df: DataFrame) -> DataFrame:
    """The same rows with every leaf value as text, in the landing format of loan records."""
    return df.select(*[_as_text(f.dataType, F.col(f.name)).alias(f.name) for f in df.schema.fields])


def write_json_records(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON Lines, many records per file, every leaf value as text; NULL fields are left out."""
    records_as_text(df).write.mode(mode).json(path)
