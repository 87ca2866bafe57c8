"""Tables kept current by replacing only the partitions a change touches.

The table is partitioned by one column. An update reads the partitions it touches (pruned by
the partition filter), computes their new content and replaces exactly those partitions with
a dynamic partition overwrite. The writer stages new files and swaps the partitions in at job
commit, after every task has read the old ones, so an update may read the partitions it
replaces. Each row carries
the ``_epoch`` of the update that last wrote its partition, so an update replayed after a
restart recognises partitions it already replaced and leaves them alone. Untouched
partitions are never read or rewritten, so an update costs what it touches, not the table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finlake.sources.sinks import gather_folders
from finlake.sources.tables import folder_exists

EPOCH = "_epoch"


class PartitionedState:
    """A Parquet table updated one partition at a time, with replay detection per partition."""

    def __init__(self, spark: SparkSession, path: str, column: str, schema: T.StructType, share: Column | None = None):
        """``schema`` lists the data columns and ``column``; ``_epoch`` is added by the table.

        A partition is written as one file, or as one for each value of ``share``, if given.
        """
        self.deal = [column] if share is None else [column, share]
        self.spark = spark
        self.path = path.rstrip("/")
        self.column = column
        self.schema = T.StructType(
            [f for f in schema.fields if f.name != EPOCH] + [T.StructField(EPOCH, T.LongType())]
        )

    def exists(self) -> bool:
        """Whether the table folder exists. Reads use the declared schema, so a folder whose
        first update failed before committing any partition reads as empty."""
        return folder_exists(self.spark, self.path)

    def read(self) -> DataFrame | None:
        """The whole table without the epoch marker, or None before the first update."""
        if not self.exists():
            return None
        return self.spark.read.schema(self.schema).parquet(self.path).drop(EPOCH)

    def read_partitions(self, values: Iterable) -> DataFrame | None:
        """Rows of the given partitions, with their ``_epoch``; only those folders are listed."""
        values = list(values)
        if not values or not self.exists():
            return None
        return self.spark.read.schema(self.schema).parquet(self.path).where(F.col(self.column).isin(values))

    def done_partitions(self, touched: DataFrame | None, epoch: int) -> set:
        """Partitions among ``touched`` rows already written by this epoch or a later one."""
        if touched is None:
            return set()
        rows = touched.where(F.col(EPOCH) >= epoch).select(self.column).distinct().collect()
        return {r[0] for r in rows}

    def replace(self, rows: DataFrame, epoch: int) -> None:
        """Replace the partitions present in ``rows`` with them, stamped with ``epoch``."""
        staged = rows.withColumn(EPOCH, F.lit(epoch).cast("long")).select(*self.schema.fieldNames())
        (
            gather_folders(staged, *self.deal)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.column)
            .parquet(self.path)
        )


def touched_values(df: DataFrame, column: str) -> list:
    """Distinct values of a partition column among ``df``'s rows.

    Partition columns are coarse (an id range, a day, an hour), so the list is bounded by the
    number of partitions, not by the number of rows.
    """
    return [r[0] for r in df.select(column).distinct().collect()]
