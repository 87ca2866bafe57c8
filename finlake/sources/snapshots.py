"""Tables kept current by whole-table commits, with a log of applied batches.

Without a transactional table format, a merge is written as a complete new version of the
table in its own folder, followed by one log row (version, batchId). Readers take the latest
logged version, so they never see a half-written table; a batch committed again after a
restart finds its id in the log and is skipped; a version folder left by a failed commit is
overwritten by the retry. A table object removes the versions it wrote itself once ``keep``
newer ones exist; versions written by earlier runs are left for the operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.sources.sinks import gather_folders, write_table
from finlake.sources.tables import path_exists

LOG_ROW = "version long, batchId string"


class SnapshotTable:
    """A Parquet table replaced whole by each commit, with a log of committed batch ids."""

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet", keep: int = 2, partition_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fmt = fmt
        self.keep = keep
        self.partition_by = partition_by
        self.log_path = f"{self.path}/_log"
        self._written: list[int] = []

    def _log(self) -> DataFrame | None:
        if not path_exists(self.spark, self.log_path):
            return None
        return self.spark.read.format(self.fmt).schema(LOG_ROW).load(self.log_path)

    def latest_version(self) -> int:
        """Latest committed version; 0 when nothing was committed."""
        log = self._log()
        if log is None:
            return 0
        return int(log.agg(F.max("version")).first()[0] or 0)

    def applied(self, batch_id: str) -> bool:
        """Whether a batch with this id was already committed."""
        log = self._log()
        return log is not None and log.where(F.col("batchId") == batch_id).limit(1).count() > 0

    def version_of(self, batch_id: str) -> int | None:
        """Version committed for a batch id, or None when the batch was not committed."""
        log = self._log()
        if log is None:
            return None
        row = log.where(F.col("batchId") == batch_id).agg(F.max("version")).first()
        return None if row[0] is None else int(row[0])

    def read_version(self, version: int) -> DataFrame | None:
        """A given committed version; None for version 0 (the empty table)."""
        if version <= 0:
            return None
        return self.spark.read.format(self.fmt).load(self.version_path(version))

    def version_path(self, version: int) -> str:
        return f"{self.path}/v{version:010d}"

    def read(self) -> DataFrame | None:
        """The latest committed version, or None for a table without commits."""
        return self.read_version(self.latest_version())

    def commit(self, df: DataFrame, batch_id: str) -> int:
        """Write ``df`` as the next version and log it under ``batch_id``; returns the version."""
        version = self.latest_version() + 1
        if self.partition_by:
            rows = gather_folders(df, self.partition_by)
            rows.write.format(self.fmt).mode("overwrite").partitionBy(self.partition_by).save(self.version_path(version))
        else:
            write_table(df, self.version_path(version), None, "overwrite", self.fmt)
        entry = self.spark.createDataFrame([(version, batch_id)], LOG_ROW).coalesce(1)
        entry.write.format(self.fmt).mode("append").save(self.log_path)
        self._written.append(version)
        while len(self._written) > self.keep:
            self._remove(self.version_path(self._written.pop(0)))
        return version

    def _remove(self, path: str) -> None:
        """Delete a version folder this object wrote earlier in the same run."""
        sc = self.spark.sparkContext
        p = sc._jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(sc._jsc.hadoopConfiguration()).delete(p, True)
