"""Intermediate tables of one run of a job, kept in the session's shared work folder.

Writing a step down and reading it back ends its lineage: a lost executor replays nothing
before it. It also tells Spark the table's true size, from which it decides whether a join may
broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finlake.session import work_dir


class ScratchTables:
    """Numbered tables in a new folder of their own."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_dir(spark, name)
        self.paths: list[str] = []

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it as read back."""
        path = f"{self.root}/{len(self.paths):04d}"
        df.write.parquet(path)
        self.paths.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *numbers: int) -> None:
        """Delete tables that this object wrote, by number; negative numbers count from the last."""
        sc = self.spark.sparkContext
        for path in [self.paths[n] for n in numbers if -len(self.paths) <= n < len(self.paths)]:
            p = sc._jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(sc._jsc.hadoopConfiguration()).delete(p, True)
