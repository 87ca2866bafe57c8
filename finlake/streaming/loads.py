"""Streaming loads of landed loan and payment records into the fact tables.

The same DataFrame operators as the batch load are applied to streaming DataFrames. Payments
and installments are stateless appends to partitioned file sinks; loan totals are a running
aggregate whose full result replaces the table at each micro-batch. Every query has its own
checkpoint and resumes where it stopped.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from finlake.operators import loans
from finlake.schemas import FACT_INSTALLMENTS, FACT_ORIGINATIONS, FACT_PAYMENTS
from finlake.sources.sinks import gather_folders
from finlake.sources.snapshots import SnapshotTable

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}
DRAIN = {"availableNow": True}


def read_landing(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "json",
    files_per_trigger: int | None = None,
    corrupt_column: str | None = None,
) -> DataFrame:
    """A streaming DataFrame over a landing folder; each new file is new input.

    JSON is read permissively with the declared schema; with ``corrupt_column`` the raw text
    of a line that does not parse is kept there, its other fields NULL.
    """
    if corrupt_column and corrupt_column not in schema.fieldNames():
        schema = T.StructType(schema.fields + [T.StructField(corrupt_column, T.StringType())])
    reader = spark.readStream.format(fmt).schema(schema)
    if fmt == "json":
        reader = reader.option("mode", "PERMISSIVE")
        if corrupt_column:
            reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(path)


def payments_stream(records: DataFrame) -> DataFrame:
    """Payment fact rows of each micro-batch, stamped with the micro-batch time."""
    return loans.normalize_payments(records).withColumn("ingestionTimestamp", F.current_timestamp())


def installments_stream(records: DataFrame) -> DataFrame:
    """Installment fact rows of each micro-batch, stamped with the micro-batch time."""
    return loans.flatten_installments(records).withColumn("ingestionTimestamp", F.current_timestamp())


def origination_totals_stream(records: DataFrame) -> DataFrame:
    """Running loan totals over everything received, as a complete-mode aggregate.

    State holds one row per loan key and is never evicted, so late rows always count.
    """
    return loans.origination_totals(loans.flatten_installments(records)).withColumns(
        {
            "registerTimestamp": F.col("registerDate").cast("timestamp"),
            "ingestionTimestamp": F.current_timestamp(),
        }
    )


def watermarked_totals_stream(records: DataFrame, delay: str = "30 days") -> DataFrame:
    """Loan totals whose state is bounded by a watermark on the register time.

    The watermark is declared before the aggregation and the register time is part of the
    key, so groups older than the latest register time minus ``delay`` are evicted and their
    late rows are dropped. Register times are midnights, so the delay should be in days.
    """
    flat = loans.flatten_installments(records).withColumn(
        "registerTimestamp", F.col("registerDate").cast("timestamp")
    )
    return (
        flat.withWatermark("registerTimestamp", delay)
        .groupBy(*loans.LOAN_KEYS, "registerTimestamp")
        .agg(F.sum("installmentValue").cast(loans.MONEY_TYPE).alias("value"))
        .withColumn("ingestionTimestamp", F.current_timestamp())
    )


def start_append(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: str | None = None,
    name: str | None = None,
    trigger: dict | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Append a stateless stream to a file table; the sink's log makes each batch exactly-once.

    With ``partition_by``, a micro-batch adds one file to each folder that it brings rows for.
    """
    if partition_by:
        df = gather_folders(df, partition_by)
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if name:
        writer = writer.queryName(name)
    return writer.start(path)


def start_snapshot(
    df: DataFrame,
    path: str,
    checkpoint: str,
    name: str | None = None,
    trigger: dict | None = None,
    output_mode: str = "complete",
    key: list[str] | None = None,
    partition_by: str | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Keep a ``SnapshotTable`` at ``path`` equal to an aggregating stream.

    In complete mode every micro-batch commits the whole result as a new version. In update
    mode the changed rows replace their keys (``key``, NULL-safe) in the latest version.
    A micro-batch replayed after a restart is recognised by its id and skipped.
    """
    table = SnapshotTable(df.sparkSession, path, fmt, partition_by=partition_by)

    def commit(batch: DataFrame, epoch_id: int) -> None:
        batch_id = f"epoch-{epoch_id}"
        if table.applied(batch_id):
            return
        if output_mode == "update":
            batch = replace_rows(table.read(), batch, key or [])
        table.commit(batch, batch_id)

    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(commit)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def replace_rows(current: DataFrame | None, updates: DataFrame, key: list[str]) -> DataFrame:
    """``current`` with every row whose key (NULL-safe) appears in ``updates`` replaced by it."""
    if current is None:
        return updates
    keys = updates.select(*[F.col(k).alias(f"_k_{k}") for k in key])
    cond = [current[k].eqNullSafe(keys[f"_k_{k}"]) for k in key]
    return current.join(keys, cond, "left_anti").unionByName(updates.select(*current.columns))


def await_all(queries: Iterable[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait until every query has stopped; when one fails, stop the others and raise its error."""
    pending = list(queries)
    while pending:
        for q in list(pending):
            if q.isActive:
                continue
            err = q.exception()
            if err is not None:
                for other in pending:
                    if other.isActive:
                        other.stop()
                raise RuntimeError(f"streaming query {q.name or q.id} failed: {err}")
            pending.remove(q)
        if pending:
            with contextlib.suppress(StreamingQueryException):  # the loop finds out and stops the others
                pending[0].awaitTermination(poll_seconds)
    return None


def start_streaming_load(
    spark: SparkSession,
    originations: DataFrame,
    payments: DataFrame,
    out_root: str,
    checkpoint_root: str,
    trigger: dict | None = None,
    fmt: str = "parquet",
) -> list[StreamingQuery]:
    """Start the three fact-table streams: payments, installments and loan totals.

    ``originations`` and ``payments`` are streaming DataFrames of landed records. Each stream
    reads its source independently, with its own checkpoint, and each is named. All tables are
    partitioned by date and stored in the format ``fmt``, as the batch load does.
    """
    return [
        start_append(
            payments_stream(payments),
            f"{out_root}/{FACT_PAYMENTS}",
            f"{checkpoint_root}/{FACT_PAYMENTS}",
            "paymentDate",
            FACT_PAYMENTS,
            trigger,
            fmt,
        ),
        start_append(
            installments_stream(originations),
            f"{out_root}/{FACT_INSTALLMENTS}",
            f"{checkpoint_root}/{FACT_INSTALLMENTS}",
            "dueDate",
            FACT_INSTALLMENTS,
            trigger,
            fmt,
        ),
        start_snapshot(
            origination_totals_stream(originations),
            f"{out_root}/{FACT_ORIGINATIONS}",
            f"{checkpoint_root}/{FACT_ORIGINATIONS}",
            FACT_ORIGINATIONS,
            trigger,
            partition_by="registerDate",
            fmt=fmt,
        ),
    ]


def run_streaming_load(
    spark: SparkSession,
    originations: DataFrame,
    payments: DataFrame,
    out_root: str,
    checkpoint_root: str,
    trigger: dict | None = None,
    fmt: str = "parquet",
) -> None:
    """Run the three streams together until they stop; one failing stops and fails all."""
    await_all(start_streaming_load(spark, originations, payments, out_root, checkpoint_root, trigger, fmt))


def streamed_tables(spark: SparkSession, out_root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The fact tables as they are now: file sinks through their logs, the totals' latest version."""
    tables = {name: spark.read.format(fmt).load(f"{out_root}/{name}") for name in (FACT_PAYMENTS, FACT_INSTALLMENTS)}
    totals = SnapshotTable(spark, f"{out_root}/{FACT_ORIGINATIONS}", fmt).read()
    return tables if totals is None else tables | {FACT_ORIGINATIONS: totals}


def fact_table_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Rows each fact table holds now."""
    out = None
    for name, table in streamed_tables(spark, out_root).items():
        rows = table.select(F.lit(name).alias("tableName"))
        out = rows if out is None else out.unionByName(rows)
    return out.groupBy("tableName").agg(F.count(F.lit(1)).alias("noOfRecords"))
