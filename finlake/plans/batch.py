"""Batch loads of landed loan and payment records into partitioned fact tables, with a load audit.

Each fact-table write is stamped with its own batch id and ingestion time, counts its rows
while writing (no second pass over the data), and appends one row to the audit table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from finlake.functions.dates import as_date
from finlake.operators import loans, quality
from finlake.schemas import (
    AUDIT,
    FACT_INSTALLMENTS,
    FACT_ORIGINATIONS,
    FACT_PAYMENTS,
    ORIGINATION_RECORD,
    TABLE_AUDIT,
)
from finlake.session import work_dir
from finlake.sources.sinks import write_json_records, write_table
from finlake.sources.tables import path_exists, read_json_records, read_path, read_table

Clock = Callable[[], dt.datetime]


def utc_now() -> dt.datetime:
    """The current instant in UTC; the default clock of the loads."""
    return dt.datetime.now(dt.timezone.utc)


def write_counted(
    df: DataFrame, path: str, partition_by: str | None, mode: str, fmt: str = "parquet"
) -> int:
    """Write ``df`` and return the number of rows written, observed during the write itself."""
    obs = Observation()
    write_table(df, path, partition_by, mode, fmt, counter=obs)
    try:
        return int(obs.get.get("rows", 0) or 0)
    except Py4JJavaError:
        # The write succeeded, but no task ran over the observed rows (the input had no
        # partitions), so no metrics exist: nothing was written.
        return 0


def ensure_audit_table(spark: SparkSession, path: str, fmt: str = "parquet") -> None:
    """Create the empty five-column audit table at ``path`` unless a table is already there."""
    spark.createDataFrame([], AUDIT).write.format(fmt).mode("ignore").save(path)


def append_audit(spark: SparkSession, path: str, rows: Sequence[tuple], fmt: str = "parquet") -> None:
    """Append (tableName, ingestionTimestamp, batchId, noOfRecords, comments) rows."""
    ensure_audit_table(spark, path, fmt)
    spark.createDataFrame(list(rows), AUDIT).write.format(fmt).mode("append").save(path)


def read_audit(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The audit table; rows written under an older schema read missing columns as NULL."""
    return read_path(spark, path, fmt, merge_schema=True)


def write_fact(
    df: DataFrame,
    out_root: str,
    table: str,
    partition_by: str | None,
    mode: str,
    clock: Clock = utc_now,
    fmt: str = "parquet",
) -> tuple[str, str, dt.datetime, int]:
    """Stamp ``df`` with a new batch id and time, write it, and return its audit fields."""
    batch_id, at = str(uuid.uuid4()), clock()
    n = write_counted(loans.stamp_lineage(df, batch_id, at), f"{out_root}/{table}", partition_by, mode, fmt)
    return table, batch_id, at, n


def _audit_frame(spark: SparkSession, entries: Sequence[tuple[str, str, dt.datetime, int]]) -> DataFrame:
    return spark.createDataFrame(
        list(entries), "tableName string, batchId string, ingestionTimestamp timestamp, noOfRecords bigint"
    )


def load_originations(
    spark: SparkSession,
    records: DataFrame,
    out_root: str,
    mode: str = "errorifexists",
    clock: Clock = utc_now,
    fmt: str = "parquet",
) -> DataFrame:
    """Load loan records into ``fact_installments`` and ``fact_originations`` and audit both writes.

    The loan totals are computed from the landed records rather than read back from the
    installment table: the scan prunes to the keys and amounts, and the two writes do not
    depend on each other, so they run as concurrent jobs.
    Returns one row per table written: tableName, batchId, ingestionTimestamp, noOfRecords.
    """
    flat = loans.flatten_installments(records)
    totals = loans.origination_totals(flat)
    # The two writes are independent Spark jobs; submitting them together lets the scheduler
    # run their tasks side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        inst_job = pool.submit(write_fact, flat, out_root, FACT_INSTALLMENTS, "dueDate", mode, clock, fmt)
        orig_job = pool.submit(write_fact, totals, out_root, FACT_ORIGINATIONS, "registerDate", mode, clock, fmt)
        inst, orig = inst_job.result(), orig_job.result()
    append_audit(
        spark,
        f"{out_root}/{TABLE_AUDIT}",
        [(t, at, b, n, None) for t, b, at, n in (inst, orig)],
        fmt,
    )
    return _audit_frame(spark, [inst, orig])


def load_payments(
    spark: SparkSession,
    records: DataFrame,
    out_root: str,
    mode: str = "errorifexists",
    clock: Clock = utc_now,
    fmt: str = "parquet",
) -> DataFrame:
    """Load payment records into ``fact_payments`` with parsed amounts and audit the write."""
    entry = write_fact(loans.normalize_payments(records), out_root, FACT_PAYMENTS, "paymentDate", mode, clock, fmt)
    t, b, at, n = entry
    append_audit(spark, f"{out_root}/{TABLE_AUDIT}", [(t, at, b, n, None)], fmt)
    return _audit_frame(spark, [entry])


def batch_load_originations(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed loan record into fresh fact tables; returns the audit rows."""
    return load_originations(spark, read_table(spark, root, "originations"), work_dir(spark, "batch-load"))


def batch_load_payments(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed payment record into a fresh payment fact table; returns the audit row."""
    return load_payments(spark, read_table(spark, root, "loan_payments"), work_dir(spark, "batch-load"))


SPLIT_AT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def audit_counts(spark: SparkSession, root: str, split_at: dt.datetime = SPLIT_AT) -> DataFrame:
    """Two appending loads split at ``split_at``; stored rows per batch next to the audit rows.

    Returns tableName, load, batchId, ingestionTimestamp and the stored row count per load,
    which must equal the count the audit table recorded for that write.
    """
    out = work_dir(spark, "audit-counts")
    records = read_table(spark, root, "originations")
    at = F.lit(split_at).cast("timestamp")
    audits = [
        load_originations(spark, records.where(F.col("arrivalTs") < at), out, mode="append")
        .withColumn("load", F.lit(1)),
        load_originations(spark, records.where(F.col("arrivalTs") >= at), out, mode="append")
        .withColumn("load", F.lit(2)),
    ]
    written = audits[0].unionByName(audits[1])
    stored = None
    for table in (FACT_INSTALLMENTS, FACT_ORIGINATIONS):
        counts = (
            read_path(spark, f"{out}/{table}")
            .groupBy("batchId", "ingestionTimestamp")
            .agg(F.count(F.lit(1)).alias("noOfRecords"))
            .withColumn("tableName", F.lit(table))
        )
        stored = counts if stored is None else stored.unionByName(counts)
    return (
        written.select("tableName", "load", "batchId", "ingestionTimestamp")
        .join(stored.drop("ingestionTimestamp"), ["tableName", "batchId"], "left")
        .select(
            "tableName",
            F.col("load").cast("int").alias("load"),
            "batchId",
            "ingestionTimestamp",
            F.coalesce("noOfRecords", F.lit(0)).cast("bigint").alias("noOfRecords"),
        )
    )


def month_starts(first: dt.date, last: dt.date) -> list[dt.datetime]:
    """The first instant (UTC) of every month from ``first`` through ``last``."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.datetime(y, m, 1, tzinfo=dt.timezone.utc))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


DEFAULT_CUTS = month_starts(dt.date(2022, 2, 1), dt.date(2025, 7, 1))
LOAD_STATE = "_load_state"


def incremental_load(
    spark: SparkSession,
    originations: DataFrame,
    payments: DataFrame,
    out_root: str,
    cut: dt.datetime,
    clock: Clock = utc_now,
    fmt: str = "parquet",
    by_date: bool = False,
) -> list[tuple[dt.datetime, str, int]]:
    """One incremental run: append records that arrived after the stored high-water mark up to ``cut``.

    The high-water mark is the greatest ``runEnd`` in the load-state table. A run whose cut is
    not past it appends nothing. After both appends, the run records one state row per table,
    which doubles as its audit row and moves the mark to ``cut``.

    Increments are appended as plain files by default: a monthly increment spread over
    hundreds of daily folders would leave many tiny files. ``by_date`` partitions them by
    due date and payment date like the full load.
    """
    state_path = f"{out_root}/{LOAD_STATE}"
    mark = None
    if path_exists(spark, state_path):
        mark = read_path(spark, state_path, fmt).agg(F.max(F.unix_micros("runEnd"))).first()[0]
    cut_micros = int(round(cut.timestamp() * 1_000_000))
    if mark is not None and cut_micros <= mark:
        return []
    window = F.col("arrivalTs") <= F.timestamp_micros(F.lit(cut_micros))
    if mark is not None:
        window = window & (F.col("arrivalTs") > F.timestamp_micros(F.lit(mark)))
    jobs = [
        (FACT_INSTALLMENTS, loans.flatten_installments(originations.where(window)), "dueDate"),
        (FACT_PAYMENTS, loans.normalize_payments(payments.where(window)), "paymentDate"),
    ]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [
            pool.submit(write_fact, frame, out_root, table, part if by_date else None, "append", clock, fmt)
            for table, frame, part in jobs
        ]
        written = [f.result() for f in futures]
    results = [(cut, table, n, batch_id, at) for table, batch_id, at, n in written]
    spark.createDataFrame(
        results, "runEnd timestamp, tableName string, noOfRecords bigint, batchId string, ingestionTimestamp timestamp"
    ).write.format(fmt).mode("append").save(state_path)
    return [(c, t, n) for c, t, n, _, _ in results]


def incremental_batch_load(
    spark: SparkSession, root: str, cuts: Sequence[dt.datetime] = DEFAULT_CUTS
) -> DataFrame:
    """Run the incremental load once per cut, then rerun the last cut (which appends nothing).

    Returns the load-state rows: one per run and table with the rows it appended.
    """
    out = work_dir(spark, "incremental-load")
    orig = read_table(spark, root, "originations")
    pays = read_table(spark, root, "loan_payments")
    for cut in cuts:
        incremental_load(spark, orig, pays, out, cut)
    if cuts:
        incremental_load(spark, orig, pays, out, cuts[-1])
    return read_path(spark, f"{out}/{LOAD_STATE}").select("runEnd", "tableName", "noOfRecords")


def originations_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Write valid loan records as JSON Lines in the landing format and read them back."""
    path = f"{work_dir(spark, 'json-export')}/originations"
    records = read_table(spark, root, "originations").where(F.col("corruptRecord").isNull())
    write_json_records(records.select(*ORIGINATION_RECORD.fieldNames()), path)
    return read_json_records(spark, path, ORIGINATION_RECORD)


def partitioned_fact_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write flat installments partitioned by due date and read them back by path."""
    flat = loans.flatten_installments(read_table(spark, root, "originations"))
    path = f"{work_dir(spark, 'partitioned')}/{FACT_INSTALLMENTS}"
    write_table(flat, path, "dueDate")
    return read_path(spark, path, schema=flat.schema).select(*flat.columns)


def read_month(spark: SparkSession, path: str, schema, column: str, month: dt.date) -> DataFrame:
    """Rows of a date-partitioned table in one month; only that month's folders are listed."""
    first = as_date(month).replace(day=1)
    nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return read_path(spark, path, schema=schema).where(
        (F.col(column) >= F.lit(first)) & (F.col(column) < F.lit(nxt))
    )


ACCEPTED, QUARANTINED = "accepted", "quarantined"
# What validation adds to a record.
VERDICT_COLUMNS = ("reason", "rawRecord")


def quarantine(validated: DataFrame, out_root: str, fmt: str = "parquet") -> tuple[str, str]:
    """Write validated records to two tables and return their paths: accepted, quarantined.

    Accepted rows are stored as they came; quarantined ones also with the reason and the raw
    record text.
    """
    accepted, quarantined = f"{out_root}/{ACCEPTED}", f"{out_root}/{QUARANTINED}"
    write_table(validated.where(F.col("reason").isNull()).drop(*VERDICT_COLUMNS), accepted, fmt=fmt)
    write_table(validated.where(F.col("reason").isNotNull()), quarantined, fmt=fmt)
    return accepted, quarantined


def originations_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Validate loan records, write accepted and quarantined rows, return the quarantined ones."""
    records = read_table(spark, root, "originations")
    _, path = quarantine(quality.validate_originations(records), work_dir(spark, "orig-quarantine"))
    return (
        read_path(spark, path)
        .select("originationId", "arrivalTs", "reason")
    )


def payments_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Validate payment records, write accepted and quarantined rows, return the quarantined ones."""
    validated = quality.validate_payments(
        read_table(spark, root, "loan_payments"), read_table(spark, root, "originations")
    )
    _, path = quarantine(validated, work_dir(spark, "pay-quarantine"))
    return (
        read_path(spark, path)
        .select("paymentId", "arrivalTs", "reason")
    )
