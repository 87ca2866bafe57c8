"""Streaming merges keyed by an id, and deposit reports kept current as the merge changes rows.

Current transactions live in a table partitioned by transaction-id range. Transaction ids grow
with time, so a micro-batch of new loads and recent corrections touches few ranges, and only
those partitions are read and rewritten. Deposit reports are kept as a (day, bucket, player)
state table partitioned by day: each micro-batch retracts the contribution of the versions it
replaces and adds that of the new ones, rewriting only the days it touches. A report is read
from that state by summing over players.

Every rewritten partition records the epoch that wrote it. Report deltas are applied before
the current table is replaced, so a micro-batch replayed after a restart still finds the
replaced versions, and partitions it already wrote are left alone. A replay changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from finlake.functions.amounts import parse_amount
from finlake.functions.dates import day_of
from finlake.operators import deposits, upserts
from finlake.schemas import PLAYER_TRANSACTIONS
from finlake.sources.partitioned import EPOCH, PartitionedState, touched_values
from finlake.streaming.loads import DEFAULT_TRIGGER

TX_KEY = ["transaction_id"]
ID_RANGE = "id_range"
DEFAULT_RANGE_WIDTH = 1_000_000
RANGE_FILES = 8
AMOUNT = deposits.AMOUNT

CURRENT_SCHEMA = T.StructType(
    PLAYER_TRANSACTIONS.fields
    + [T.StructField("versions", T.LongType()), T.StructField(ID_RANGE, T.LongType())]
)
REPORT_STATE_SCHEMA = T.StructType(
    [
        T.StructField("bucket", T.TimestampNTZType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("s", T.DecimalType(38, 2)),
        T.StructField("na", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)


def current_table(spark: SparkSession, path: str) -> PartitionedState:
    """The current-transactions table at ``path``, partitioned by transaction-id range.

    Ranges are large, so several tasks share the writing, and later the reading, of each.
    """
    return PartitionedState(spark, path, ID_RANGE, CURRENT_SCHEMA, F.pmod("transaction_id", F.lit(RANGE_FILES)))


def report_state(spark: SparkSession, path: str) -> PartitionedState:
    """The deposit report state at ``path``: (day, bucket, player) counts and sums, by day."""
    return PartitionedState(spark, path, "day", REPORT_STATE_SCHEMA)


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The current-transactions table: one row per transaction id, plus ``versions``."""
    table = current_table(spark, path).read()
    return None if table is None else table.drop(ID_RANGE)


class Merge(NamedTuple):
    """One micro-batch merged into the id ranges it touches.

    ``replaced`` and ``merged`` are the old and new content of the ranges, ``before`` and ``after``
    the old and new rows of just the ids that the micro-batch brings. ``incoming`` and ``before``
    are persisted until ``release``.
    """

    incoming: DataFrame
    replaced: DataFrame | None
    merged: DataFrame
    before: DataFrame | None
    after: DataFrame

    def release(self) -> None:
        for df in (self.incoming, self.before):
            if df is not None:
                df.unpersist()


def merge_transactions(
    table: PartitionedState, batch: DataFrame, epoch: int, width: int = DEFAULT_RANGE_WIDTH
) -> Merge | None:
    """Merge raw transaction rows into the id ranges they touch.

    Only rows whose id the batch brings are combined; the others pass a join with those ids and
    are neither sorted nor aggregated. The caller releases the result. None when every touched
    range was already written by this epoch.
    """
    incoming = (
        upserts.latest_by_key(batch.select(*PLAYER_TRANSACTIONS.fieldNames()), TX_KEY, "loaded_at", "versions")
        .withColumn(ID_RANGE, F.floor(F.col("transaction_id") / F.lit(width)).cast("long"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    ranges = touched_values(incoming, ID_RANGE)
    previous = table.read_partitions(ranges)
    todo = [r for r in ranges if r not in table.done_partitions(previous, epoch)]
    if not todo:
        incoming.unpersist()
        return None
    fresh = incoming.where(F.col(ID_RANGE).isin(todo))
    if previous is None:
        return Merge(incoming, None, fresh, None, fresh)
    replaced = previous.where(F.col(ID_RANGE).isin(todo)).drop(EPOCH)
    changed = fresh.select(*TX_KEY).hint("shuffle_hash")
    before = replaced.join(changed, TX_KEY, "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
    after = upserts.combine_latest(before, fresh, TX_KEY, "loaded_at", "versions")
    merged = replaced.join(changed, TX_KEY, "left_anti").unionByName(after)
    return Merge(incoming, replaced, merged, before, after)


def start_transactions_upsert(
    transactions: DataFrame,
    path: str,
    checkpoint: str,
    name: str | None = "transactions_upsert",
    trigger: dict | None = None,
    width: int = DEFAULT_RANGE_WIDTH,
) -> StreamingQuery:
    """Merge a stream of player transactions into a current-transactions table at ``path``."""
    table = current_table(transactions.sparkSession, path)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        result = merge_transactions(table, batch, epoch_id, width)
        if result is not None:
            table.replace(result.merged, epoch_id)
            result.release()

    return _start(transactions, handle, checkpoint, name, trigger)


def _start(
    df: DataFrame, handler, checkpoint: str, name: str | None, trigger: dict | None, output_mode: str = "append"
) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


Bucket = Callable[[F.Column], F.Column]


def day_bucket(ts: F.Column) -> F.Column:
    """Midnight of the wall-clock day, as TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.lit(0), F.lit(0), F.lit(0))


def hour_bucket(ts: F.Column) -> F.Column:
    """Start of the wall-clock hour, as TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def contributions(rows: DataFrame, sign: int, bucket: Bucket) -> DataFrame:
    """What current-transaction rows add to (sign 1) or remove from (sign -1) the report state."""
    deps = deposits.of_type(rows, "deposit")
    amount = F.col(AMOUNT).cast("decimal(38,2)")
    return deps.select(
        day_of("transaction_date").alias("day"),
        bucket(F.col("transaction_date")).alias("bucket"),
        "player_id",
        F.lit(sign).cast("long").alias("n"),
        F.coalesce(amount if sign > 0 else -amount, F.lit(0).cast("decimal(38,2)")).alias("s"),
        F.when(F.col(AMOUNT).isNotNull(), F.lit(sign)).otherwise(F.lit(0)).cast("long").alias("na"),
    )


def apply_deltas(state: PartitionedState, delta: DataFrame, epoch: int) -> None:
    """Add per (day, bucket, player) deltas to the report state, rewriting only touched days.

    Rows whose counts drop to zero are kept, so a day whose deposits all moved away is still
    rewritten (as zeros) rather than left with stale rows.
    """
    keys = ["day", "bucket", "player_id"]
    delta = (
        delta.groupBy(*keys)
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("na").alias("na"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        _apply(state, delta, keys, epoch)
    finally:
        delta.unpersist()


def _apply(state: PartitionedState, delta: DataFrame, keys: list[str], epoch: int) -> None:
    days = touched_values(delta, "day")
    previous = state.read_partitions(days)
    todo = [d for d in days if d not in state.done_partitions(previous, epoch)]
    if not todo:
        return
    parts = [delta.where(F.col("day").isin(todo))]
    if previous is not None:
        parts.append(previous.where(F.col("day").isin(todo)).drop("_epoch"))
    combined = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    state.replace(
        combined.groupBy(*keys).agg(
            F.sum("n").alias("n"), F.sum("s").cast("decimal(38,2)").alias("s"), F.sum("na").alias("na")
        ),
        epoch,
    )


def report_figures(state_rows: DataFrame) -> DataFrame:
    """Per bucket: total (NULL without amounts), deposits, distinct depositors and mean amount."""
    figures = state_rows.groupBy("bucket").agg(
        F.sum("n").alias("deposits"),
        F.sum("s").alias("_s"),
        F.sum("na").alias("_na"),
        F.count(F.when((F.col("n") > 0) & F.col("player_id").isNotNull(), 1)).alias("depositors"),
    )
    return figures.where(F.col("deposits") > 0).select(
        "bucket",
        F.when(F.col("_na") > 0, F.col("_s")).cast("decimal(28,2)").alias("total"),
        "deposits",
        "depositors",
        deposits.mean_decimal(F.col("_s"), F.col("_na")).alias("average"),
    )


def daily_report(state_rows: DataFrame) -> DataFrame:
    """The daily deposit report from the report state."""
    return report_figures(state_rows).select(
        F.to_date("bucket").alias("transaction_date"),
        F.col("total").alias("total_deposit_amount"),
        F.col("deposits").alias("number_of_deposits"),
        F.col("depositors").alias("unique_depositors"),
        F.col("average").alias("average_deposit_amount"),
    )


def hourly_report(state_rows: DataFrame) -> DataFrame:
    """One-hour tumbling windows of transaction time from the report state."""
    return report_figures(state_rows).select(
        F.col("bucket").alias("window_start"),
        (F.col("bucket") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "total",
        "deposits",
        "depositors",
    )


def read_report(spark: SparkSession, state_path: str, report: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """A deposit report computed from the report state, or None before the first update."""
    rows = report_state(spark, state_path).read()
    return None if rows is None else report(rows)


def start_deposit_report(
    transactions: DataFrame,
    current_path: str,
    state_path: str,
    checkpoint: str,
    bucket: Bucket,
    name: str | None = None,
    trigger: dict | None = None,
    width: int = DEFAULT_RANGE_WIDTH,
) -> StreamingQuery:
    """Keep current transactions and a deposit report state up to date while transactions stream in.

    Corrections and repeats are applied once, whenever they arrive: the version a correction
    replaces is retracted from its old bucket and the new version added to its own.
    """
    spark = transactions.sparkSession
    current = current_table(spark, current_path)
    state = report_state(spark, state_path)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        result = merge_transactions(current, batch, epoch_id, width)
        if result is None:
            return
        try:
            delta = contributions(result.after, 1, bucket)
            if result.before is not None:
                delta = delta.unionByName(contributions(result.before, -1, bucket))
            apply_deltas(state, delta, epoch_id)
            current.replace(result.merged, epoch_id)
        finally:
            result.release()

    return _start(transactions, handle, checkpoint, name, trigger)


def first_arrivals(payments: DataFrame) -> DataFrame:
    """Streaming first arrival of every payment id, as an update-mode aggregate.

    State holds one row per id, spread over the cluster by id: its earliest record, and the times
    of the first and the last micro-batch that brought the id. They are equal only in the
    micro-batch in which the id is new, so later arrivals emit nothing, and each micro-batch costs
    only its own rows.
    """
    c = F.col("arrivalTs")
    record = F.struct(c.isNull().alias("undated"), "arrivalTs", "installmentId", "paymentDate", "paymentValue")
    seen = (
        payments.where(F.col("paymentId").isNotNull())
        .select("paymentId", record.alias("record"), F.current_timestamp().alias("batch"))
        .groupBy("paymentId")
        .agg(F.min("record").alias("record"), F.min("batch").alias("since"), F.max("batch").alias("until"))
    )
    return seen.where(F.col("since") == F.col("until")).select(
        "paymentId",
        "record.installmentId",
        "record.paymentDate",
        parse_amount("record.paymentValue").alias("paymentValue"),
        "record.arrivalTs",
    )


def start_payments_dedup(
    payments: DataFrame,
    path: str,
    checkpoint: str,
    name: str | None = "payments_dedup",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append the first arrival of each payment id to a deduplicated table at ``path``.

    Every micro-batch writes a folder of its own, which its replay after a restart writes again.
    With the checkpointed state this makes each micro-batch exactly-once, so no duplicate is let
    through however late it arrives, also across restarts.
    """

    def append(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{EPOCH}={epoch_id}")

    return _start(first_arrivals(payments), append, checkpoint, name, trigger, "update")


def read_deduplicated(spark: SparkSession, path: str) -> DataFrame:
    """The deduplicated payments: one row per payment id."""
    return spark.read.parquet(path).drop(EPOCH)
