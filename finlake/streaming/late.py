"""Loan totals with a watermark, and a record of every row that it drops.

Rows that register long before the latest ones seen may come too late to count. The watermark
moves at the end of each calendar month (UTC) of arrival, to the latest register time that has
arrived by then, minus a delay. A row at or before the watermark of its month is dropped.

Each micro-batch writes only files of its own: the dropped rows, the totals of the others, and the
latest register time per month. One that is replayed after a restart replaces its own files. What
is dropped depends on the order of arrival alone, not on where micro-batches end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from finlake.functions.amounts import MONEY_TYPE, parse_amount
from finlake.operators.loans import LOAN_KEYS, flatten_installments, origination_totals
from finlake.sources.tables import folder_exists
from finlake.streaming.loads import DEFAULT_TRIGGER

DAY_MICROS = 86_400_000_000
DROPPED, TOTALS, MONTHS = "dropped", "totals", "months"
DROPPED_SCHEMA = f"originationId string, clientId string, registerDate date, arrivalTs timestamp, watermark timestamp, value {MONEY_TYPE}"
TOTALS_SCHEMA = f"originationId string, clientId string, registerDate date, value {MONEY_TYPE}"


def record_value() -> Column:
    """Sum of a record's known installment amounts; null if there are none."""
    amounts = F.filter(F.transform("installments", lambda i: parse_amount(i["installmentValue"])), lambda a: a.isNotNull())
    zero = F.lit(0).cast("decimal(37,8)")
    total = F.aggregate(amounts, zero, lambda sum_, a: (sum_ + a.cast("decimal(37,8)")).cast("decimal(37,8)"))
    return F.when(F.size(amounts) > 0, total.cast(MONEY_TYPE))


def start_totals_with_drops(
    records: DataFrame, path: str, checkpoint: str, delay: dt.timedelta, name: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Keep loan totals under ``path`` from a stream of landed records, and the rows dropped from them.

    Rows without a register date are never dropped. Records must come in order of arrival.
    """
    spark = records.sparkSession
    day = F.floor(F.unix_micros("arrivalTs") / DAY_MICROS).cast("int")
    month = F.trunc(F.date_from_unix_date(day), "month")
    registered = F.unix_date("registerDate").cast("long") * DAY_MICROS

    def handle(batch: DataFrame, epoch: int) -> None:
        def write(rows: DataFrame, part: str) -> None:
            rows.write.mode("overwrite").parquet(f"{path}/{part}/epoch={epoch}")

        rows = batch.select(*LOAN_KEYS, "installments", "arrivalTs", month.alias("_month"))
        write(rows.groupBy("_month").agg(F.max(registered).alias("latest")), MONTHS)
        seen = spark.read.parquet(f"{path}/{MONTHS}").where(F.col("epoch") <= epoch).groupBy("_month").agg(F.max("latest").alias("latest"))
        earlier = Window.orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
        watermark = F.max("latest").over(earlier) - int(delay / dt.timedelta(microseconds=1))
        # One row per calendar month.
        marks = F.broadcast(seen.select("_month", F.timestamp_micros(watermark).alias("watermark")))
        marked = rows.join(marks, "_month").withColumn("_late", F.coalesce(registered <= F.unix_micros("watermark"), F.lit(False)))
        write(marked.where("_late").select(*LOAN_KEYS, "arrivalTs", "watermark", record_value().alias("value")), DROPPED)
        write(origination_totals(flatten_installments(marked.where("not _late"))), TOTALS)

    writer = records.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER))
    return (writer.queryName(name) if name else writer).start()


def read_dropped(spark: SparkSession, path: str) -> DataFrame:
    """Rows dropped so far, each with the watermark that it missed and the value that the totals lose."""
    if not folder_exists(spark, f"{path}/{DROPPED}"):
        return spark.createDataFrame([], DROPPED_SCHEMA)
    return spark.read.schema(DROPPED_SCHEMA).parquet(f"{path}/{DROPPED}").drop("epoch")


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """Value of each loan over all rows that weren't dropped."""
    if not folder_exists(spark, f"{path}/{TOTALS}"):
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return spark.read.schema(TOTALS_SCHEMA).parquet(f"{path}/{TOTALS}").groupBy(*LOAN_KEYS).agg(F.sum("value").cast(MONEY_TYPE).alias("value"))
