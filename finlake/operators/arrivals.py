"""Arrival lag of landed records: how long after their business date they reached us."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_midnight(date_col: F.Column) -> F.Column:
    """Midnight UTC of a date as a TIMESTAMP, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("bigint") * 86400)


def wall_clock_as_utc(ntz_col: F.Column) -> F.Column:
    """A TIMESTAMP_NTZ wall-clock time read as a UTC instant, whatever the session time zone."""
    return F.make_timestamp(
        F.year(ntz_col),
        F.month(ntz_col),
        F.dayofmonth(ntz_col),
        F.hour(ntz_col),
        F.minute(ntz_col),
        F.expr("0").cast("decimal(8,6)") + F.date_part(F.lit("SECOND"), ntz_col),
        F.lit("UTC"),
    )


def _lagging(df: DataFrame, table: str, id_col: F.Column, business: F.Column, arrival: F.Column, days: int) -> DataFrame:
    lag = F.unix_micros(F.col("_arrival")) - F.unix_micros(F.col("_business"))
    return (
        df.select(
            id_col.alias("id"),
            business.alias("_business"),
            arrival.alias("_arrival"),
        )
        .where(F.col("_business").isNotNull() & (lag > F.lit(days) * MICROS_PER_DAY))
        .select(
            F.lit(table).alias("tableName"),
            "id",
            F.col("_business").alias("businessTime"),
            F.col("_arrival").alias("arrivalTime"),
            F.floor(lag / MICROS_PER_DAY).cast("int").alias("lagDays"),
        )
    )


def late_arrivals(
    originations: DataFrame, payments: DataFrame, transactions: DataFrame, days: int = 2
) -> DataFrame:
    """Records of three landing tables that arrived more than ``days`` days after their business time."""
    return (
        _lagging(
            originations,
            "originations",
            F.col("originationId"),
            utc_midnight(F.col("registerDate")),
            F.col("arrivalTs"),
            days,
        )
        .unionByName(
            _lagging(
                payments,
                "loan_payments",
                F.col("paymentId"),
                utc_midnight(F.col("paymentDate")),
                F.col("arrivalTs"),
                days,
            )
        )
        .unionByName(
            _lagging(
                transactions,
                "player_transactions",
                F.col("transaction_id").cast("string"),
                wall_clock_as_utc(F.col("transaction_date")),
                F.col("loaded_at"),
                days,
            )
        )
    )
