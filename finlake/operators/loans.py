"""Loan shaping: flatten, total, nest and schedule installments; normalise payments.

Every function maps DataFrames to DataFrames and works the same on batch and streaming input.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.functions.amounts import MONEY_TYPE, parse_amount

LOAN_KEYS = ["originationId", "clientId", "registerDate"]


def flatten_installments(originations: DataFrame) -> DataFrame:
    """One row per element of each record's installment list, with the record's keys.

    Empty and NULL lists give no rows; a NULL element gives a row of NULL installment fields.
    Repeated deliveries are kept. The amount text is parsed into DECIMAL(38,8).
    """
    return originations.select(*LOAN_KEYS, F.explode("installments").alias("_i")).select(
        *LOAN_KEYS,
        F.col("_i.installmentId").alias("installmentId"),
        F.col("_i.dueDate").alias("dueDate"),
        parse_amount(F.col("_i.installmentValue")).alias("installmentValue"),
    )


def origination_totals(installments: DataFrame) -> DataFrame:
    """Value of each loan: the sum of its installment amounts per loan, client and register date.

    NULL keys form their own groups; the value is NULL when every amount is NULL. Repeated
    deliveries are summed, so a loan delivered twice doubles. Partial aggregation happens
    before the shuffle, so a borrower with many loans does not skew it.
    """
    return installments.groupBy(*LOAN_KEYS).agg(
        F.sum("installmentValue").cast(MONEY_TYPE).alias("value")
    )


def normalize_payments(payments: DataFrame) -> DataFrame:
    """The four payment fields, with the amount text parsed into DECIMAL(38,8)."""
    return payments.select(
        "paymentId",
        "installmentId",
        "paymentDate",
        parse_amount("paymentValue").alias("paymentValue"),
    )


def nest_installments(installments: DataFrame) -> DataFrame:
    """Inverse of ``flatten_installments``: one record per loan with its list of installments.

    Elements are ordered by due date, then installment id, NULLs last in both; repeats are kept.
    The list of one loan is bounded by its own installments, never by the table.
    """
    sort_key = F.struct(
        F.col("dueDate").isNull().alias("k1"),
        F.col("dueDate").alias("k2"),
        F.col("installmentId").isNull().alias("k3"),
        F.col("installmentId").alias("k4"),
        F.col("installmentValue").alias("k5"),
        F.struct("installmentId", "dueDate", "installmentValue").alias("item"),
    )
    return installments.groupBy(*LOAN_KEYS).agg(
        F.transform(F.sort_array(F.collect_list(sort_key)), lambda e: e["item"]).alias(
            "installments"
        )
    )


def distinct_originations(originations: DataFrame) -> DataFrame:
    """Distinct (originationId, registerDate) pairs; NULLs compare equal."""
    return originations.select("originationId", "registerDate").distinct()


def installment_schedule(terms: DataFrame) -> DataFrame:
    """Expand each approved loan into ``term`` equal monthly installments.

    Installment n (from 1) is due ``registerDate`` plus n-1 months, clamped to the month end.
    A NULL, zero or negative term gives no rows. The id is the loan id and a three-digit number.
    """
    n = F.col("installmentNumber")
    return (
        terms.select(
            "originationId",
            "clientId",
            "registerDate",
            "installmentValue",
            F.explode(
                F.when(F.col("term") > 0, F.sequence(F.lit(1), F.col("term")))
            ).alias("installmentNumber"),
        )
        .select(
            "originationId",
            "clientId",
            "registerDate",
            n.cast("int").alias("installmentNumber"),
            F.concat_ws("-", "originationId", F.format_string("%03d", n)).alias(
                "installmentId"
            ),
            F.add_months("registerDate", n - 1).alias("dueDate"),
            F.col("installmentValue").cast(MONEY_TYPE).alias("installmentValue"),
        )
    )


def stamp_lineage(
    df: DataFrame, batch_id: str | None = None, at: dt.datetime | None = None
) -> DataFrame:
    """Add ``batchId`` and ``ingestionTimestamp``: one new UUID and one instant per write.

    Both are literals, so every row of the write carries the same values.
    """
    batch_id = batch_id or str(uuid.uuid4())
    at = at or dt.datetime.now(dt.timezone.utc)
    return df.withColumns(
        {
            "batchId": F.lit(batch_id),
            "ingestionTimestamp": F.lit(at).cast("timestamp"),
        }
    )
