"""Loan servicing reports as of a date, over current loans and their latest payment records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.functions.dates import DateLike
from finlake.operators import allocation, servicing, upserts
from finlake.plans.loans import loan_payments, originations
from finlake.session import work_dir
from finlake.sources.scratch import ScratchTables
from finlake.sources.tables import read_table

AS_OF = dt.date(2024, 12, 31)


def _inputs(spark: SparkSession, root: str):
    return (
        upserts.current_originations(originations(spark, root)),
        upserts.latest_payments(loan_payments(spark, root)),
    )


def _status(spark: SparkSession, root: str, as_of: DateLike, keep_client: bool = False) -> DataFrame:
    loans, pays = _inputs(spark, root)
    return servicing.installment_status(loans, pays, as_of, keep_client)


def installment_payment_status(spark: SparkSession, root: str, as_of: DateLike = AS_OF) -> DataFrame:
    """Due, paid and status of every installment of current loans as of ``as_of``."""
    return _status(spark, root, as_of)


def loan_outstanding_balance(spark: SparkSession, root: str, as_of: DateLike = AS_OF) -> DataFrame:
    """Per current loan: scheduled, due so far, paid so far and remaining balance."""
    return servicing.outstanding_balance(_status(spark, root, as_of, keep_client=True), as_of)


def delinquency_buckets(spark: SparkSession, root: str, as_of: DateLike = AS_OF) -> DataFrame:
    """Current loans and their unpaid due amounts by days past due."""
    return servicing.delinquency_buckets(_status(spark, root, as_of), as_of)


def client_exposure(spark: SparkSession, root: str, as_of: DateLike = AS_OF) -> DataFrame:
    """Per borrower: loans, scheduled total, paid to date and remaining balance."""
    return servicing.client_exposure(loan_outstanding_balance(spark, root, as_of))


def overpaid_installments(spark: SparkSession, root: str, as_of: DateLike = AS_OF) -> DataFrame:
    """Installments paid beyond their amount due, with the excess."""
    return servicing.overpaid_installments(_status(spark, root, as_of))


def payment_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Days between due date and payment date for every payment matched to an installment."""
    loans, pays = _inputs(spark, root)
    return servicing.payment_lateness(loans, pays)


def monthly_collections(spark: SparkSession, root: str) -> DataFrame:
    """Per month: installment amounts falling due against payments collected."""
    loans, pays = _inputs(spark, root)
    return servicing.monthly_collections(loans, pays)


def approx_distinct_clients_monthly(spark: SparkSession, root: str, relative_sd: float = 0.01) -> DataFrame:
    """Loans per register month and an estimate of distinct borrowers among them."""
    loans = upserts.current_originations(originations(spark, root))
    return (
        loans.where(F.col("registerDate").isNotNull())
        .groupBy(F.trunc("registerDate", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.approx_count_distinct("clientId", relative_sd).alias("approx_clients"),
        )
    )


def loan_vintage_delinquency(spark: SparkSession, root: str, as_of: DateLike = AS_OF) -> DataFrame:
    """Late share of settled installments per loan register month, as of ``as_of``."""
    loans, pays = _inputs(spark, root)
    return servicing.vintage_delinquency(loans, pays, as_of)


def delinquency_roll_rates(
    spark: SparkSession, root: str, first: DateLike = dt.date(2024, 1, 31), last: DateLike = AS_OF
) -> DataFrame:
    """Month by month, how many loans moved from each past-due bucket to each other."""
    loans, pays = _inputs(spark, root)
    return servicing.delinquency_roll_rates(loans, pays, first, last)


def _all_payments(spark: SparkSession, root: str) -> DataFrame:
    collections = read_table(spark, root, "collection_payments")
    return allocation.all_payments(loan_payments=loan_payments(spark, root), collection_payments=collections)


def payments_by_installment_history(spark: SparkSession, root: str) -> DataFrame:
    """Payment events per installment in order of arrival, with what it had received by then."""
    return allocation.payment_history(_all_payments(spark, root))


def payment_allocation(spark: SparkSession, root: str, rest_path: str | None = None) -> DataFrame:
    """What each installment receives when payments beyond its amount go to the loan's others.

    The rest of payments that no installment of their loan can take is written to ``rest_path``
    (by default a new folder under the session's work folder) as originationId, tableName,
    paymentId and unallocated.
    """
    loans = upserts.current_originations(originations(spark, root))
    done = ScratchTables(spark, "allocation").save(allocation.allocate_payments(loans, _all_payments(spark, root)))
    rest = done.where("tableName is not null").select("originationId", "tableName", "paymentId", F.col("value").alias("unallocated"))
    rest.write.parquet(rest_path or work_dir(spark, "unallocated-payments"))
    return done.where("tableName is null").select(
        "originationId", "installmentId", "dueDate", "amountDue", F.col("value").alias("allocated")
    )
