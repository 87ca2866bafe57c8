"""Data-quality reports over the loan fact tables derived from the landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finlake.operators import quality
from finlake.operators.arrivals import late_arrivals as late_arrival_rows
from finlake.plans.loans import (
    installments_flatten,
    loan_payments,
    origination_totals,
    originations,
    payments_normalize,
)
from finlake.sources.tables import read_table


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Loan ids found in more than one loan totals row."""
    return quality.duplicate_keys(origination_totals(spark, root), "originationId", "fact_originations")


def duplicate_installment_ids(spark: SparkSession, root: str) -> DataFrame:
    """Installment ids found more than once among flat installments (one row per element)."""
    return quality.duplicate_keys(
        quality.installment_id_rows(originations(spark, root)), "installmentId", "fact_installments"
    )


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate keys of the loan totals and payment tables in one report."""
    return quality.duplicate_report(
        {
            "fact_originations": (origination_totals(spark, root), "originationId"),
            "fact_payments": (payments_normalize(spark, root), "paymentId"),
        }
    )


def missing_installments(spark: SparkSession, root: str) -> DataFrame:
    """Loan totals without installments, or with installments of unknown amount."""
    return quality.missing_installments(origination_totals(spark, root), installments_flatten(spark, root))


def reconcile_totals(spark: SparkSession, root: str) -> DataFrame:
    """Loan totals that differ from the sum of their installments."""
    return quality.reconcile_totals(origination_totals(spark, root), installments_flatten(spark, root))


def late_arrivals(spark: SparkSession, root: str, days: int = 2) -> DataFrame:
    """Records of loans, payments and transactions that landed more than ``days`` late."""
    return late_arrival_rows(
        originations(spark, root),
        loan_payments(spark, root),
        read_table(spark, root, "player_transactions"),
        days,
    )
