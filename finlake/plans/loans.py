"""Loan queries over the landed tables under a root folder.

Each function takes a session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finlake.operators import loans, quality, upserts
from finlake.sources.tables import read_table


def originations(spark: SparkSession, root: str) -> DataFrame:
    """The landed loan records under ``root``."""
    return read_table(spark, root, "originations")


def loan_payments(spark: SparkSession, root: str) -> DataFrame:
    """The landed payment records under ``root``."""
    return read_table(spark, root, "loan_payments")


def installments_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per installment element of every delivered loan record, amounts parsed."""
    return loans.flatten_installments(originations(spark, root))


def origination_totals(spark: SparkSession, root: str) -> DataFrame:
    """Value of each loan per loan id, client and register date."""
    return loans.origination_totals(installments_flatten(spark, root))


def payments_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered payment record with its amount parsed."""
    return loans.normalize_payments(loan_payments(spark, root))


def installments_nest(spark: SparkSession, root: str) -> DataFrame:
    """Flat installments nested back into one record per loan, ordered by due date."""
    return loans.nest_installments(installments_flatten(spark, root))


def originations_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct loan id and register date pairs."""
    return loans.distinct_originations(originations(spark, root))


def installment_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Monthly installment plans of approved loans."""
    return loans.installment_schedule(read_table(spark, root, "loan_terms"))


def lineage_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Flat installments stamped with one batch id and ingestion time."""
    return loans.stamp_lineage(installments_flatten(spark, root))


def fact_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """A few loan totals for inspection, in no defined order."""
    return origination_totals(spark, root).limit(n)


def originations_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current loans: one record per loan id, the latest arrival winning."""
    return upserts.current_originations(originations(spark, root))


def conflicting_originations(spark: SparkSession, root: str) -> DataFrame:
    """Loan ids delivered more than once with differing content."""
    return quality.conflicting_originations(originations(spark, root))


def childless_originations(spark: SparkSession, root: str) -> DataFrame:
    """Loans delivered without any installment element."""
    return quality.childless_originations(originations(spark, root))


def orphan_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments naming an installment that no delivered loan contains."""
    return quality.orphan_payments(loan_payments(spark, root), originations(spark, root))
