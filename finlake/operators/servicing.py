"""Loan servicing as of a date: installment status, balances, delinquency, collections.

Installments come from current loans (one record per loan id, latest arrival); payments from
valid payment records, one per payment id (latest arrival). Payments are summed per
installment id before they meet the installments, so the join moves one row per installment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finlake.functions.amounts import MONEY_TYPE, parse_amount
from finlake.functions.dates import DateLike, as_date, month_of


def zero() -> F.Column:
    """A DECIMAL(38,8) zero."""
    return F.lit(0).cast(MONEY_TYPE)


def money_diff(a: F.Column, b: F.Column) -> F.Column:
    """``a - b`` for two DECIMAL(38,8) values without losing the eighth decimal place."""
    return (a.cast("decimal(37,8)") - b.cast("decimal(37,8)")).cast(MONEY_TYPE)


def current_installments(current_loans: DataFrame) -> DataFrame:
    """Non-NULL elements with a non-NULL id of current loans, amounts parsed."""
    return (
        current_loans.select("originationId", "clientId", F.explode("installments").alias("_i"))
        .where(F.col("_i").isNotNull() & F.col("_i.installmentId").isNotNull())
        .select(
            "originationId",
            "clientId",
            F.col("_i.installmentId").alias("installmentId"),
            F.col("_i.dueDate").alias("dueDate"),
            parse_amount(F.col("_i.installmentValue")).alias("amount"),
        )
    )


def installments_due(current_loans: DataFrame) -> DataFrame:
    """One row per (loan, installment): borrower, earliest due date and the sum of its amounts."""
    return (
        current_installments(current_loans)
        .groupBy("originationId", "clientId", "installmentId")
        .agg(F.min("dueDate").alias("dueDate"), F.sum("amount").cast(MONEY_TYPE).alias("amountDue"))
    )


def paid_per_installment(payments_latest: DataFrame, as_of: DateLike) -> DataFrame:
    """Sum of parsed payment amounts per installment id, payments dated on or before ``as_of``."""
    amount = parse_amount("paymentValue")
    return (
        payments_latest.where(F.col("paymentDate") <= F.lit(as_date(as_of)))
        .select("installmentId", amount.alias("_paid"))
        .where(F.col("_paid").isNotNull())
        .groupBy("installmentId")
        .agg(F.sum("_paid").cast(MONEY_TYPE).alias("amountPaid"))
    )


def installment_status(
    current_loans: DataFrame, payments_latest: DataFrame, as_of: DateLike, keep_client: bool = False
) -> DataFrame:
    """Per (loan, installment): due date, amount due, amount paid and status as of ``as_of``.

    Status is 'unknown' without an amount due, else 'paid' when fully paid, 'partial' when
    something was paid, 'overdue' when due on or before ``as_of``, else 'not_due'.
    """
    d = as_date(as_of)
    inst = installments_due(current_loans)
    paid = paid_per_installment(payments_latest, d)
    due, got = F.col("amountDue"), F.col("amountPaid")
    status = (
        F.when(due.isNull(), "unknown")
        .when(got >= due, "paid")
        .when(got > 0, "partial")
        .when(F.col("dueDate") <= F.lit(d), "overdue")
        .otherwise("not_due")
    )
    out = (
        inst.join(paid, "installmentId", "left")
        .withColumn("amountPaid", F.coalesce("amountPaid", zero()))
        .withColumn("status", status)
    )
    cols = ["originationId", "installmentId", "dueDate", "amountDue", "amountPaid", "status"]
    return out.select(*cols, *(["clientId"] if keep_client else []))


def outstanding_balance(status_rows: DataFrame, as_of: DateLike) -> DataFrame:
    """Per loan: scheduled total, amount due so far, amount paid so far and remaining balance.

    ``status_rows`` must carry ``clientId`` (``installment_status(..., keep_client=True)``).
    """
    d = as_date(as_of)
    due = F.col("amountDue")
    agg = status_rows.groupBy("originationId").agg(
        F.first("clientId").alias("clientId"),
        F.coalesce(F.sum(due).cast(MONEY_TYPE), zero()).alias("scheduled"),
        F.coalesce(F.sum(F.when(F.col("dueDate") <= F.lit(d), due)).cast(MONEY_TYPE), zero()).alias(
            "dueToDate"
        ),
        F.coalesce(F.sum("amountPaid").cast(MONEY_TYPE), zero()).alias("paidToDate"),
    )
    return agg.withColumn("balance", money_diff(F.col("scheduled"), F.col("paidToDate")))


def past_due_bucket(as_of: dt.date, oldest: F.Column) -> F.Column:
    """Bucket of the days from a loan's earliest unpaid due date to ``as_of``; 'current' without one."""
    days = F.coalesce(F.datediff(F.lit(as_of), oldest), F.lit(0))
    return (
        F.when(days <= 0, "current").when(days <= 30, "1-30").when(days <= 60, "31-60").when(days <= 90, "61-90").otherwise("91+")
    )


def delinquency_buckets(status_rows: DataFrame, as_of: DateLike) -> DataFrame:
    """Loans and their unpaid due amounts by days past due as of ``as_of``.

    A loan's days past due count from its earliest overdue or partially paid installment that is
    due by then. Zero days, or none such, is 'current'.
    """
    d = as_date(as_of)
    late = F.col("status").isin("overdue", "partial") & (F.col("dueDate") <= F.lit(d))
    per_loan = status_rows.groupBy("originationId").agg(
        F.min(F.when(late, F.col("dueDate"))).alias("_oldest"),
        F.sum(F.when(late, money_diff(F.col("amountDue"), F.col("amountPaid")))).alias("_unpaid"),
    )
    return (
        per_loan.groupBy(past_due_bucket(d, F.col("_oldest")).alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.coalesce(F.sum("_unpaid").cast(MONEY_TYPE), zero()).alias("unpaid"),
        )
    )


def client_exposure(balances: DataFrame) -> DataFrame:
    """Per non-NULL borrower: number of loans, scheduled total, paid to date and balance."""
    return (
        balances.where(F.col("clientId").isNotNull())
        .groupBy("clientId")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.sum("scheduled").cast(MONEY_TYPE).alias("scheduled"),
            F.sum("paidToDate").cast(MONEY_TYPE).alias("paidToDate"),
            F.sum("balance").cast(MONEY_TYPE).alias("balance"),
        )
    )


def payment_lateness(current_loans: DataFrame, payments_latest: DataFrame) -> DataFrame:
    """Days between due date and payment date for each payment matched to an installment."""
    inst = (
        current_installments(current_loans)
        .where(F.col("dueDate").isNotNull())
        .groupBy("originationId", "installmentId")
        .agg(F.min("dueDate").alias("dueDate"))
    )
    pays = payments_latest.where(F.col("paymentDate").isNotNull()).select(
        "paymentId", "installmentId", "paymentDate"
    )
    return pays.join(inst, "installmentId").select(
        "paymentId",
        "originationId",
        "installmentId",
        "dueDate",
        "paymentDate",
        F.datediff("paymentDate", "dueDate").cast("int").alias("daysLate"),
    )


def monthly_collections(current_loans: DataFrame, payments_latest: DataFrame) -> DataFrame:
    """Per month: installment amounts falling due against payment amounts collected."""
    expected = (
        current_loans.select(F.explode("installments").alias("_i"))
        .where(F.col("_i").isNotNull() & F.col("_i.dueDate").isNotNull())
        .groupBy(month_of(F.col("_i.dueDate")).alias("month"))
        .agg(F.sum(parse_amount(F.col("_i.installmentValue"))).alias("expected"))
    )
    collected = (
        payments_latest.where(F.col("paymentDate").isNotNull())
        .groupBy(month_of("paymentDate").alias("month"))
        .agg(F.sum(parse_amount("paymentValue")).alias("collected"))
    )
    return expected.join(collected, "month", "full").select(
        "month",
        F.coalesce(F.col("expected").cast(MONEY_TYPE), zero()).alias("expected"),
        F.coalesce(F.col("collected").cast(MONEY_TYPE), zero()).alias("collected"),
    )


def overpaid_installments(status_rows: DataFrame) -> DataFrame:
    """Installments that received more than was due, with the excess."""
    return status_rows.where(
        F.col("amountDue").isNotNull() & (F.col("amountPaid") > F.col("amountDue"))
    ).select(
        "originationId",
        "installmentId",
        "amountDue",
        "amountPaid",
        money_diff(F.col("amountPaid"), F.col("amountDue")).alias("excess"),
    )


GRACE_DAYS = 30


def vintage_delinquency(current_loans: DataFrame, payments_latest: DataFrame, as_of: DateLike) -> DataFrame:
    """Share of settled installments paid late, per register month of the loan (its vintage).

    An installment is settled once its due date plus ``GRACE_DAYS`` is on or before ``as_of``;
    it was late when no payment naming it is dated within that grace period (payments after
    ``as_of`` are not known). One row per vintage with at least one settled installment.
    """
    d = as_date(as_of)
    inst = (
        current_loans.select("originationId", "registerDate", F.explode("installments").alias("_i"))
        .where(
            F.col("registerDate").isNotNull()
            & F.col("_i").isNotNull()
            & F.col("_i.installmentId").isNotNull()
            & (F.date_add(F.col("_i.dueDate"), GRACE_DAYS) <= F.lit(d))
        )
        .select(
            "originationId",
            F.trunc("registerDate", "month").alias("vintage_month"),
            F.col("_i.installmentId").alias("installmentId"),
            F.col("_i.dueDate").alias("dueDate"),
        )
    )
    first_paid = (
        payments_latest.where(F.col("paymentDate").isNotNull() & (F.col("paymentDate") <= F.lit(d)))
        .groupBy("installmentId")
        .agg(F.min("paymentDate").alias("_paid"))
    )
    late = F.col("_paid").isNull() | (F.col("_paid") > F.date_add("dueDate", GRACE_DAYS))
    per_loan = (
        inst.join(first_paid, "installmentId", "left")
        .groupBy("vintage_month", "originationId")
        .agg(F.count(F.lit(1)).alias("_due"), F.count(F.when(late, 1)).alias("_late"))
    )
    return (
        per_loan.groupBy("vintage_month")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.sum("_due").alias("installments_due"),
            F.sum("_late").alias("late_installments"),
        )
        .withColumn("late_rate", F.col("late_installments") / F.col("installments_due"))
    )


def delinquency_roll_rates(
    current_loans: DataFrame, payments_latest: DataFrame, first: DateLike, last: DateLike
) -> DataFrame:
    """Per month end from ``first`` to ``last``: loans by past-due bucket a month earlier and now.

    ``rate`` is the share of the loans of the earlier bucket. Loans count from their first month
    end on. All month ends come from one pass over installments and payments: an installment
    carries what had been paid by each of them, and a loan its earliest unpaid due date at each.
    """
    s, e = as_date(first), as_date(last)
    # The day before each first of a month, from the month end before ``first``.
    months = range(s.year * 12 + s.month - 1, e.year * 12 + e.month + 1)
    dates = [dt.date(m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for m in months]
    amount = parse_amount("paymentValue")
    paid = payments_latest.select("installmentId", "paymentDate", amount.alias("_paid")).groupBy("installmentId").agg(
        *[F.sum(F.when(F.col("paymentDate") <= F.lit(d), F.col("_paid"))).alias(f"_paid{i}") for i, d in enumerate(dates)]
    )
    registered = current_loans.where("registerDate is not null").select("originationId", "registerDate")

    def past_due(i: int, d: dt.date) -> F.Column:
        return (F.col("dueDate") <= F.lit(d)) & (F.coalesce(f"_paid{i}", zero()) < F.col("amountDue"))

    oldest = installments_due(current_loans).join(paid, "installmentId", "left").groupBy("originationId").agg(
        *[F.min(F.when(past_due(i, d), F.col("dueDate"))).alias(f"_oldest{i}") for i, d in enumerate(dates)]
    )
    moves = [
        F.struct(
            F.lit(d).alias("month_end"), F.lit(dates[i]).alias("_before"),
            past_due_bucket(dates[i], F.col(f"_oldest{i}")).alias("from_bucket"), past_due_bucket(d, F.col(f"_oldest{i + 1}")).alias("to_bucket"),
        )
        for i, d in enumerate(dates[1:])
    ]
    rows = oldest.join(registered, "originationId").select("registerDate", F.inline(F.array(*moves))).where("registerDate <= _before")
    counts = rows.groupBy("month_end", "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("loans"))
    total = F.sum("loans").over(Window.partitionBy("month_end", "from_bucket"))
    return counts.withColumn("rate", F.col("loans") / total)
