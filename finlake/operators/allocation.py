"""What each installment receives from its loan's payments, and how that came about.

Payments come from several desks' tables. ``all_payments`` puts them in one, with ``tableName``;
a payment is known by that and its paymentId.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finlake.functions.amounts import MONEY_TYPE, parse_amount
from finlake.operators.running import running_totals
from finlake.operators.servicing import installments_due, zero

PAYMENT = ["tableName", "paymentId"]


def all_payments(**tables: DataFrame) -> DataFrame:
    """Valid records of all payment tables, amounts parsed, with the name of their table."""
    whole = None
    for name, rows in tables.items():
        valid = rows.where(F.col("corruptRecord").isNull() & F.col("paymentId").isNotNull()).select(
            F.lit(name).alias("tableName"), "paymentId", "installmentId", "paymentDate", "arrivalTs", parse_amount("paymentValue").alias("amount")
        )
        whole = valid if whole is None else whole.unionByName(valid)
    return whole


def payment_history(payments: DataFrame) -> DataFrame:
    """Payment events per installment in order of arrival, with what it had received by then.

    A payment that arrives again replaces its earlier version: a new amount counts instead of the
    old one, and one sent for another installment takes its amount away from the first.
    Verbatim repeats are one event.

    Each event becomes the change that it makes, and one that moves a payment also a change of the
    installment it leaves. What an installment had received is the running total of its changes,
    which is taken month by month, so one with very many events is spread over tasks.
    """
    events = payments.where("installmentId is not null").dropDuplicates([*PAYMENT, "arrivalTs"])
    before = Window.partitionBy(*PAYMENT).orderBy("arrivalTs")
    amount = F.coalesce("amount", zero()).cast("decimal(37,8)")
    events = events.withColumns({"_from": F.lag("installmentId").over(before), "_old": F.lag(amount).over(before)})
    stays = F.col("_from") == F.col("installmentId")
    arriving = F.struct(
        F.col("installmentId").alias("_at"), F.lit(1).alias("_event"), F.when(stays, amount - F.col("_old")).otherwise(amount).cast(MONEY_TYPE).alias("_change")
    )
    leaving = F.struct(F.col("_from").alias("_at"), F.lit(0).alias("_event"), (-F.col("_old")).cast(MONEY_TYPE).alias("_change"))
    changes = events.select(
        *PAYMENT, "arrivalTs", "paymentDate", "amount", F.inline(F.when(~stays, F.array(arriving, leaving)).otherwise(F.array(arriving)))
    )
    totals = running_totals(
        changes, ["_at"], F.trunc(F.to_date("arrivalTs"), "month"), [F.asc(c) for c in ("arrivalTs", *PAYMENT)], F.sum,
        {"eventNumber": F.col("_event"), "runningPaid": F.col("_change")},
    )
    return totals.where("_event = 1").select(
        F.col("_at").alias("installmentId"), "eventNumber", *PAYMENT, "arrivalTs", "paymentDate",
        F.col("amount").alias("paymentValue"), F.col("runningPaid").cast(MONEY_TYPE).alias("runningPaid"),
    )


class OpenLoan:
    """The installments of one loan in due order, and what each can still take."""

    def __init__(self) -> None:
        self.installments: list[dict] = []
        self.place: dict[str, int] = {}
        self.first_open = 0

    def add(self, row: dict) -> None:
        self.place[row["installmentId"]] = len(self.installments)
        self.installments.append(row | {"room": max(row["amountDue"] or 0, 0), "value": Decimal(0)})

    def fill(self, number: int, amount: Decimal) -> Decimal:
        """Give an installment what it can take of ``amount``; returns the rest."""
        row = self.installments[number]
        taken = min(amount, row["room"])
        row["room"] -= taken
        row["value"] += taken
        return amount - taken

    def pay(self, installment_id: str, amount: Decimal) -> Decimal:
        """Fill the named installment, then the others in due order; returns what is left over."""
        amount = self.fill(self.place[installment_id], amount)
        while amount and self.first_open < len(self.installments):
            amount = self.fill(self.first_open, amount)
            if not self.installments[self.first_open]["room"]:
                self.first_open += 1
        return amount


ALLOCATED = f"""originationId string, installmentId string, dueDate date, amountDue {MONEY_TYPE},
    tableName string, paymentId string, value {MONEY_TYPE}"""


def work_through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Allocate loan after loan: first come its installments in due order, then its payments.

    Gives a row for each installment with what it received, and one for each payment's rest.
    Memory holds the installments of one loan, however many payments it has.
    """
    loan_id, loan = None, OpenLoan()
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["originationId"] != loan_id:
                out += loan.installments
                loan_id, loan = row["originationId"], OpenLoan()
            if row["tableName"] is None:
                loan.add(row)
            elif rest := loan.pay(row["installmentId"], row["value"]):
                out.append(row | {"value": rest})
        yield pa.RecordBatch.from_pylist(out, schema=batch.schema)
    if loan.installments:
        yield pa.RecordBatch.from_pylist(loan.installments, schema=batch.schema)


def allocate_payments(current_loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Spread each payment over its loan's installments.

    A payment first fills the installment that it names, then the others in order of due date
    and id (null dates last), each up to its amount due. Payments are taken by date (null last),
    then paymentId, then table (loan_payments before collection_payments). Only the latest version
    of each counts, if its amount is positive and a loan has its installment; if several loans do,
    it belongs to that with the smallest id. Installments without a positive amount take nothing.

    Returns one row per installment with ``value``, the amount allocated (0 if none), and one row
    per payment that isn't used up, with its tableName, paymentId and the rest as ``value``.
    """
    installments = installments_due(current_loans).drop("clientId")
    latest = payments.groupBy(*PAYMENT).agg(F.max_by(F.struct("installmentId", "paymentDate", "amount"), "arrivalTs").alias("p"))
    latest = latest.select(*PAYMENT, "p.*").where("amount > 0")
    owners = installments.groupBy("installmentId").agg(F.min("originationId").alias("originationId"))
    paying = latest.join(owners, "installmentId").withColumnRenamed("amount", "value")
    rows = installments.unionByName(paying, allowMissingColumns=True)
    due_order = F.coalesce("dueDate", "paymentDate").asc_nulls_last()
    ordered = rows.repartition("originationId").sortWithinPartitions(
        "originationId", F.col("tableName").isNotNull(), due_order, "paymentId", F.desc("tableName"), "installmentId"
    )
    columns = ["originationId", "installmentId", "dueDate", "amountDue", *PAYMENT, "value"]
    return ordered.select(*columns).mapInArrow(work_through, ALLOCATED)
