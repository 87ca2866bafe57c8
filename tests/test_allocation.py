"""Payments spread over installments, and their history, against plain versions in memory."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from finlake.operators import allocation, servicing, upserts
from finlake.operators.running import running_totals
from finlake.plans.loans import loan_payments, originations
from finlake.plans.servicing import payment_allocation
from finlake.schemas import PAYMENTS_LANDED
from finlake.sources.tables import read_table
from pyspark.sql import functions as F
from tests.inputs import ts

FAR = dt.date(9999, 1, 1)


def allocate_in_memory(installments, payments):
    """``installments``: (loan, id, due, amount). ``payments``: latest (table, id, installment, date, amount)."""
    got = {(loan, i): Decimal(0) for loan, i, _, _ in installments}
    rest = {}
    for table, pid, named, day, amount in sorted(payments, key=lambda p: (p[3] or FAR, p[1], p[0] == "collection_payments")):
        loans = [loan for loan, i, _, _ in installments if i == named]
        if not loans or not amount or amount <= 0:
            continue
        own = [r for r in installments if r[0] == min(loans)]
        for loan, i, _, due in sorted(own, key=lambda r: (r[1] != named, r[2] or FAR, r[1])):
            taken = min(amount, max(due or Decimal(0), Decimal(0)) - got[loan, i]) if due and due > 0 else Decimal(0)
            got[loan, i] += taken
            amount -= taken
        if amount:
            rest[table, pid] = amount
    return got, rest


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_allocation_equals_plain_version(spark, data_dir, tables, tmp_path):
    root = f"{data_dir}/{tables}"
    loans = upserts.current_originations(originations(spark, root))
    installments = [tuple(r) for r in servicing.installments_due(loans).select("originationId", "installmentId", "dueDate", "amountDue").collect()]
    payments = allocation.all_payments(loan_payments=loan_payments(spark, root), collection_payments=read_table(spark, root, "collection_payments"))
    latest = {}
    for r in payments.collect():
        if (r.tableName, r.paymentId) not in latest or latest[r.tableName, r.paymentId].arrivalTs < r.arrivalTs:
            latest[r.tableName, r.paymentId] = r
    by_loan = {}
    for row in installments:
        by_loan.setdefault(row[0], []).append(row)
    owner = {}
    for loan, i, _, _ in installments:
        owner[i] = min(owner.get(i, loan), loan)
    paying = {}
    for r in latest.values():
        if r.installmentId in owner:
            paying.setdefault(owner[r.installmentId], []).append((r.tableName, r.paymentId, r.installmentId, r.paymentDate, r.amount))
    want, want_rest = {}, {}
    for loan, rows in by_loan.items():
        got, rest = allocate_in_memory(rows, paying.get(loan, []))
        want |= got
        want_rest |= rest
    rest_path = f"file://{tmp_path}/rest"
    found = payment_allocation(spark, root, rest_path).collect()
    assert {(r.originationId, r.installmentId): r.allocated for r in found} == want and len(found) == len(want)
    rest = {(r.tableName, r.paymentId): r.unallocated for r in spark.read.parquet(rest_path).collect()}
    assert rest == want_rest and len(rest) > 10


def test_moved_payments_leave_their_first_installment(spark):
    day, at = dt.date(2024, 1, 5), [ts(f"2024-0{m}-05 00:00:00") for m in (1, 2, 3, 4)]
    rows = [
        ("p1", "a", day, "10", at[0], None), ("p1", "a", day, "10", at[0], None), ("p2", "a", day, "5", at[1], None),
        ("p1", "b", day, "10", at[2], None), ("p2", "a", day, "7", at[3], None), ("p3", "a", day, None, at[3], None),
    ]
    payments = allocation.all_payments(loan_payments=spark.createDataFrame(rows, PAYMENTS_LANDED))
    got = {(r.installmentId, r.eventNumber): (r.paymentId, r.runningPaid) for r in allocation.payment_history(payments).collect()}
    assert got == {("a", 1): ("p1", 10), ("a", 2): ("p2", 15), ("a", 3): ("p2", 7), ("a", 4): ("p3", 7), ("b", 1): ("p1", 10)}


def test_running_totals_over_chunks(spark):
    rng = random.Random(2)
    rows = [(rng.choice("xxy"), n, rng.choice([None, n % 7])) for n in range(200)]
    table = spark.createDataFrame(rows, "k string, n int, v int")
    got = running_totals(table, ["k"], F.floor(F.col("n") / 13), [F.asc("n")], F.sum, {"total": F.col("v")}).collect()
    assert {r.n: r.total for r in got} == {n: sum(v or 0 for k2, m, v in rows if k2 == k and m <= n) for k, n, _ in rows}
