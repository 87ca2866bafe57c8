"""Physical plans stay on the JVM and avoid nested-loop joins; properties that tie reports together."""

from __future__ import annotations

import contextlib
import datetime as dt
import importlib
import io

import pytest
from pyspark.sql import functions as F

from finlake.operators import deposits, loans, quality
from finlake.plans import deposits as deposit_plans
from finlake.sources.tables import read_table

QUERIES = [
    ("loans", "installments_flatten"), ("loans", "origination_totals"), ("loans", "installments_nest"),
    ("loans", "conflicting_originations"), ("loans", "orphan_payments"), ("quality", "duplicate_report"),
    ("quality", "missing_installments"), ("quality", "reconcile_totals"), ("quality", "late_arrivals"),
    ("deposits", "daily_deposits"), ("deposits", "rolling_deposits"), ("deposits", "month_to_date_deposits"),
    ("deposits", "daily_deposits_filled"), ("deposits", "top_depositors_monthly"),
    ("deposits", "deposit_retention_cohorts"), ("deposits", "deposit_anomalies"),
    ("deposits", "masked_depositor_report"), ("deposits", "player_money_summary"),
    ("deposits", "player_balance_daily"),
    ("servicing", "installment_payment_status"), ("servicing", "delinquency_buckets"),
    ("servicing", "client_exposure"), ("servicing", "monthly_collections"),
    ("servicing", "loan_vintage_delinquency"), ("masking", "mask_pii"), ("masking", "catalog_role_members"),
    ("players", "players_history"), ("analytics", "deposit_forecast"),
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("module,name", QUERIES)
def test_plan_has_no_python_and_no_nested_loop(spark, data_dir, module, name):
    query = getattr(importlib.import_module(f"finlake.plans.{module}"), name)
    text = plan_text(query(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, node


def test_date_filter_reaches_the_scan(spark, data_dir):
    text = plan_text(deposit_plans.transactions_in_range(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(transaction_date), GreaterThanOrEqual(transaction_date" in text


def test_top_k_is_limited_before_the_shuffle(spark, data_dir):
    text = plan_text(deposit_plans.top_depositors_monthly(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_reconciliation_is_empty_when_loan_ids_are_unique(spark, data_dir):
    recs = read_table(spark, f"{data_dir}/odd", "originations")
    once = recs.join(recs.groupBy("originationId").count().where("count = 1"), "originationId", "left_semi")
    flat = loans.flatten_installments(once)
    assert quality.reconcile_totals(loans.origination_totals(flat), flat).count() == 0


def test_month_to_date_on_the_last_day_equals_the_monthly_aggregate(spark, data_dir):
    deps = deposit_plans.current_deposits(spark, f"{data_dir}/odd")
    mtd = {r.transaction_date.month: (r.total_deposit_amount, r.unique_customers)
           for r in deposits.month_to_date(deps, "2024-01-01", "2024-12-31").collect()
           if (r.transaction_date + dt.timedelta(days=1)).day == 1}
    monthly = {
        r.m: (r.total, r.players)
        for r in deps.groupBy(F.month("day").alias("m"))
        .agg(F.sum("transaction_amount_EUR").cast("decimal(38,2)").alias("total"),
             F.countDistinct("player_id").alias("players"))
        .collect()
    }
    assert mtd == monthly


def test_deposit_reports_use_hash_aggregation_with_map_side_combine(spark, data_dir):
    text = plan_text(deposit_plans.daily_deposits(spark, f"{data_dir}/sf0.001"))
    assert "SortAggregate" not in text
    assert "partial_max_by" in text
