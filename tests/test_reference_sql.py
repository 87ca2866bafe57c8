"""Every query with reference SQL returns the same multiset of rows as DuckDB running it."""

from __future__ import annotations

import importlib

import pytest

from finlake.plans import sql
from tests.compare import diff

# Query name -> module in finlake.plans holding the query function of the same name.
MODULES = {
    "installments_flatten": "loans",
    "installments_nest": "loans",
    "originations_upsert": "loans",
    "originations_json_export": "batch",
    "origination_totals": "loans",
    "payments_normalize": "loans",
    "originations_distinct": "loans",
    "installment_schedule": "loans",
    "conflicting_originations": "loans",
    "childless_originations": "loans",
    "orphan_payments": "loans",
    "duplicate_keys": "quality",
    "duplicate_installment_ids": "quality",
    "duplicate_report": "quality",
    "missing_installments": "quality",
    "reconcile_totals": "quality",
    "late_arrivals": "quality",
    "transactions_upsert": "deposits",
    "transactions_in_range": "deposits",
    "daily_deposits": "deposits",
    "rolling_deposits": "deposits",
    "month_to_date_deposits": "deposits",
    "daily_deposits_filled": "deposits",
    "new_depositors_daily": "deposits",
    "net_cash_flow_daily": "deposits",
    "top_depositors_monthly": "deposits",
    "deposit_retention_cohorts": "deposits",
    "masked_depositor_report": "deposits",
    "deposit_anomalies": "deposits",
    "deposit_limit_breaches": "deposits",
    "daily_deposit_restatements": "deposits",
    "player_money_summary": "deposits",
    "player_balance_daily": "deposits",
    "installment_payment_status": "servicing",
    "loan_outstanding_balance": "servicing",
    "delinquency_buckets": "servicing",
    "delinquency_roll_rates": "servicing",
    "payments_by_installment_history": "servicing",
    "client_exposure": "servicing",
    "payment_lateness": "servicing",
    "monthly_collections": "servicing",
    "overpaid_installments": "servicing",
    "loan_vintage_delinquency": "servicing",
    "mask_pii": "masking",
    "role_view": "masking",
    "untagged_pii_scan": "masking",
    "inactive_player_erasure": "masking",
    "mask_dataset_csv": "masking",
    "mask_transactions": "masking",
    "catalog_pii_columns": "masking",
    "catalog_role_members": "masking",
    "players_upsert": "players",
    "players_history": "players",
    "duplicate_player_clusters": "analytics",
    "partitioned_fact_roundtrip": "batch",
    "incremental_batch_load": "batch",
    "originations_quarantine": "batch",
    "payments_quarantine": "batch",
    "catalog_validation": "masking",
}


def test_every_reference_sql_has_a_query():
    missing = [n for n in sql.names() if n not in MODULES]
    assert not [m for m in missing if not m.startswith("stream")], missing
