"""Deposit reports on small built transactions, with expected figures worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from finlake.operators import deposits, upserts
from finlake.plans import deposits as plans
from tests.inputs import transactions


def current(spark):
    return deposits.current_deposits(transactions(spark))


def rows(df, *cols):
    return sorted(tuple(str(r[c]) for c in cols) for r in df.collect())


def test_upsert_counts_versions_and_applies_corrections(spark):
    cur = {r.transaction_id: (r.transaction_amount_EUR, r.versions)
           for r in upserts.current_transactions(transactions(spark)).collect()}
    assert cur[2] == (Decimal("12.00"), 2)
    assert cur[5] == (Decimal("30.00"), 2)
    assert len(cur) == 9


def test_both_ways_to_deposit_rows_agree(spark):
    tx = transactions(spark)
    via_table = deposits.deposits(upserts.current_transactions(tx))
    assert sorted(map(repr, via_table.collect())) == sorted(map(repr, deposits.current_deposits(tx).collect()))


def test_day_range_includes_the_last_microsecond(spark):
    got = deposits.in_day_range(transactions(spark), "transaction_date", "2024-04-30", "2024-04-30")
    assert [r.transaction_id for r in got.collect()] == [8]


def test_daily_deposits(spark):
    got = rows(deposits.daily_deposits(current(spark), "2024-04-01", "2024-04-30"),
               "transaction_date", "total_deposit_amount", "number_of_deposits", "unique_depositors",
               "average_deposit_amount")
    assert got == [
        ("2024-04-02", "32.00", "2", "1", "16.000000"),
        ("2024-04-04", "36.00", "3", "2", "18.000000"),
        ("2024-04-30", "4.00", "1", "1", "4.000000"),
    ]


def test_cumulative_reports_come_in_day_order(spark):
    for report in (deposits.rolling_deposits, deposits.month_to_date):
        days = [r.transaction_date for r in report(current(spark), "2024-03-01", "2024-05-01").collect()]
        assert days == sorted(days)


def test_rolling_deposits_do_not_reset(spark):
    got = rows(deposits.rolling_deposits(current(spark), "2024-04-01", "2024-05-01"),
               "transaction_date", "rolling_total_deposits", "rolling_unique_depositors")
    assert got == [("2024-04-02", "32.00", "1"), ("2024-04-04", "68.00", "2"),
                   ("2024-04-30", "72.00", "3"), ("2024-05-01", "79.00", "3")]


def test_month_to_date_carries_forward_and_resets(spark):
    got = rows(deposits.month_to_date(current(spark), "2024-04-01", "2024-05-01"),
               "transaction_date", "total_deposit_amount", "unique_customers")
    assert len(got) == 30  # no row for 04-01: April has no deposit on or before it
    assert got[0] == ("2024-04-02", "32.00", "1") and got[1] == ("2024-04-03", "32.00", "1")
    assert ("2024-04-29", "68.00", "2") in got and ("2024-04-30", "72.00", "3") in got
    assert got[-1] == ("2024-05-01", "7.00", "1")
    later = rows(deposits.month_to_date(current(spark), "2024-04-04", "2024-04-30"),
                 "transaction_date", "total_deposit_amount", "unique_customers")
    assert len(later) == 27 and later[0] == ("2024-04-04", "68.00", "2")


def test_filled_days_are_zero(spark):
    got = rows(deposits.daily_deposits_filled(current(spark), "2024-04-01", "2024-04-03"),
               "transaction_date", "total_deposit_amount", "number_of_deposits", "unique_depositors")
    assert got == [("2024-04-01", "0.00", "0", "0"), ("2024-04-02", "32.00", "2", "1"),
                   ("2024-04-03", "0.00", "0", "0")]


def test_new_depositors_and_net_flow(spark):
    got = rows(deposits.new_depositors_daily(current(spark)), "transaction_date", "new_depositors", "cumulative_depositors")
    assert got == [("2024-03-31", "1", "1"), ("2024-04-04", "1", "2"), ("2024-04-30", "1", "3")]
    flows = deposits.current_of_types(transactions(spark), "deposit", "withdrawal")
    flow = {r.transaction_date.isoformat(): (str(r.deposits), str(r.withdrawals), str(r.net))
            for r in deposits.net_cash_flow_daily(flows).collect()}
    assert flow["2024-04-02"] == ("32.00", "500.00", "-468.00")


def test_top_depositors_rank_nulls_last(spark):
    got = rows(deposits.top_depositors_monthly(current(spark), 2), "month", "rank", "player_id", "total")
    assert got == [("2024-03-01", "1", "1", "999.00"), ("2024-04-01", "1", "1", "32.00"),
                   ("2024-04-01", "2", "2", "30.00"), ("2024-05-01", "1", "1", "7.00")]


def test_retention_cohorts_are_zero_filled(spark):
    got = rows(deposits.retention_cohorts(current(spark)), "cohort_month", "activity_month", "months_since",
               "cohort_size", "active_players")
    assert ("2024-03-01", "2024-03-01", "0", "1", "1") in got
    assert ("2024-04-01", "2024-05-01", "1", "2", "0") in got
    assert len(got) == 3 + 2


def test_anomalies_use_population_deviation(spark):
    from decimal import Decimal as Dd
    import datetime as dt
    from finlake.schemas import PLAYER_TRANSACTIONS
    loaded = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    # One outlier among n equal amounts lies sqrt(n - 1) deviations above the mean: 12 gives 3.3.
    amounts = [10] * 11 + [1000]
    df = spark.createDataFrame(
        [(i, 7, dt.datetime(2024, 1, 1, 12), "deposit", Dd(a), loaded) for i, a in enumerate(amounts)],
        PLAYER_TRANSACTIONS,
    )
    got = deposits.deposit_anomalies(deposits.current_deposits(df)).collect()
    import statistics
    assert [r.transaction_id for r in got] == [11]
    assert abs(got[0].player_std - statistics.pstdev(amounts)) < 1e-9


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approximate_counts_are_close(spark, data_dir, tables):
    from finlake.plans import deposits as plans
    root = f"{data_dir}/{tables}"
    approx = {r.transaction_date: r.approx_depositors for r in plans.approx_daily_depositors(spark, root).collect()}
    exact = {r.transaction_date: r.unique_depositors
             for r in plans.daily_deposits(spark, root, "2024-01-01", "2024-12-31").collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= max(0.05 * n, 0) and (n == 0 or approx[day] >= 1)


def test_quantiles_are_within_rank_tolerance(spark, data_dir):
    import math
    from pyspark.sql import functions as F
    from finlake.plans import deposits as plans
    root = f"{data_dir}/sf0.01"
    q = plans.deposit_amount_quantiles(spark, root).collect()
    deps = plans.current_deposits(spark, root).where(F.col("transaction_amount_EUR").isNotNull())
    by_month = {}
    for r in deps.select(F.trunc("day", "month").alias("m"), "transaction_amount_EUR").collect():
        by_month.setdefault(r.m, []).append(r.transaction_amount_EUR)
    for r in q:
        values = sorted(by_month[r.month])
        n = len(values)
        assert r.n == n
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = math.ceil(p * n)
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            assert lo - 0.01 * n <= rank + 0 and hi + 0.01 * n >= rank, (r.month, p)


def test_running_reports_read_transactions_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for report in (plans.rolling_deposits, plans.month_to_date_deposits):
        plan = report(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan parquet") == 1
