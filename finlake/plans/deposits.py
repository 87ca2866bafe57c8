"""Deposit reports over player transactions stored under a root folder.

Every report starts from current transactions: one row per transaction id, the latest load
winning, so repeated and corrected loads count once. Reports need only deposit rows, which
``deposits.current_deposits`` derives with a hash aggregation over fixed-width columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from finlake.functions.dates import DateLike
from finlake.operators import deposits, upserts
from finlake.sources.tables import read_table

APRIL_START, APRIL_END = dt.date(2024, 4, 1), dt.date(2024, 4, 30)
YEAR_START, YEAR_END = dt.date(2024, 1, 1), dt.date(2024, 12, 31)


def transactions(spark: SparkSession, root: str) -> DataFrame:
    """The landed player transactions under ``root``."""
    return read_table(spark, root, "player_transactions")


def transactions_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current transactions with the number of versions received per id."""
    return upserts.current_transactions(transactions(spark, root))


def transactions_in_range(
    spark: SparkSession, root: str, start: DateLike = APRIL_START, end: DateLike = APRIL_END
) -> DataFrame:
    """Raw transactions whose calendar day is within ``[start, end]``."""
    return deposits.in_day_range(transactions(spark, root), "transaction_date", start, end)


def current_deposits(spark: SparkSession, root: str) -> DataFrame:
    """Deposit rows of the current version of every transaction."""
    return deposits.current_deposits(transactions(spark, root))


def daily_deposits(
    spark: SparkSession, root: str, start: DateLike = APRIL_START, end: DateLike = APRIL_END
) -> DataFrame:
    """Per day of ``[start, end]`` with a deposit: total, deposits, distinct depositors, mean amount."""
    return deposits.daily_deposits(current_deposits(spark, root), start, end)


def rolling_deposits(
    spark: SparkSession, root: str, start: DateLike = APRIL_START, end: DateLike = APRIL_END
) -> DataFrame:
    """Per active day of ``[start, end]``: deposits and distinct depositors accumulated since ``start``."""
    return deposits.rolling_deposits(current_deposits(spark, root), start, end)


def month_to_date_deposits(
    spark: SparkSession, root: str, start: DateLike = APRIL_START, end: DateLike = APRIL_END
) -> DataFrame:
    """Per day of ``[start, end]``: deposits and distinct depositors since the first of its month."""
    return deposits.month_to_date(current_deposits(spark, root), start, end)


def daily_deposits_filled(
    spark: SparkSession, root: str, start: DateLike = YEAR_START, end: DateLike = YEAR_END
) -> DataFrame:
    """Daily deposit figures for every day of ``[start, end]``, zero on quiet days."""
    return deposits.daily_deposits_filled(current_deposits(spark, root), start, end)


def new_depositors_daily(spark: SparkSession, root: str) -> DataFrame:
    """Players making their first deposit on each day, and the running count of depositors."""
    return deposits.new_depositors_daily(current_deposits(spark, root))


def net_cash_flow_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day: deposits, withdrawals and the net inflow."""
    flows = deposits.current_of_types(transactions(spark, root), "deposit", "withdrawal")
    return deposits.net_cash_flow_daily(flows)


def top_depositors_monthly(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each month's ``k`` players with the largest deposit totals."""
    return deposits.top_depositors_monthly(current_deposits(spark, root), k)


def deposit_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Depositor cohorts by first deposit month and their activity in later months."""
    return deposits.retention_cohorts(current_deposits(spark, root))


def approx_daily_depositors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct depositors per day (HyperLogLog++, about 1% relative error)."""
    return deposits.approx_daily_depositors(current_deposits(spark, root))


def deposit_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of deposit amounts per month."""
    return deposits.deposit_amount_quantiles(current_deposits(spark, root))


def deposit_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Deposits far above their player's usual amount (mean plus three deviations)."""
    return deposits.deposit_anomalies(current_deposits(spark, root))


def masked_depositor_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly deposits per pseudonymised player with the player's current country."""
    players = upserts.current_players(read_table(spark, root, "players"))
    return deposits.masked_depositor_report(current_deposits(spark, root), players)


def player_money_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-player totals by movement type and net position over current transactions."""
    return deposits.player_money_summary(transactions(spark, root))


def player_balance_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per player and active day: movements, net movement and running balance."""
    return deposits.player_balance_daily(transactions(spark, root))


def deposit_limit_breaches(spark: SparkSession, root: str, limit: str = "300.00") -> DataFrame:
    """Deposits that bring their player's total over the preceding 24 hours above ``limit``."""
    return deposits.limit_breaches(current_deposits(spark, root), limit)


def daily_deposit_restatements(spark: SparkSession, root: str, close_days: int = 1) -> DataFrame:
    """Each day's deposits as first reported against today's, split into late loads and corrections."""
    return deposits.deposit_restatements(transactions(spark, root), close_days)
