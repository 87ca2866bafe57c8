"""The deposit reports on a small worked example with hand-computed answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from finlake.operators import deposits
from finlake.schemas import PLAYER_TRANSACTIONS

# Made-up player transactions: one per id, loaded once, around the April month ends.
ROWS = [
    ("2024-03-31 23:59:59", 1, "deposit", "999"),
    ("2024-04-02 00:00:00", 1, "deposit", "10"),
    ("2024-04-02 15:00:00", 1, "deposit", "20"),
    ("2024-04-02 16:00:00", 2, "withdrawal", "500"),
    ("2024-04-04 09:00:00", 2, "deposit", "30"),
    ("2024-04-04 10:00:00", None, "deposit", "6"),
    ("2024-04-04 11:00:00", 1, "deposit", None),
    ("2024-04-30 23:59:59", 3, "deposit", "4"),
    ("2024-05-01 00:00:00", 1, "deposit", "7"),
]


def deps(spark):
    loaded = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    rows = [
        (i, p, dt.datetime.fromisoformat(t), kind, None if a is None else Decimal(a), loaded)
        for i, (t, p, kind, a) in enumerate(ROWS)
    ]
    return deposits.current_deposits(spark.createDataFrame(rows, PLAYER_TRANSACTIONS))


def table(df):
    return [tuple(None if v is None else str(v) for v in r) for r in df.orderBy("transaction_date").collect()]


def test_daily(spark):
    got = table(deposits.daily_deposits(deps(spark), "2024-04-01", "2024-04-30"))
    assert got == [
        ("2024-04-02", "30.00", "2", "1", "15.000000"),
        ("2024-04-04", "36.00", "3", "2", "18.000000"),
        ("2024-04-30", "4.00", "1", "1", "4.000000"),
    ]


def test_running_totals(spark):
    got = table(deposits.rolling_deposits(deps(spark), "2024-04-01", "2024-05-01"))
    assert got == [("2024-04-02", "30.00", "1"), ("2024-04-04", "66.00", "2"),
                   ("2024-04-30", "70.00", "3"), ("2024-05-01", "77.00", "3")]
    got = table(deposits.rolling_deposits(deps(spark), "2024-04-04", "2024-04-30"))
    assert got == [("2024-04-04", "36.00", "2"), ("2024-04-30", "40.00", "3")]


def test_month_to_date(spark):
    got = table(deposits.month_to_date(deps(spark), "2024-04-01", "2024-05-01"))
    assert len(got) == 30 and got[0][0] == "2024-04-02"
    assert got[:2] == [("2024-04-02", "30.00", "1"), ("2024-04-03", "30.00", "1")]
    assert all(r[1:] == ("66.00", "2") for r in got if "2024-04-04" <= r[0] <= "2024-04-29")
    assert got[-2:] == [("2024-04-30", "70.00", "3"), ("2024-05-01", "7.00", "1")]
    later = table(deposits.month_to_date(deps(spark), "2024-04-04", "2024-04-30"))
    assert len(later) == 27 and later[0] == ("2024-04-04", "66.00", "2")
