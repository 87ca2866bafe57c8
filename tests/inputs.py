"""Small inputs built by the tests. Every id, name and address here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from finlake.schemas import ORIGINATIONS_LANDED, PAYMENTS_LANDED, PLAYER_TRANSACTIONS

D = dt.date.fromisoformat
UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def inst(i, due, value):
    return (i, D(due) if due else None, value)


def originations(spark):
    """Loan records covering repeats, empty and NULL lists, junk amounts and a corrupt record."""
    at = ts("2024-03-01 00:00:00")
    rows = [
        ("o1", "c1", D("2024-01-31"), [inst("i1", "2024-01-31", "100"), inst("i2", "2024-02-29", "0.123456785")], at, None),
        ("o2", "c1", D("2024-02-01"), [], at, None),
        ("o3", "c2", D("2024-02-01"), None, at, None),
        ("o4", "c2", D("2024-02-02"), [inst("i3", "2024-03-02", "abc")], at, None),
        ("o5", "c3", D("2024-02-03"), [inst("i4", "2024-03-03", "50")], at, None),
        ("o5", "c3", D("2024-02-03"), [inst("i4", "2024-03-03", "50")], ts("2024-03-05 00:00:00"), None),
        ("o6", "c4", D("2024-02-04"), [inst("i5", "2024-03-04", "10")], at, None),
        ("o6", "c5", D("2024-02-04"), [inst("i6", "2024-03-04", "20")], ts("2024-03-06 00:00:00"), None),
        ("o7", "c6", D("2024-02-05"), [None, inst("i7", None, " 1e2 ")], at, None),
        # A deliberately broken record, made up for the test.
        (None, None, None, None, at, "{broken"),
    ]
    return spark.createDataFrame(rows, ORIGINATIONS_LANDED)


def payments(spark):
    """Payment records with junk amounts, repeats and NULL ids."""
    at = ts("2024-03-10 00:00:00")
    rows = [
        ("p1", "i1", D("2024-01-31"), "100", at, None),
        ("p2", "i4", D("2024-03-03"), " 1.5 ", at, None),
        ("p2", "i4", D("2024-03-03"), "1e2", ts("2024-03-11 00:00:00"), None),
        ("p3", "i5", None, "1,000", at, None),
        (None, "i6", D("2024-03-04"), "5", at, None),
        (None, "i6", D("2024-03-04"), "5", at, None),
        ("p4", "I1", D("2024-02-01"), "+100", at, None),
        ("p5", "nope", D("2024-02-01"), "１００", at, None),
    ]
    return spark.createDataFrame(rows, PAYMENTS_LANDED)


def transactions(spark):
    """Player transactions around month ends, with repeats, a correction and odd labels."""
    n = dt.datetime.fromisoformat
    rows = [
        (1, 1, n("2024-03-31 23:59:59"), "deposit", 999, ts("2024-04-01 00:00:00")),
        (2, 1, n("2024-04-02 00:00:00"), "deposit", 10, ts("2024-04-02 01:00:00")),
        (3, 1, n("2024-04-02 15:00:00"), " Deposit", 20, ts("2024-04-02 16:00:00")),
        (4, 2, n("2024-04-02 16:00:00"), "withdrawal", 500, ts("2024-04-02 17:00:00")),
        (5, 2, n("2024-04-04 09:00:00"), "DEPOSIT ", 30, ts("2024-04-04 10:00:00")),
        (6, None, n("2024-04-04 10:00:00"), "deposit", 6, ts("2024-04-04 11:00:00")),
        (7, 1, n("2024-04-04 11:00:00"), "deposit", None, ts("2024-04-04 12:00:00")),
        (8, 3, n("2024-04-30 23:59:59.999999"), "deposit", 4, ts("2024-05-01 00:00:00")),
        (9, 1, n("2024-05-01 00:00:00"), "deposit", 7, ts("2024-05-01 01:00:00")),
        # Transaction 5 again verbatim, and transaction 2 corrected by a later load.
        (5, 2, n("2024-04-04 09:00:00"), "DEPOSIT ", 30, ts("2024-04-04 10:00:00")),
        (2, 1, n("2024-04-02 00:00:00"), "deposit", 12, ts("2024-04-03 00:00:00")),
    ]
    from decimal import Decimal

    rows = [r[:4] + (None if r[4] is None else Decimal(r[4]),) + r[5:] for r in rows]
    return spark.createDataFrame(rows, PLAYER_TRANSACTIONS)
