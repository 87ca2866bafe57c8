"""Text helpers used by several operators: label normalisation and digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by ``strip``: space, tab, line feed, carriage return, vertical tab, form feed.
WHITESPACE = " \t\n\r\x0b\x0c"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove outer white space."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def normalized_label(c: Column | str) -> Column:
    """Outer white space removed and lower-cased, so ' Deposit' and 'DEPOSIT' compare equal."""
    return F.lower(strip(c))


def sha256_hex(c: Column | str) -> Column:
    """Lowercase hexadecimal SHA-256 of the UTF-8 text of a value; NULL stays NULL.

    Non-string values are hashed as their canonical Spark text (a BIGINT as its decimal digits).
    """
    return F.sha2(_col(c).cast("string"), 256)
