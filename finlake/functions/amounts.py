"""Money parsing: turn amount text, as it lands in loan and payment records, into decimals.

Accepted text is outer white space, an optional sign, decimal digits (any Unicode decimal
digit), an optional fraction and an optional exponent. Everything else becomes NULL.
The result is DECIMAL(38,8), rounded half-up. All work stays in JVM expressions.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,8)"

# Shape of an acceptable amount; (?U) makes \d and \s match Unicode digits and spaces.
AMOUNT_PATTERN = r"(?U)^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


@lru_cache(maxsize=1)
def unicode_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit, and the ASCII digit of the same value.

    Built from the Unicode database rather than listed, since there are several hundred.
    """
    src = []
    dst = []
    for code in range(0x110000):
        ch = chr(code)
        value = unicodedata.decimal(ch, None)
        if value is not None and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


def ascii_digits(text: Column) -> Column:
    """Replace every non-ASCII decimal digit with its ASCII digit."""
    src, dst = unicode_digit_map()
    return F.translate(text, src, dst)


def parse_amount(text: Column | str, target: str = MONEY_TYPE) -> Column:
    """Parse amount text into ``target`` (DECIMAL(38,8) by default); NULL when it is not a number.

    '1e2' is 100, ' 12.5 ' is 12.5, '+100' is 100, '１００' is 100, '0.123456785' is 0.12345679;
    '1,000', 'abc', '' and NULL give NULL. Values that overflow the type give NULL.
    """
    c = F.col(text) if isinstance(text, str) else text
    valid = F.regexp_like(c, F.lit(AMOUNT_PATTERN))
    parsed = F.regexp_replace(ascii_digits(c), r"(?U)^\s+|\s+$", "").try_cast(target)
    return F.when(valid, parsed)


def is_amount(text: Column | str) -> Column:
    """True when the text parses as an amount (it may still overflow the money type)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_like(c, F.lit(AMOUNT_PATTERN)), F.lit(False))
