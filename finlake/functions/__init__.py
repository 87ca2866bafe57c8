"""Column expressions built only from Spark's built-in functions."""

from finlake.functions.amounts import MONEY_TYPE, is_amount, parse_amount
from finlake.functions.dates import as_date, date_spine, day_of, month_of
from finlake.functions.text import normalized_label, sha256_hex, strip

__all__ = [
    "MONEY_TYPE",
    "as_date",
    "date_spine",
    "day_of",
    "is_amount",
    "month_of",
    "normalized_label",
    "parse_amount",
    "sha256_hex",
    "strip",
]
