"""Column expressions shared by every job: missing-value rules, amounts, days and months."""

from cohortlens.functions.text import MISSING_TOKENS, is_missing, present
from cohortlens.functions.amounts import AMOUNT_PATTERN, AMOUNT_TYPE, coerce_amount
from cohortlens.functions.days import (
    DAY_PATTERN,
    epoch_micros,
    month_label,
    months_since,
    parse_month_first_day,
    parse_sale_day,
    purchase_month,
)

__all__ = [
    "MISSING_TOKENS",
    "is_missing",
    "present",
    "AMOUNT_PATTERN",
    "AMOUNT_TYPE",
    "coerce_amount",
    "DAY_PATTERN",
    "epoch_micros",
    "month_label",
    "months_since",
    "parse_month_first_day",
    "parse_sale_day",
    "purchase_month",
]
