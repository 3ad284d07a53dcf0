"""Missing-value rule for raw export text.

Sales exports are CSV text, and spreadsheet tools write "no value" in many ways. A field is
missing when it is null or exactly one of the tokens below: case-sensitive and untrimmed, so
``" NA"`` or ``"na"`` is a real value. Every job applies the same rule to every text column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that mean "no value" (the default NA tokens of common CSV readers).
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_missing(c: Column | str) -> Column:
    """True when the field is null or one of :data:`MISSING_TOKENS`; never null itself."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | c.isin(*MISSING_TOKENS)


def present(c: Column | str) -> Column:
    """The field text unchanged, or null when it is missing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~is_missing(c), c)
