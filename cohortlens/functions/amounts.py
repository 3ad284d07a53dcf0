"""Sales amount coercion.

An amount is kept only when its text, after trimming spaces, is a plain decimal number: an
optional sign, digits with an optional fraction (or a fraction alone) and an optional exponent.
Currency signs, thousands separators and other junk give null, and the line stays in the data
so that its customer and day still count. Amounts are exact decimals so that sums do not depend
on how Spark partitions the data; they are cast to double only for output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.text import is_missing

AMOUNT_TYPE = "decimal(28,6)"

# Sign, integer digits with optional fraction or a bare fraction, optional exponent. Ends at the very
# end of the text: ``$`` would also match before a line break.
AMOUNT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# What almost every amount looks like. It fits the type as it is, so one look is enough.
USUAL_AMOUNT = r"^-?[0-9]{1,20}(\.[0-9]+)?\z"

ZERO_PATTERN = r"^[+-]?[0.]+([eE].*)?\z"
# Exponents of four digits or more: the number is out of the type's range, or rounds to zero.
HUGE_EXPONENT = r"[eE]\+?0*[1-9][0-9]{3,}\z"
TINY_EXPONENT = r"[eE]-0*[1-9][0-9]{3,}\z"


def coerce_amount(c: Column | str) -> Column:
    """``decimal(28,6)`` amount of a raw ``total_sales`` field, null for missing or junk text.

    Values too large for the type are null as well, and values too small for it are zero, rather than
    failing the job; extreme exponents are decided here because the cast itself cannot take them.
    """
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.trim(c)
    value = (
        F.when(trimmed.rlike(ZERO_PATTERN) | trimmed.rlike(TINY_EXPONENT), F.lit("0"))
        .when(~trimmed.rlike(HUGE_EXPONENT), trimmed)
        .try_cast(AMOUNT_TYPE)
    )
    rest = F.when(~is_missing(c) & trimmed.rlike(AMOUNT_PATTERN), value)
    return F.when(c.rlike(USUAL_AMOUNT), c.try_cast(AMOUNT_TYPE)).otherwise(rest)
