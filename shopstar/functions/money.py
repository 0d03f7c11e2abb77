"""Money expressions: prices as DECIMAL(10,2) cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstar.functions.text import col_of

MONEY_TYPE = "decimal(10,2)"


def rounded_cents(c: Column | str) -> Column:
    """Round half away from zero to cents.

    Spark rounds a double through its shortest decimal text, so 1.005 becomes
    1.01, as a person reading the stored value would expect.
    """
    return F.round(col_of(c), 2)


def to_money(c: Column | str) -> Column:
    """The value as DECIMAL(10,2), null when it does not fit or is not a number."""
    return rounded_cents(c).try_cast(MONEY_TYPE)


def money_out_of_range(c: Column | str) -> Column:
    """True for a non-null value whose cents do not fit DECIMAL(10,2)."""
    c = col_of(c)
    return c.isNotNull() & to_money(c).isNull()
