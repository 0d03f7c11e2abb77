"""Validity filters and keep-first deduplication.

Each rule is exposed twice: as a boolean column (`*_ok`), so a pipeline can
tag the first rule a row fails for its audit, and as a filter.

Keep-first deduplication is written as an aggregation, not a window: the
lowest `_seq` per key is found with a hash aggregate, which combines rows on
the map side before the shuffle, so a key holding a large share of the rows
never lands whole in one task. The survivors are then picked by a join on
`_seq`, which is unique per document and therefore evenly spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.functions.text import strip


def present(*cols: str) -> Column:
    """True when every column is non-null; NaN counts as missing for doubles."""
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(c).isNotNull()
    return ok


def present_number(c: str) -> Column:
    """A numeric value that is neither null nor NaN."""
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def at_least(c: str, low: float) -> Column:
    """Inclusive lower bound; null and NaN fail."""
    return F.coalesce((F.col(c) >= F.lit(low)) & ~F.isnan(F.col(c)), F.lit(False))


def between(c: str, low: float, high: float) -> Column:
    """Inclusive range; null and NaN fail."""
    return F.coalesce(F.col(c).between(low, high) & ~F.isnan(F.col(c)), F.lit(False))


def all_of(*conds: Column) -> Column:
    ok = F.lit(True)
    for cond in conds:
        ok = ok & F.coalesce(cond, F.lit(False))
    return ok


# Required fields of each entity (a null fails; '' and [] pass).
USER_REQUIRED = ["firstName", "lastName", "username", "email", "password", "city", "state", "country"]

# Composite identities used for keep-first deduplication.
USER_IDENTITY = ["email", "username", "cpf", "cnpj"]
PRODUCT_IDENTITY = ["title", "sku"]

# Catalog text fields that must not be blank.
PRODUCT_TEXT_FIELDS = [
    "title", "description", "category", "brand", "sku", "warrantyInformation",
    "shippingInformation", "availabilityStatus", "returnPolicy", "thumbnail",
]


def users_required_ok() -> Column:
    return present(*USER_REQUIRED)


def products_required_ok() -> Column:
    return F.col("title").isNotNull() & present_number("price")


def carts_required_ok() -> Column:
    return (
        F.col("userId").isNotNull()
        & F.col("products").isNotNull()
        & present_number("total")
        & present_number("discountedTotal")
    )


def users_ranges_ok() -> Column:
    return all_of(
        F.col("age").between(0, 120), at_least("height", 0), at_least("weight", 0)
    )


def products_ranges_ok() -> Column:
    return all_of(
        between("discountPercentage", 0, 100),
        between("rating", 0, 5),
        at_least("price", 0),
        F.col("stock") >= 0,
        at_least("weight", 0),
        F.col("minimumOrderQuantity") >= 0,
    )


def carts_ranges_ok() -> Column:
    return all_of(at_least("total", 0), F.col("totalProducts") >= 0, F.col("totalQuantity") >= 0)


def products_non_blank_ok() -> Column:
    """No catalog text field is empty after stripping; null fields pass."""
    return all_of(*[F.coalesce(strip(c) != F.lit(""), F.lit(True)) for c in PRODUCT_TEXT_FIELDS])


def first_seqs(df: DataFrame, keys: Sequence[str], order: str = "_seq") -> DataFrame:
    """Lowest `order` value per key (nulls in keys compare equal)."""
    return df.groupBy(*keys).agg(F.min(order).alias(order)).select(order)


def keep_first(df: DataFrame, keys: Sequence[str], order: str = "_seq") -> DataFrame:
    """Keep the row with the lowest `order` per key; `order` must be unique."""
    return df.join(first_seqs(df, keys, order), order, "left_semi")


def flag_first(df: DataFrame, eligible: Column, keys: Sequence[str], flag: str) -> DataFrame:
    """Add `flag`: true for the lowest-`_seq` eligible row of its key.

    Ineligible rows never compete and get false.
    """
    winners = first_seqs(df.filter(eligible), keys).withColumn(flag, F.lit(True))
    return df.join(winners, "_seq", "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first check a row fails, in order; null when all pass."""
    expr = None
    for step, ok in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        expr = F.when(failed, F.lit(step)) if expr is None else expr.when(failed, F.lit(step))
    return expr if expr is not None else F.lit(None).cast("string")
