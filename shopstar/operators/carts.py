"""Cart lines, the minimum-order rule and purchase dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.functions.dates import parse_transaction_date
from shopstar.operators.skew import spread_left_join


def explode_cart_lines(carts: DataFrame) -> DataFrame:
    """One row per cart line, with the cart keys and the 0-based line position.

    A cart whose line list is empty or null gives one row with null line
    fields, so every cart stays visible downstream.
    """
    return carts.select(
        F.col("_seq").alias("cart_seq"),
        F.col("id").alias("cart_id"),
        F.col("userId").alias("user_id"),
        F.posexplode_outer("products").alias("line_no", "line"),
    ).select(
        "cart_seq",
        "cart_id",
        "user_id",
        F.col("line_no").cast("int").alias("line_no"),
        F.col("line.id").alias("product_id"),
        F.col("line.price").alias("price"),
        F.col("line.quantity").alias("quantity"),
    )


def minimum_quantities(products: DataFrame) -> DataFrame:
    """Largest non-null minimum order quantity per product id of a catalog."""
    return (
        products.filter(F.col("minimumOrderQuantity").isNotNull() & F.col("id").isNotNull())
        .groupBy(F.col("id").alias("product_id"))
        .agg(F.max("minimumOrderQuantity").alias("minimum"))
    )


def below_minimum_carts(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Carts (`_seq`, `id`) with a line ordering less than its product's minimum.

    The catalog is used as given, uncleaned. Unknown products, null
    quantities and null minimums never list a cart; equality passes. The
    catalog side is one row per product id; the lines of best-selling
    products are spread over several tasks.
    """
    lines = carts.select(
        "_seq", "id", F.explode("products").alias("line")
    ).select(
        "_seq", "id",
        F.col("line.id").alias("product_id"),
        F.col("line.quantity").alias("quantity"),
    ).filter(F.col("quantity").isNotNull() & F.col("product_id").isNotNull())
    short = spread_left_join(lines, minimum_quantities(products), "product_id").filter(
        F.col("quantity") < F.col("minimum")
    )
    return short.select("_seq", "id").distinct()


def enforce_minimum_quantity(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Drop every cart listed by `below_minimum_carts`, keeping the rest whole."""
    return carts.join(below_minimum_carts(carts, products).select("_seq"), "_seq", "left_anti")


def with_transaction_date(carts: DataFrame) -> DataFrame:
    """Replace the textual purchase date with the parsed calendar date."""
    return carts.withColumn("transaction_date", parse_transaction_date("transaction_date"))


def normalize_transaction_date(carts: DataFrame) -> DataFrame:
    """Parse purchase dates and drop carts whose date cannot be read."""
    return with_transaction_date(carts).filter(F.col("transaction_date").isNotNull())
