"""How dimensions and figures changed over time: versions of users, and revenue by the month that carts arrived in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.operators.star import USER_DIMENSION_COLUMNS, conforming_users

VERSIONED = [out for out, _ in USER_DIMENSION_COLUMNS if out != "user_id"]


def user_deliveries(valid_users: DataFrame) -> DataFrame:
    """Every valid account delivery that the user dimension could hold, with its `_seq`."""
    columns = [F.col(src).cast("int").alias(out) if out in ("user_id", "age") else F.col(src).alias(out) for out, src in USER_DIMENSION_COLUMNS]
    return conforming_users(valid_users).select(*columns, F.col("_seq").alias("from_seq"))


def version_starts(deliveries: DataFrame) -> DataFrame:
    """The deliveries that differ from their user's previous one; nulls are equal, and case counts."""
    in_order = Window.partitionBy("user_id").orderBy("from_seq")
    values = F.struct(*VERSIONED)
    before = F.lag(values).over(in_order)
    return deliveries.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(values)).drop("_before")


def numbered_versions(starts: DataFrame) -> DataFrame:
    """Version numbers from 1 for each user, and the delivery that ended each version (null for the current one)."""
    in_order = Window.partitionBy("user_id").orderBy("from_seq")
    return starts.select(
        "user_id", F.row_number().over(in_order).alias("version"), *VERSIONED, "from_seq", F.lead("from_seq").over(in_order).alias("to_seq")
    )


def month(day: Column | str) -> Column:
    return F.trunc(day, "month")


def late_revenue(fact: DataFrame, dim_time: DataFrame, carts: DataFrame) -> DataFrame:
    """Each month's sales and revenue by the month in which their carts arrived, and the revenue known by then.

    `carts` has the `_seq` and arrival time of every delivery, and each sale names
    the cart that it comes from.
    """
    arrivals = carts.groupBy(F.col("_seq").alias("cart_seq")).agg(F.min(month("_ingested_at")).alias("arrived"))
    dated = fact.join(F.broadcast(dim_time.select("time_id", month("date").alias("month"))), "time_id")
    revenue = F.sum(F.col("unit_price") * F.col("quantity")).cast("decimal(31,2)")
    totals = dated.join(arrivals, "cart_seq").groupBy("month", "arrived").agg(F.count(F.lit(1)).alias("sales"), revenue.alias("revenue"))
    so_far = F.sum("revenue").over(Window.partitionBy("month").orderBy("arrived")).cast("decimal(31,2)")
    return totals.withColumn("revenue_so_far", so_far)  # one row per pair of months
