"""Customers behind repeated account deliveries, and how buyers behave over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions.text import strip
from shopstar.operators.components import components
from shopstar.operators.quality import USER_IDENTITY


def linked_accounts(raw_users: DataFrame) -> DataFrame:
    """The customer of each account delivery: the lowest `_seq` it is linked to.

    Deliveries are linked if they share an e-mail, username or tax number, in
    lower case and without surrounding white space; links carry over. Each value
    links its deliveries to the first of them, so a value that many share costs one
    link each. `deliveries` counts the customer's rows.
    """
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("field"), F.lower(strip(c)).alias("value")) for c in USER_IDENTITY)))
    keys = raw_users.select("_seq", values.alias("key")).where("key.value != ''")
    first = keys.groupBy("key").agg(F.min("_seq").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = keys.join(first, "key").select(F.col("_seq").alias("a"), F.col("first").alias("b"))
    found = raw_users.select("_seq", "id").join(components(links), F.col("_seq") == F.col("node"), "left")
    customers = found.select("_seq", "id", F.coalesce("component", "_seq").alias("customer"))
    sizes = customers.groupBy("customer").agg(F.count(F.lit(1)).alias("deliveries"))
    return customers.join(sizes, "customer").select("_seq", "id", "customer", "deliveries")


def _dated(fact: DataFrame, dim_time: DataFrame, *columns: str) -> DataFrame:
    """Sales with the columns of their date; the date dimension is bounded by the calendar."""
    return fact.join(F.broadcast(dim_time.select("time_id", "date", "year", "month")), "time_id").select("year", "month", "date", *columns)


def repeat_buyer_rate(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Per year and month, the buyers and the share of them with sales on more than one day of it."""
    days = _dated(fact, dim_time, "user_id").groupBy("year", "month", "user_id").agg((F.min("date") != F.max("date")).alias("again"))
    months = days.groupBy("year", "month").agg(F.count(F.lit(1)).alias("buyers"), F.count_if("again").alias("repeat_buyers"))
    return months.withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))


def buyer_retention(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Per month of first purchase, the buyers who are active again in each later month."""
    months = _dated(fact, dim_time, "user_id").select("user_id", F.trunc("date", "month").alias("active")).distinct()
    first = months.groupBy("user_id").agg(F.min("active").alias("cohort"))
    later = F.months_between("active", "cohort").cast("int").alias("months_later")
    active = months.join(first, "user_id").groupBy("cohort", later).agg(F.count(F.lit(1)).alias("active_buyers"))
    cohorts = active.where("months_later = 0").select("cohort", F.col("active_buyers").alias("cohort_buyers"))
    return active.join(F.broadcast(cohorts), "cohort").select(
        "cohort", "months_later", "cohort_buyers", "active_buyers", (F.col("active_buyers") / F.col("cohort_buyers")).alias("retention")
    )


def top_brands_per_month(fact: DataFrame, dim_products: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Every brand's rank by revenue within each year and month; equal revenues share a rank."""
    revenue = F.sum(F.col("unit_price") * F.col("quantity"))
    monthly = _dated(fact, dim_time, "product_id", "unit_price", "quantity").groupBy("year", "month", "product_id").agg(revenue.alias("revenue"))
    brands = monthly.join(dim_products.select("product_id", "brand"), "product_id", "left").groupBy("year", "month", "brand")
    totals = brands.agg(F.sum("revenue").cast("decimal(31,2)").alias("revenue"))
    return totals.withColumn("rank", F.rank().over(Window.partitionBy("year", "month").orderBy(F.desc("revenue"))))


def products_bought_together(lines: DataFrame) -> DataFrame:
    """How many carts hold each pair of products, and how much more often than by chance (`lift`).

    `lines` has the cart_seq and product_id of every sale that a cart offers.
    """
    baskets = lines.select("cart_seq", F.col("product_id").cast("int").alias("product_id")).distinct()
    alone = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("carts"))
    products = baskets.groupBy("cart_seq").agg(F.array_sort(F.collect_list("product_id")).alias("products"))
    first = products.select(F.posexplode("products").alias("place", "product_a"), "products")
    pairs = first.select("product_a", F.explode(F.slice("products", F.col("place") + 2, F.size("products"))).alias("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("carts"))
    sides = [alone.select(F.col("product_id").alias(f"product_{s}"), F.col("carts").alias(f"carts_{s}")) for s in "ab"]
    every = products.agg(F.count(F.lit(1)).alias("every"))  # one row
    return together.join(sides[0], "product_a").join(sides[1], "product_b").crossJoin(F.broadcast(every)).select(
        "product_a", "product_b", "carts", "carts_a", "carts_b", (F.col("carts").cast("double") * F.col("every") / (F.col("carts_a").cast("double") * F.col("carts_b"))).alias("lift")
    )
