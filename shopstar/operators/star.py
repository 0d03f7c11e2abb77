"""Star-schema deltas: dimension rows, candidate sales, rejects and keys.

Everything here is a pure function of the batch and of the stored tables
passed in; the load plan decides what to stage and append.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions.money import MONEY_TYPE, money_out_of_range, to_money
from shopstar.functions.text import fits
from shopstar.operators.quality import keep_first
from shopstar.operators.skew import spread_left_join

# Warehouse text widths, in characters with trailing spaces ignored.
USER_TEXT_WIDTHS = [
    ("first_name", "firstName", 20),
    ("last_name", "lastName", 20),
    ("gender", "gender", 20),
    ("city", "city", 20),
    ("state", "state", 20),
    ("country", "country", 20),
]
# Checked in this order; the first failing column is reported.
PRODUCT_TEXT_WIDTHS = [("brand", "brand", 20), ("title", "title", 50)]

USER_DIMENSION_COLUMNS = [
    ("user_id", "id"), ("first_name", "firstName"), ("last_name", "lastName"),
    ("age", "age"), ("gender", "gender"), ("city", "city"), ("state", "state"),
    ("country", "country"),
]

LARGEST_INT = 2**31 - 1
"""Ids, ages and quantities beyond it do not fit the warehouse."""


def _first_violation(checks: list[tuple[str, str, Column]]) -> tuple[Column, Column]:
    """(column_name, reason) of the first failing check; nulls when all pass."""
    name = reason = None
    for column_name, why, bad in checks:
        bad = F.coalesce(bad, F.lit(False))
        if name is None:
            name, reason = F.when(bad, F.lit(column_name)), F.when(bad, F.lit(why))
        else:
            name, reason = name.when(bad, F.lit(column_name)), reason.when(bad, F.lit(why))
    return name, reason


def _int_out_of_range(column: str) -> Column:
    return ~F.col(column).between(-LARGEST_INT - 1, LARGEST_INT)


def _key_checks(column_name: str) -> list[tuple[str, str, Column]]:
    """A dimension row needs an id, which must fit its INT key."""
    return [(column_name, "missing", F.col("id").isNull()), (column_name, "out_of_range", _int_out_of_range("id"))]


def _user_checks() -> list[tuple[str, str, Column]]:
    return [(out, "too_long", ~fits(src, w)) for out, src, w in USER_TEXT_WIDTHS]


def _product_checks() -> list[tuple[str, str, Column]]:
    checks = [(out, "too_long", ~fits(src, w)) for out, src, w in PRODUCT_TEXT_WIDTHS]
    return [*checks, ("price", "out_of_range", money_out_of_range("price"))]


def _user_violation(keys: bool = True) -> tuple[Column, Column]:
    more = [*_key_checks("user_id"), ("age", "out_of_range", _int_out_of_range("age"))] if keys else []
    return _first_violation(_user_checks() + more)


def _product_violation(keys: bool = True) -> tuple[Column, Column]:
    return _first_violation(_product_checks() + (_key_checks("product_id") if keys else []))


def dimension_rejects(clean_users: DataFrame, clean_products: DataFrame, keys: bool = True) -> DataFrame:
    """Clean rows that the dimensions cannot hold, with the first reason.

    Without `keys` only values are judged: texts and prices that do not fit their columns.
    """
    out = []
    for entity, df, violation in (
        ("users", clean_users, _user_violation(keys)),
        ("products", clean_products, _product_violation(keys)),
    ):
        name, reason = violation
        out.append(
            df.select(
                F.lit(entity).alias("entity"),
                F.col("_seq").alias("source_seq"),
                "id",
                name.alias("column_name"),
                reason.alias("reason"),
            ).filter(F.col("reason").isNotNull())
        )
    return out[0].unionByName(out[1])


def conforming_users(clean_users: DataFrame) -> DataFrame:
    return clean_users.filter(_user_violation()[1].isNull())


def conforming_products(clean_products: DataFrame) -> DataFrame:
    return clean_products.filter(_product_violation()[1].isNull())


def distinct_user_projection(clean_users: DataFrame) -> DataFrame:
    """The eight dimension columns of clean users, exact repeats dropped."""
    return clean_users.select([F.col(src).alias(out) for out, src in USER_DIMENSION_COLUMNS]).distinct()


def user_dimension_rows(clean_users: DataFrame) -> DataFrame:
    """Per id, the lowest-`_seq` conforming clean user, as dimension columns."""
    first = keep_first(conforming_users(clean_users), ["id"])
    return first.select(
        F.col("id").cast("int").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        F.col("age").cast("int").alias("age"),
        "gender", "city", "state", "country", "_seq",
    )


def product_dimension_rows(clean_products: DataFrame) -> DataFrame:
    """Per id, the lowest-`_seq` conforming clean product, as dimension columns."""
    first = keep_first(conforming_products(clean_products), ["id"])
    return first.select(
        F.col("id").cast("int").alias("product_id"),
        "title",
        to_money("price").alias("price"),
        "rating",
        "brand",
        "_seq",
    )


def observed_dates(clean_carts: DataFrame) -> DataFrame:
    """Distinct purchase dates of clean carts."""
    return clean_carts.select(F.col("transaction_date").alias("date")).distinct()


def time_rows(new_dates: DataFrame, start_after: Column | int) -> DataFrame:
    """Number new dates in date order after the largest stored id.

    The input holds one row per calendar date, a set bounded by the calendar
    rather than by the data, so a single ordered window over it is cheap.
    """
    w = Window.orderBy("date")
    return new_dates.select(
        (F.lit(start_after) + F.row_number().over(w)).cast("int").alias("time_id"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
    )


def cart_sale_lines(clean_carts: DataFrame, *kept: str) -> DataFrame:
    """Every line of every clean cart with the cart's buyer, date and `kept` columns.

    Empty carts give one row with null line fields.
    """
    return clean_carts.select(
        *kept,
        F.col("_seq").alias("cart_seq"),
        F.col("id").alias("cart_id"),
        F.col("userId").alias("user_id"),
        F.col("transaction_date").alias("date"),
        F.posexplode_outer("products").alias("line_no", "line"),
    ).select(
        *kept, "cart_seq", "cart_id", "user_id", "date",
        F.col("line_no").cast("int").alias("line_no"),
        F.col("line.id").alias("product_id"),
        F.col("line.price").alias("price"),
        F.col("line.quantity").alias("quantity"),
    )


def flag_membership(df: DataFrame, keys: DataFrame, key: str, flag: str, frequent: list | None = None) -> DataFrame:
    """Add boolean `flag`: whether `df[key]` is among the distinct `keys[key]`.

    Rows of a buyer or product that has many are spread over several tasks;
    `frequent` names those if they are known.
    """
    marked = keys.select(F.col(key).cast("long").alias(key)).distinct().withColumn(flag, F.lit(True))
    joined = spread_left_join(df, marked, key, frequent)
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def known_buyers(user_keys: DataFrame, clean_users: DataFrame | None) -> DataFrame:
    """(userId, _known_user, _clean_user): ids in the user dimension and ids of clean users, each once.

    Without `clean_users`, users in the dimension count as clean.
    """
    yes, unknown = F.lit(True), F.lit(None).cast("boolean")
    user_id = F.col("user_id").cast("long").alias("userId")
    ids = user_keys.select(user_id, yes.alias("_known_user"), (yes if clean_users is None else unknown).alias("_clean_user"))
    if clean_users is not None:
        ids = ids.unionByName(clean_users.select(F.col("id").alias("userId"), unknown.alias("_known_user"), yes.alias("_clean_user")))
    return ids.groupBy("userId").agg(F.max("_known_user").alias("_known_user"), F.max("_clean_user").alias("_clean_user"))


def tag_sale_lines(lines: DataFrame, product_keys: DataFrame, frequent: list | None = None) -> DataFrame:
    """Add `reason`, the first quarantine reason of each line (null if accepted).

    `_known_user` of the lines tells whether the buyer is in the user dimension.
    """
    df = flag_membership(lines, product_keys, "product_id", "_known_product", frequent)
    reason = (
        F.when(F.col("line_no").isNull(), F.lit("no_lines"))
        .when(F.col("_known_user").isNull(), F.lit("unknown_user"))
        .when(~F.col("_known_product"), F.lit("unknown_product"))
        .when(F.col("quantity").isNull(), F.lit("null_quantity"))
        .when(_int_out_of_range("quantity"), F.lit("quantity_out_of_range"))
        .when(money_out_of_range("price"), F.lit("price_out_of_range"))
    )
    return df.withColumn("reason", reason).drop("_known_user", "_known_product")


def rejected_lines(tagged: DataFrame, *kept: str) -> DataFrame:
    return tagged.filter(F.col("reason").isNotNull()).select(
        *kept, "cart_seq", "line_no", "cart_id", "user_id", "product_id", "date", "price", "quantity", "reason"
    )


def unit_price(price: Column | str) -> Column:
    """Line price as money; a missing price is 0.00."""
    return F.coalesce(to_money(price), F.lit(0).cast(MONEY_TYPE))


def _order_key() -> Column:
    # (cart_seq, line_no) packed into one decimal so that "first" is a plain
    # minimum that a hash aggregate can combine on the map side.
    return F.col("cart_seq").cast("decimal(38,0)") * F.lit(2**31) + F.col("line_no")


def keep_first_sales(accepted: DataFrame, grain: list[str], *kept: str) -> DataFrame:
    """First accepted line per grain, by cart `_seq` then line position, with its `kept` columns.

    Later lines of a grain are discarded, not summed. Written as a hash
    aggregate with `min_by`, so a hot grain is combined before the shuffle.
    """
    okey = _order_key()
    df = accepted.select(
        *grain,
        *kept,
        okey.alias("_okey"),
        unit_price("price").alias("unit_price"),
        F.col("quantity"),
        F.col("price").isNull().alias("price_defaulted"),
    )
    first = df.groupBy(*grain).agg(
        F.min("_okey").alias("_okey"),
        F.min_by("unit_price", "_okey").alias("unit_price"),
        F.min_by("quantity", "_okey").alias("quantity"),
        F.min_by("price_defaulted", "_okey").alias("price_defaulted"),
        *(F.min_by(c, "_okey").alias(c) for c in kept),
    )
    return first.select(
        *grain,
        *kept,
        (F.col("_okey") / F.lit(2**31)).cast("long").alias("cart_seq"),
        (F.col("_okey") % F.lit(2**31)).cast("int").alias("line_no"),
        "unit_price",
        "quantity",
        "price_defaulted",
    )


def with_row_ids(staged: DataFrame, column: str, start_after: int) -> DataFrame:
    """Number the rows of a staged (file-backed) table start_after+1, +2, ...

    The same idea as zipWithIndex: rows are counted per input partition, a
    running total over the partitions (one row each) gives every partition
    its offset, and each row adds its position in the partition. `staged`
    must be a plain scan of written files so that partitions and their row
    order are the same in both passes and on task retry.
    """
    pid = F.spark_partition_id()
    positioned = staged.withColumn("__rid_pid", pid).withColumn(
        "__rid_pos",
        F.monotonically_increasing_id() - (F.col("__rid_pid").cast("long") * F.lit(1 << 33)),
    )
    counts = positioned.groupBy("__rid_pid").agg(F.count(F.lit(1)).alias("__rid_n"))
    offsets = counts.select(
        "__rid_pid",
        F.coalesce(
            F.sum("__rid_n").over(
                Window.orderBy("__rid_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0).cast("long"),
        ).alias("__rid_off"),
    )
    return (
        positioned.join(F.broadcast(offsets), "__rid_pid")
        .withColumn(column, F.lit(start_after) + F.col("__rid_off") + F.col("__rid_pos") + F.lit(1))
        .drop("__rid_pid", "__rid_pos", "__rid_off")
    )


def missing_references(
    lines: DataFrame, dim_users: DataFrame, dim_products: DataFrame, dim_time: DataFrame
) -> DataFrame:
    """One row per cart line and missing star reference.

    `missing` is 'user', 'product' or 'date'; an empty cart gives one row
    with a null line_no and 'line'. Lines whose references all resolve are
    absent.
    """
    df = flag_membership(lines, dim_users.select("user_id"), "user_id", "_u")
    df = flag_membership(df, dim_products.select("product_id"), "product_id", "_p")
    dates = dim_time.select("date").distinct().withColumn("_d", F.lit(True))
    df = df.join(F.broadcast(dates), "date", "left").withColumn("_d", F.coalesce(F.col("_d"), F.lit(False)))
    empty = F.col("line_no").isNull()
    missing = F.array_compact(
        F.array(
            F.when(empty, F.lit("line")),
            F.when(~empty & ~F.col("_u"), F.lit("user")),
            F.when(~empty & ~F.col("_p"), F.lit("product")),
            F.when(~empty & ~F.col("_d"), F.lit("date")),
        )
    )
    return df.select("cart_seq", "line_no", F.explode(missing).alias("missing"))
