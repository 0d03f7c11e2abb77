"""Whole jobs built from the cleaning pipelines and the star load."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.money import to_money
from shopstar.operators import history, reports, star
from shopstar.operators.skew import spread_left_join
from shopstar.plans import cleaning
from shopstar.plans.load import LoadReport, load_star
from shopstar.plans.warehouse import Warehouse

log = logging.getLogger(__name__)

REVENUE = reports.REVENUE_TYPE


@dataclass
class EndToEndRun:
    """Outputs of one end-to-end run."""

    warehouse: Warehouse
    cleaning: cleaning.CleaningRun
    load: LoadReport
    summary: DataFrame


def end_to_end(
    spark: SparkSession,
    raw_users: DataFrame,
    raw_products: DataFrame,
    raw_carts: DataFrame,
    warehouse: Warehouse,
    enforce_minimum: bool = True,
    on_violation: str = "quarantine",
) -> EndToEndRun:
    """Clean carts, products and users, load the star, publish the reports.

    The cleaned datasets and the cleaning audit are written under
    `<warehouse>/_cleaning/<run>`; the load reads them back as plain scans.
    Returns the run with `summary`: one row per report with its row count
    and revenue total, read through the published views.
    """
    out_dir = f"{warehouse.path}/_cleaning/{uuid.uuid4().hex[:12]}"
    run = cleaning.run_cleaning(spark, raw_users, raw_products, raw_carts, out_dir, enforce_minimum)
    load = load_star(
        spark,
        warehouse,
        spark.read.parquet(run.users_path),
        spark.read.parquet(run.products_path),
        spark.read.parquet(run.carts_path),
        on_violation=on_violation,
        stage_inputs=False,
    )
    published = warehouse.publish()
    log.info("published %s", ", ".join(name for name, _ in published))
    parts = []
    for report in reports.REPORTS:
        parts.append(
            warehouse.view(report.view).agg(
                F.lit(report.name).alias("report"),
                F.count(F.lit(1)).alias("rows"),
                F.coalesce(F.sum(report.revenue), F.lit(0)).cast(REVENUE).alias("revenue"),
            )
        )
    summary = parts[0]
    for p in parts[1:]:
        summary = summary.unionByName(p)
    return EndToEndRun(warehouse, run, load, summary)


def report_reconciliation(spark: SparkSession, run: EndToEndRun) -> DataFrame:
    """Check that the reports, the fact and the cleaning and load counts balance.

    One row per check: check_name, expected, actual and passed. Every value
    is one aggregate, so only a handful of numbers reach the driver.
    """
    wh = run.warehouse
    fact = wh.read("fact_sales")
    revenue, units, sales = fact.agg(
        F.coalesce(F.sum(reports.amount()), F.lit(0)).cast(REVENUE),
        F.coalesce(F.sum("quantity"), F.lit(0)),
        F.count(F.lit(1)),
    ).first()
    rows: list[tuple[str, Decimal, Decimal]] = []
    for report in reports.REPORTS:
        actual = wh.view(report.view).agg(F.coalesce(F.sum(report.revenue), F.lit(0)).cast(REVENUE)).first()[0]
        rows.append((f"report_{report.name}", revenue, actual))
    sold = wh.view("vw_rating_sales").agg(F.coalesce(F.sum("total_units_sold"), F.lit(0))).first()[0]
    rows.append(("units_rating_sales", Decimal(units), Decimal(sold)))

    clean_carts = spark.read.parquet(run.cleaning.carts_path)
    offered = clean_carts.agg(F.coalesce(F.sum(F.size("products")), F.lit(0))).first()[0]
    refused = wh.read("rejected_lines").filter(F.col("line_no").isNotNull()).count()
    repeats = run.load.counts["lines_duplicate_grain"]
    rows.append(("lines_balance", Decimal(offered), Decimal(refused + repeats + sales)))

    audit = run.cleaning.audit
    for entity, path in (
        ("users", run.cleaning.users_path),
        ("products", run.cleaning.products_path),
        ("carts", run.cleaning.carts_path),
    ):
        extracted = next(rem for e, s, _, _, rem in audit if e == entity and s == "extracted")
        removed = sum(rm for e, _, _, rm, _ in audit if e == entity)
        clean = spark.read.parquet(path).count()
        rows.append((f"{entity}_balance", Decimal(extracted), Decimal(clean + removed)))
    out = spark.createDataFrame(rows, "check_name string, expected decimal(31,2), actual decimal(31,2)")
    return out.withColumn("passed", F.col("expected") == F.col("actual"))


def _repeated_or_null(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Rows whose key is null or shared with another row."""
    null_key = None
    for k in keys:
        c = F.col(k).isNull()
        null_key = c if null_key is None else null_key | c
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.max(null_key.cast("int")).alias("_null"))
    return grouped.agg(
        F.coalesce(F.sum(F.when((F.col("_n") > 1) | (F.col("_null") == 1), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("violations")
    ).select(F.lit(name).alias("check_name"), "violations")


def _dangling(fact: DataFrame, dim: DataFrame, key: str, name: str) -> DataFrame:
    """Sales whose key the dimension lacks; the fact is counted by key before the join."""
    sales = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    missing = sales.join(dim.select(key).distinct(), key, "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(name).alias("check_name"), "violations"
    )


def star_integrity_check(warehouse: Warehouse) -> DataFrame:
    """Violations of the star's keys, grain and references, per check."""
    tables = warehouse.star()
    fact = tables["fact_sales"]
    parts = [
        _repeated_or_null(tables["dim_users"], ["user_id"], "dim_users_key"),
        _repeated_or_null(tables["dim_products"], ["product_id"], "dim_products_key"),
        _repeated_or_null(tables["dim_time"], ["time_id"], "dim_time_key"),
        _repeated_or_null(tables["dim_time"].filter(F.col("date").isNotNull()), ["date"], "dim_time_date"),
        _repeated_or_null(fact, ["sale_id"], "fact_sale_id"),
        _repeated_or_null(fact.filter(
            F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("time_id").isNotNull()
        ), ["user_id", "product_id", "time_id"], "fact_grain"),
        _dangling(fact, tables["dim_users"], "user_id", "fact_user"),
        _dangling(fact, tables["dim_products"], "product_id", "fact_product"),
        _dangling(fact, tables["dim_time"], "time_id", "fact_time"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Dimension columns compared by ignored_user_changes, in report order.
USER_CHANGE_COLUMNS = [
    ("first_name", "firstName"), ("last_name", "lastName"), ("age", "age"), ("gender", "gender"),
    ("city", "city"), ("state", "state"), ("country", "country"),
]


def ignored_user_changes(clean_users: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Clean user rows that differ from the stored dimension row of their id.

    Dimensions are insert-only, so these changes never reach the warehouse.
    Nulls compare equal to nulls.
    """
    stored = dim_users.select(
        F.col("user_id").cast("long").alias("id"), *[F.col(out).alias(f"_d_{out}") for out, _ in USER_CHANGE_COLUMNS]
    )
    joined = clean_users.join(stored, "id")
    flags = [
        F.when(~F.col(src).eqNullSafe(F.col(f"_d_{out}")), F.lit(out)) for out, src in USER_CHANGE_COLUMNS
    ]
    return joined.select(
        F.col("id").alias("user_id"), F.col("_seq").alias("source_seq"), F.concat_ws(",", *flags).alias("changed")
    ).filter(F.col("changed") != "")


def record_user_history(warehouse: Warehouse, raw_users: DataFrame) -> int:
    """Add the versions of users that these account deliveries start to the table user_versions; return how many.

    Deliveries may come in portions by rising `_seq`; repeated ones add nothing. The
    table only grows: where a version ends is read off the next one's start.
    """
    valid = cleaning.tag_users(raw_users, dedupe=False).where(F.col("_removed_at").isNull())
    arrived = history.user_deliveries(valid)
    known = warehouse.read("user_versions").join(arrived.select("user_id").distinct(), "user_id", "left_semi")
    starts = history.version_starts(known.unionByName(arrived).dropDuplicates(["user_id", "from_seq"]))
    return warehouse.insert_if_absent("user_versions", starts, ["user_id", "from_seq"])


def user_history(warehouse: Warehouse) -> DataFrame:
    """Every version of every user's attributes, with the deliveries that started and ended it."""
    return history.numbered_versions(warehouse.read("user_versions"))


def resume_interrupted_load(
    spark: SparkSession,
    warehouse: Warehouse,
    clean_users: DataFrame,
    clean_products: DataFrame,
    clean_carts: DataFrame,
) -> tuple[LoadReport, LoadReport]:
    """A load that stops after its dimensions, then a full rerun that completes it."""
    first = load_star(spark, warehouse, clean_users, clean_products, clean_carts, stop_after="dimensions")
    second = load_star(spark, warehouse, clean_users, clean_products, clean_carts)
    return first, second


def quarantine_summary(warehouse: Warehouse) -> DataFrame:
    """Quarantined rows per kind and reason, for data-quality monitoring.

    kind is 'line' for refused cart lines (reason 'no_lines' marks an empty
    cart) and 'users' or 'products' for dimension rows that do not fit,
    with the offending column in the reason.
    """
    lines = warehouse.read("rejected_lines").groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("line").alias("kind"), "reason", "rows"
    )
    dims = (
        warehouse.read("rejected_dimension_rows")
        .groupBy("entity", "column_name", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.col("entity").alias("kind"),
            F.concat_ws(":", "reason", "column_name").alias("reason"),
            "rows",
        )
    )
    return lines.unionByName(dims).select("kind", "reason", F.col("rows").cast("bigint").alias("rows"))


# What can become of a cart line, from the first rule that may remove it.
LINE_OUTCOMES = [
    "minimum_quantity", "required", "ranges", "transaction_date", "unknown_user", "unknown_product",
    "null_quantity", "price_out_of_range", "repeat_sale", "sold",
]


def revenue_waterfall(raw_carts: DataFrame, raw_products: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Lines and order value of all raw carts, by the rule that removed them or as sold.

    `warehouse` holds the star loaded from these carts. A line's value is its
    price in cents x quantity, 0 where either is missing or does not fit.
    """
    columns = ["_seq", "id", "userId", "products", "transaction_date", "_removed_at"]
    buyers = star.known_buyers(warehouse.read("dim_users").select("user_id"), None)
    carts = spread_left_join(cleaning.tag_carts(raw_carts, raw_products).select(*columns), buyers, "userId")
    lines = star.cart_sale_lines(carts, "_known_user", "_removed_at").where("line_no is not null")
    tagged = star.tag_sale_lines(lines, warehouse.read("dim_products").select("product_id"))
    value = F.coalesce(to_money("price") * F.col("quantity"), F.lit(0))
    outcome = F.coalesce("_removed_at", "reason", F.lit("accepted")).alias("outcome")
    found = tagged.groupBy(outcome).agg(F.count(F.lit(1)).alias("lines"), F.sum(value).cast("decimal(38,2)").alias("value"))
    found = {r.outcome: (r.lines, r.value) for r in found.collect()}  # one row per outcome
    offered = found.pop("accepted", (0, 0))
    sold = warehouse.read("fact_sales").agg(F.count(F.lit(1)), F.coalesce(F.sum(reports.amount()), F.lit(0))).first()
    found |= {"sold": tuple(sold), "repeat_sale": (offered[0] - sold[0], offered[1] - sold[1])}
    rows = [(name, found.get(name, (0, 0))[0], Decimal(found.get(name, (0, 0))[1])) for name in dict.fromkeys([*LINE_OUTCOMES, *found])]
    return warehouse.spark.createDataFrame(rows, "outcome string, lines bigint, value decimal(38,2)")
