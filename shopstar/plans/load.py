"""Loading cleaned users, products and carts into the star.

A load runs in two phases. The staging phase computes the four deltas (new
dimension rows, new dates with their ids, new sales with their ids) and the
rejects, and writes them, already in their tables' layout, under
`<warehouse>/_staging/<run>`; nothing in the star is touched. Only when
every delta is staged and validated does the commit phase move the staged
files into the tables, dimensions before the fact. With
`on_violation="fail"` any reject aborts the load before the commit phase,
so the warehouse stays exactly as it was. With `"quarantine"` rejected lines
and dimension rows go to reject tables and the rest loads.

Writes are insert-only: a stored key always wins, so a second load of the
same input inserts nothing, and stored ids never change. Without a
multi-table transaction, a crash between commits can leave dimensions ahead
of the fact; rerunning the load completes it, because every delta only holds
keys that are still missing. One writer at a time is assumed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopstar.operators import star as ops
from shopstar.operators.skew import frequent_keys, spread_left_join
from shopstar.plans.warehouse import TABLE_SCHEMAS, Warehouse
from shopstar.session import run_concurrently

log = logging.getLogger(__name__)

ON_VIOLATION = ("fail", "quarantine")

LOAD_AUDIT_METRICS = [
    "carts_clean", "carts_without_user", "lines_offered", "lines_rejected", "empty_carts",
    "lines_duplicate_grain", "lines_price_defaulted", "users_inserted", "products_inserted",
    "dates_inserted", "sales_inserted",
]

GRAIN = ["user_id", "product_id", "time_id"]


class StarLoadViolation(RuntimeError):
    """Raised by a load with on_violation='fail' when any row would be rejected."""

    def __init__(self, violations: int, staging: str):
        super().__init__(f"{violations} rows violate the star's constraints; nothing was written")
        self.violations = violations
        self.staging = staging


@dataclass
class LoadReport:
    """What one load staged, validated and committed."""

    staging: str
    counts: dict[str, int] = field(default_factory=dict)
    violations: int = 0
    committed: list[str] = field(default_factory=list)

    def audit_rows(self) -> list[tuple[str, int]]:
        return [(m, int(self.counts.get(m, 0))) for m in LOAD_AUDIT_METRICS]


def _as_table(df: DataFrame, name: str) -> DataFrame:
    schema = TABLE_SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _write_parts(df: DataFrame, name: str, path: str, part: list[str]) -> None:
    """Write a table's rows, in a folder for each value of the `part` column if there is one."""
    schema = TABLE_SCHEMAS[name]
    rows = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields] + part)
    rows.write.partitionBy(*part).parquet(path) if part else rows.write.parquet(path)


def _write_observed(df: DataFrame, path: str, *metrics) -> dict:
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows"), *metrics).write.parquet(path)
    return {k: int(v or 0) for k, v in obs.get.items()}


def stage_table(df: DataFrame, name: str, path: str) -> int:
    """Write rows to `path` in a table's layout; return how many."""
    return _write_observed(_as_table(df, name), path)["rows"]


def _stage(spark: SparkSession, df: DataFrame, path: str, *metrics) -> tuple[DataFrame, dict]:
    """Write `df` to `path`, return it read back under its own schema (no
    schema inference) and the observed metrics."""
    observed = _write_observed(df, path, *metrics)
    return spark.read.schema(df.schema).parquet(path), observed


def _anti_null_safe(df: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(stored[k])
        cond = c if cond is None else cond & c
    return df.join(stored, cond, "left_anti")


# Columns of the clean inputs that the star is built from.
USER_INPUT = ["id", "firstName", "lastName", "age", "gender", "city", "state", "country", "_seq"]
PRODUCT_INPUT = ["id", "title", "price", "rating", "brand", "_seq"]
CART_INPUT = ["id", "userId", "products", "transaction_date", "_seq"]

LONGEST_GAP = 31
"""Days without sales of a batch up to which the stored fact is read in one range."""


def _id_ranges(ids: list[int]) -> Column:
    """A filter for stored sales on these dates, as ranges that the Parquet reader can skip row groups by."""
    ranges: list[list[int]] = []
    for time_id in sorted(ids):
        if ranges and time_id - ranges[-1][1] <= LONGEST_GAP:
            ranges[-1][1] = time_id
        else:
            ranges.append([time_id, time_id])
    return reduce(or_, (F.col("time_id").between(*r) for r in ranges), F.lit(False))


def first_new_sales(warehouse: Warehouse, tagged: DataFrame, time_map: DataFrame, *kept: str) -> DataFrame:
    """The first accepted line for each buyer, product and day without a stored sale.

    `tagged` has cart lines with their quarantine reason, null if accepted, and is
    read twice; `time_map` has the time_id of each date.
    """
    accepted = (
        tagged.filter(F.col("reason").isNull())
        .join(F.broadcast(time_map), "date")
        .withColumn("user_id", F.col("user_id").cast("int"))
        .withColumn("product_id", F.col("product_id").cast("int"))
    )
    stored_fact = warehouse.read("fact_sales").select(*GRAIN)
    if warehouse.exists("fact_sales"):
        # Only stored sales on these dates can conflict; their number is bounded by the calendar.
        dates = tagged.select("date").distinct().join(F.broadcast(time_map), "date").select("time_id").collect()
        stored_fact = stored_fact.filter(_id_ranges([r.time_id for r in dates]))
    return ops.keep_first_sales(accepted, GRAIN, *kept).join(stored_fact, GRAIN, "left_anti")


@dataclass(frozen=True)
class Batches:
    """How a load's sales are committed in parts.

    `column` of the clean carts names the part each cart belongs to. After the
    sales and rejects of a part are in the tables, `record` is called with it.
    """

    column: str
    order: list
    record: Callable[[Any], None]


def load_star(
    spark: SparkSession,
    warehouse: Warehouse,
    clean_users: DataFrame,
    clean_products: DataFrame,
    clean_carts: DataFrame,
    on_violation: str = "quarantine",
    stage_inputs: bool | tuple[str, ...] = True,
    stop_after: str | None = None,
    dimensions: bool = True,
    batches: Batches | None = None,
) -> LoadReport:
    """Load clean data into the warehouse's star.

    `stage_inputs` writes the columns the load needs of the clean inputs under
    the run's staging folder first, so that its passes read files instead of
    repeating the cleaning; pass False when the inputs already are plain scans of
    written data, or name the inputs to stage, for example `("carts",)`.
    `stop_after="dimensions"` ends the commit phase after the dimensions, as a
    crash before the fact would. `dimensions=False` skips the user and product
    deltas, for carts loaded after the dimensions; users and products are not read then. `batches` commits the sales in
    parts.
    """
    if on_violation not in ON_VIOLATION:
        raise ValueError(f"on_violation must be one of {ON_VIOLATION}")
    warehouse.finish_exchanges()
    stage = warehouse.new_staging_dir()
    report = LoadReport(staging=stage)
    counts = report.counts
    load_id = stage.rsplit("/", 1)[-1]
    paths = {t: f"{stage}/{t}" for t in (*TABLE_SCHEMAS, "tagged_lines", "new_sales")}
    part = [batches.column] if batches else []

    if stage_inputs is True:
        stage_inputs = ("users", "products", "carts")
    staged_inputs = set(stage_inputs or ())

    def staged(name: str, df: DataFrame, columns: list[str]) -> DataFrame:
        df = df.select(*columns)
        return _stage(spark, df, f"{stage}/input_{name}")[0] if name in staged_inputs else df

    clean_users, clean_products, clean_carts = run_concurrently(
        lambda: staged("users", clean_users, USER_INPUT),
        lambda: staged("products", clean_products, PRODUCT_INPUT),
        lambda: staged("carts", clean_carts, CART_INPUT + part),
    )
    stored = warehouse.star()

    def write_table(df: DataFrame, name: str) -> Callable[[], int]:
        return lambda: stage_table(df, name, paths[name])

    def write_time() -> int:
        new_dates = ops.observed_dates(clean_carts).join(stored["dim_time"].select("date"), "date", "left_anti")
        return write_table(ops.time_rows(new_dates, warehouse.max_id("dim_time", "time_id")), "dim_time")()

    # Dimension deltas, the rows that do not fit the warehouse, and the buyers
    # and products whose lines need spreading.
    dim_rejects = ops.dimension_rejects(clean_users, clean_products)
    new_rejects = _anti_null_safe(
        dim_rejects.withColumn("load_id", F.lit(load_id)), warehouse.read("rejected_dimension_rows"), ["entity", "source_seq"]
    )
    users_delta = ops.user_dimension_rows(clean_users).join(stored["dim_users"].select("user_id"), "user_id", "left_anti")
    products_delta = ops.product_dimension_rows(clean_products).join(
        stored["dim_products"].select("product_id"), "product_id", "left_anti"
    )
    lines_only = clean_carts.select(F.explode("products.id").alias("product_id"))
    jobs = [write_time, lambda: frequent_keys(clean_carts, "userId"), lambda: frequent_keys(lines_only, "product_id")]
    if dimensions:
        jobs += [
            write_table(users_delta, "dim_users"),
            write_table(products_delta, "dim_products"),
            write_table(new_rejects, "rejected_dimension_rows"),
            dim_rejects.count,
        ]
    counts["dates_inserted"], busy_buyers, busy_products, *of_dimensions = run_concurrently(*jobs)
    counts["users_inserted"], counts["products_inserted"], _, dimension_violations = of_dimensions or (0, 0, 0, 0)

    def keys_of(name: str, key: str) -> DataFrame:
        """Keys of the stored dimension and of this load's delta."""
        keys = stored[name].select(key)
        return keys.unionByName(spark.read.schema(TABLE_SCHEMAS[name]).parquet(paths[name]).select(key)) if dimensions else keys

    staged_time = spark.read.schema(TABLE_SCHEMAS["dim_time"]).parquet(paths["dim_time"])
    time_map = stored["dim_time"].select("time_id", "date").unionByName(staged_time.select("time_id", "date"))

    # Buyers are looked up once per cart, products once per line. Every line's
    # outcome is staged once; rejects and sales both read it.
    buyers = ops.known_buyers(keys_of("dim_users", "user_id"), clean_users if dimensions else None)
    carts = spread_left_join(clean_carts, buyers, "userId", busy_buyers)
    lines = ops.cart_sale_lines(carts, "_known_user", "_clean_user", *part)
    first_line = F.coalesce("line_no", F.lit(0)) == 0  # every cart has one, if only an empty one
    tagged, of_lines = _stage(
        spark,
        ops.tag_sale_lines(lines, keys_of("dim_products", "product_id"), busy_products),
        paths["tagged_lines"],
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason") == "no_lines").alias("empty"),
        F.count_if(F.col("reason").isNotNull()).alias("refused"),
        F.count_if(first_line).alias("carts"),
        F.count_if(first_line & F.col("_clean_user").isNull()).alias("without_user"),
        F.min("cart_seq").alias("lowest"),
        F.max("cart_seq").alias("highest"),
    )
    counts["carts_clean"], counts["carts_without_user"] = of_lines["carts"], of_lines["without_user"]
    counts["empty_carts"] = of_lines["empty"]
    counts["lines_offered"] = of_lines["rows"] - of_lines["empty"]
    counts["lines_rejected"] = of_lines["refused"] - of_lines["empty"]
    # Only rejects of these carts can be stored already.
    stored_rejects = warehouse.read("rejected_lines").where(F.col("cart_seq").between(of_lines["lowest"], of_lines["highest"]))
    line_rejects = _anti_null_safe(
        ops.rejected_lines(tagged, *part).withColumn("load_id", F.lit(load_id)), stored_rejects, ["cart_seq", "line_no"]
    )

    new_sales = first_new_sales(warehouse, tagged, time_map, *part)

    def write_sales() -> dict[str, int]:
        """Stage the new sales, then number them without gaps from the written files."""
        kept = new_sales.select(*GRAIN, "unit_price", "quantity", "cart_seq", "price_defaulted", *part)
        if batches:
            kept = kept.hint("rebalance", *part)
        kept = kept.sortWithinPartitions(*part, "time_id", "user_id")
        written, observed = _stage(spark, kept, paths["new_sales"], F.count_if("price_defaulted").alias("defaulted"))
        numbered = ops.with_row_ids(written, "sale_id", warehouse.max_id("fact_sales", "sale_id"))
        _write_parts(numbered, "fact_sales", paths["fact_sales"], part)
        return observed

    sales, _ = run_concurrently(write_sales, lambda: _write_parts(line_rejects, "rejected_lines", paths["rejected_lines"], part))
    counts["sales_inserted"], counts["lines_price_defaulted"] = sales["rows"], sales["defaulted"]
    counts["lines_duplicate_grain"] = of_lines["accepted"] - counts["sales_inserted"]

    report.violations = int(dimension_violations + of_lines["refused"])
    log.info("staged load %s: %s, %d violations", stage, counts, report.violations)
    # The staged inputs and line outcomes are no longer read; drop the
    # copies this load made (the deltas and rejects stay until committed).
    warehouse.discard_staged(stage, [f"input_{e}" for e in sorted(staged_inputs)] + ["tagged_lines", "new_sales"])
    if on_violation == "fail" and report.violations:
        # Nothing will be committed; keep only the staged rejects to inspect.
        warehouse.discard_staged(stage, ["dim_users", "dim_products", "dim_time", "fact_sales"])
        raise StarLoadViolation(report.violations, stage)

    # Commit phase: dimensions first, then the fact.
    for name in ("dim_users", "dim_products", "dim_time", "rejected_dimension_rows"):
        warehouse.commit_staged(name, paths[name])
        report.committed.append(name)
    if stop_after == "dimensions":
        return report
    if counts["sales_inserted"]:
        # Recorded before the commit: a crash in between leaves a gap in the
        # ids, never a repeat.
        warehouse.record_id_mark("fact_sales", "sale_id", warehouse.max_id("fact_sales", "sale_id") + counts["sales_inserted"])
    files = {name: warehouse.staged_files(paths[name]) for name in ("fact_sales", "rejected_lines")}
    for value in batches.order if batches else [None]:
        for name, listed in files.items():
            warehouse.commit_staged(name, paths[name], listed, f"{batches.column}={value}" if batches else "")
        if batches:
            batches.record(value)
    report.committed += ["fact_sales", "rejected_lines"]
    audit = spark.createDataFrame(report.audit_rows(), "metric string, value bigint").withColumn(
        "staging", F.lit(stage)
    )
    audit.coalesce(1).write.mode("append").parquet(warehouse.table_path("load_audit"))
    report.committed.append("load_audit")
    warehouse.refresh()
    return report


def fact_with_dates(warehouse: Warehouse) -> DataFrame:
    """The stored fact with each sale's date in place of its time_id."""
    fact = warehouse.read("fact_sales")
    time = warehouse.read("dim_time").select("time_id", "date")
    return fact.join(F.broadcast(time), "time_id", "left").select(
        "user_id", "product_id", "date", "unit_price", "quantity"
    )
