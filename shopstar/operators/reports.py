"""The revenue reports over the star, and the views that publish them.

Revenue is the sum of unit_price x quantity over fact rows; the catalog
price, discounts and cart totals play no part. Each report is defined once, as
the dimensions it looks up and the attributes and measures it shows; the
DataFrames and the published views come from the same statement. It sums the
fact by its keys first and looks dimensions up one by one, summing again after
each, so a join sees one row per key instead of one row per sale. Sales whose
dimension row is missing land in the all-null group.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions.labels import MONTH_NAMES
from shopstar.operators.skew import frequent_keys, spread_left_join
from shopstar.operators.star import with_row_ids
from shopstar.session import run_concurrently, shared_dir

REVENUE_TYPE = "decimal(31,2)"


def amount() -> Column:
    return F.col("unit_price") * F.col("quantity")


REVENUE = ("unit_price * quantity", REVENUE_TYPE)
UNITS = ("quantity", "bigint")
"""What a measure adds up over sales, and the type of its total."""

MONTH_LABELS = "map(" + ", ".join(f"{i}, '{n}'" for i, n in enumerate(MONTH_NAMES, start=1)) + ")"


@dataclass(frozen=True)
class Report:
    """A published report. Rows are sorted by the first measure, highest first, then by the attributes."""

    view: str
    name: str
    lookups: dict[str, tuple[str, tuple[str, ...]]]
    """For each key of the fact, in the order of lookup: the dimension and the attributes taken from it."""
    attributes: tuple[str, ...]
    measures: dict[str, tuple[str, str]]
    labels: dict[str, str] | None = None
    """What is shown for an attribute instead of its value."""

    @property
    def measure(self) -> str:
        return next(iter(self.measures))

    @property
    def revenue(self) -> str:
        """The measure that holds revenue."""
        return next(name for name, what in self.measures.items() if what == REVENUE)

    def sql(self, tables: dict[str, str]) -> str:
        """The report as a statement over the star tables, called as `tables` says."""
        open_keys, held = list(self.lookups), []
        totals = ", ".join(f"SUM({what}) AS {name}" for name, (what, _) in self.measures.items())
        rows = f"SELECT {', '.join(open_keys)}, {totals} FROM {tables['fact_sales']} GROUP BY ALL"
        totals = ", ".join(f"SUM(summed.{name}) AS {name}" for name in self.measures)
        for key, (dimension, attributes) in self.lookups.items():
            open_keys.remove(key)
            kept = [f"summed.{c}" for c in open_keys + held] + [f"found.{c}" for c in attributes]
            rows = (
                f"SELECT {', '.join(kept)}, {totals} FROM ({rows}) AS summed"
                f" LEFT JOIN {tables[dimension]} AS found ON summed.{key} = found.{key} GROUP BY ALL"
            )
            held += attributes
        labels = self.labels or {}
        shown = [f"{labels[c]} AS {c}" if c in labels else c for c in self.attributes]
        shown += [f"CAST({name} AS {kind}) AS {name}" for name, (_, kind) in self.measures.items()]
        return f"SELECT {', '.join(shown)} FROM ({rows}) ORDER BY {self.measure} DESC NULLS FIRST, {', '.join(self.attributes)}"

    def frame(self, star: dict[str, DataFrame]) -> DataFrame:
        """The report over star tables given as DataFrames by name."""
        return star["fact_sales"].sparkSession.sql(self.sql({name: f"{{{name}}}" for name in star}), **star)


REPORTS = [
    Report(
        "vw_revenue_by_location", "revenue_by_location",
        {"user_id": ("dim_users", ("city", "state", "country"))},
        ("city", "state", "country"), {"revenue_total": REVENUE},
    ),
    Report(
        "vw_top_selling_product", "revenue_by_product",
        {"product_id": ("dim_products", ("product_id", "title", "brand"))},
        ("product_id", "title", "brand"), {"revenue": REVENUE},
    ),
    Report(
        "vw_top_brand_selling_state", "revenue_by_brand_state",
        {"product_id": ("dim_products", ("brand",)), "user_id": ("dim_users", ("state",))},
        ("brand", "state"), {"revenue": REVENUE},
    ),
    Report(
        "vw_rating_sales", "rating_sales",
        {"product_id": ("dim_products", ("product_id", "title", "brand", "rating"))},
        ("product_id", "title", "brand", "rating"), {"total_units_sold": UNITS, "revenue_total": REVENUE},
    ),
    Report(
        "vw_top_selling_months", "revenue_by_month",
        {"time_id": ("dim_time", ("month",))},
        ("month",), {"revenue": REVENUE}, {"month": f"try_element_at({MONTH_LABELS}, month)"},
    ),
]


def all_reports(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five reports by name, over star tables keyed by table name."""
    return {report.name: report.frame(star) for report in REPORTS}


def best_brand_per_state(by_brand_state: DataFrame) -> DataFrame:
    """For each state (null is one state), every brand with the top revenue."""
    best = by_brand_state.groupBy("state").agg(F.max("revenue").alias("_best"))
    joined = by_brand_state.alias("r").join(
        best.alias("b"), F.col("r.state").eqNullSafe(F.col("b.state")), "inner"
    )
    return joined.filter(F.col("r.revenue") == F.col("b._best")).select(
        F.col("r.state").alias("state"), F.col("r.brand").alias("brand"), F.col("r.revenue").alias("revenue")
    )


def top_selling_products(by_product: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the highest revenue, ranked 1..n (ties by id).

    `limit` after `orderBy` plans as a per-partition top-n merged once, so
    only n rows per partition ever move.
    """
    top = by_product.orderBy(F.col("revenue").desc_nulls_first(), F.col("product_id").asc_nulls_first()).limit(n)
    w = Window.orderBy(F.col("revenue").desc_nulls_first(), F.col("product_id").asc_nulls_first())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "product_id", "title", "brand", "revenue"
    )


def approx_distinct_buyers_by_month(fact: DataFrame, dim_time: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per (year, month) of sale.

    Sketches merge on the map side, so the cost does not depend on how many
    sales a buyer or a month has. The date dimension is bounded by the
    calendar and broadcast.
    """
    dated = fact.select("time_id", "user_id").join(
        F.broadcast(dim_time.select("time_id", "year", "month")), "time_id"
    )
    return dated.groupBy("year", "month").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("buyers")
    )


def star_join(star: dict[str, DataFrame]) -> DataFrame:
    """Every sale widened with buyer location, product attributes and date parts.

    Sales of buyers and products that have many are spread over several tasks
    (see `operators.skew`); the date dimension is bounded by the calendar.
    """
    fact = star["fact_sales"]
    users = star["dim_users"].select("user_id", "city", "state", "country")
    products = star["dim_products"].select(
        "product_id", F.col("product_id").alias("_dim_pid"), "title", "brand", "rating"
    )
    time = star["dim_time"].select("time_id", "date", "year", "month")
    widened = spread_left_join(spread_left_join(fact, users, "user_id"), products, "product_id", frequent_keys(fact, "product_id"))
    return widened.join(F.broadcast(time), "time_id", "left").select(
        "user_id", F.col("_dim_pid").alias("product_id"), "date", "city", "state", "country",
        "title", "brand", "rating", "year", "month", "unit_price", "quantity",
        amount().alias("amount"),
    )


def number_rows(sorted_df: DataFrame, column: str) -> DataFrame:
    """Add 1-based positions to a globally sorted DataFrame without one-task windows.

    The sorted rows are checkpointed (reliable storage, lineage cut), so the
    partitions keep their order and content; positions are then numbered
    with per-partition counts and offsets.
    """
    shared_dir(sorted_df.sparkSession)
    return with_row_ids(sorted_df.checkpoint(eager=True), column, 0)


def ordered_reports(star: dict[str, DataFrame]) -> DataFrame:
    """Every report row with its 1-based place in the report's full order.

    Each report is range-partitioned on its sort order and sorted within
    partitions, so the ordering is distributed; no limit is applied. The
    reports are computed side by side.
    """

    def numbered(report: Report) -> DataFrame:
        order = [F.col(report.measure).desc_nulls_first(), *[F.col(k).asc_nulls_first() for k in report.attributes]]
        rows = report.frame(star).repartitionByRange(*order).sortWithinPartitions(*order)
        return number_rows(rows, "position").select(
            F.lit(report.name).alias("report"),
            F.col("position").cast("int").alias("position"),
            F.col(report.measure).cast(REVENUE_TYPE).alias("measure"),
        )

    parts = run_concurrently(*(partial(numbered, report) for report in REPORTS))
    return reduce(DataFrame.unionByName, parts)
