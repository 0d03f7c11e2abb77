"""Streaming cart load and streaming daily revenue.

`start_cart_load` reads landed raw carts as a file stream and, for every
micro-batch, cleans the carts and loads them into the star with the batch
load's quarantine and keep-first rules. A micro-batch takes all files that have
landed, so their order does not matter; files that land later hold later carts. Progress is kept
in the stream's checkpoint; each committed micro-batch is also recorded in
the warehouse, and because every load only inserts missing keys, a replayed
micro-batch after a restart inserts nothing. Lateness drops nothing: a cart
that arrives days after its purchase is loaded like any other.

`start_daily_revenue` keeps revenue and units per purchase day with a
stateful streaming aggregation over the fact's files. The state is one row
per day, bounded by the calendar, and no day is ever closed, so late sales
update their day whenever they arrive. Every micro-batch writes a snapshot into
a folder of its own, a repeated one into another, and readers take the newest
that is complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstar.operators.carts import minimum_quantities
from shopstar.plans import cleaning
from shopstar.plans.load import load_star
from shopstar.plans.warehouse import Warehouse, path_exists
from shopstar.schemas import FACT_SALES, RAW_CARTS, RAW_PRODUCTS, RAW_USERS

STREAM_LOG = "cart_stream_batches"


def _stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file source watches a folder: a single landed file is watched
    through its folder with a file-name filter."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return p.getParent().toString(), p.getName()
    return path, None


def start_cart_load(
    spark: SparkSession,
    warehouse: Warehouse,
    carts_path: str,
    raw_products: DataFrame,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming cart load. Dimensions must already be loaded.

    The catalog's minimum quantities are worked out once, before the stream starts.
    """
    minimums = f"{warehouse.new_staging_dir()}/minimums"
    minimum_quantities(raw_products).select(
        F.col("product_id").alias("id"), F.col("minimum").alias("minimumOrderQuantity")
    ).write.parquet(minimums)
    catalog = spark.read.schema("id bigint, minimumOrderQuantity bigint").parquet(minimums)
    no_users = spark.createDataFrame([], RAW_USERS).withColumns({c: F.lit("") for c in ("city", "state", "country")})
    no_products = spark.createDataFrame([], RAW_PRODUCTS)
    folder, glob = _stream_location(spark, carts_path)
    reader = spark.readStream.schema(RAW_CARTS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    stream = reader.parquet(folder)

    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        report = load_star(
            spark,
            warehouse,
            no_users,
            no_products,
            cleaning.clean_carts(batch, catalog),
            stage_inputs=("carts",),
            dimensions=False,
        )
        spark.createDataFrame([(epoch_id, report.staging)], "epoch bigint, staging string").write.mode(
            "append"
        ).parquet(warehouse.table_path(STREAM_LOG))

    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_daily_revenue(
    spark: SparkSession,
    warehouse: Warehouse,
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the per-day revenue aggregation over the fact's files."""
    sales = spark.readStream.schema(FACT_SALES).parquet(warehouse.table_path("fact_sales"))
    per_day = sales.groupBy("time_id").agg(
        F.sum(F.col("unit_price") * F.col("quantity")).cast("decimal(31,2)").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
    )

    def snapshot(batch: DataFrame, epoch_id: int) -> None:
        # A shuffle, not coalesce: one task would hold the aggregation memory of every state partition.
        batch.repartition(1).write.parquet(f"{output}/epoch={epoch_id:012d}/{uuid.uuid4().hex}")

    writer = (
        per_day.writeStream.outputMode("complete")
        .foreachBatch(snapshot)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_daily_revenue(spark: SparkSession, warehouse: Warehouse, output: str) -> DataFrame:
    """The newest snapshot of per-day revenue, with each day's date."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(output)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not path_exists(spark, output):
        return spark.createDataFrame([], "date date, revenue decimal(31,2), units bigint")
    complete = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{output}/epoch=*/*/_SUCCESS"))
    snapshots = sorted(status.getPath().getParent().toString() for status in complete)
    if not snapshots:
        return spark.createDataFrame([], "date date, revenue decimal(31,2), units bigint")
    latest = spark.read.parquet(snapshots[-1])
    time = warehouse.read("dim_time").select("time_id", "date")
    return latest.join(F.broadcast(time), "time_id").select("date", "revenue", "units")
