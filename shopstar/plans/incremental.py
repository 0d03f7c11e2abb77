"""Loading carts into the star one arrival day at a time, resumably.

The arrival day (UTC calendar day of `_ingested_at`) is the unit of commit. The
whole backlog is cleaned and staged in one pass, with its sales and rejects
in a folder for each day; days are then committed in order by moving their
files, and each is recorded once its sales are in place. So a run that stops
keeps every day it has recorded, and the next one goes on with the day after.

The days' small files are merged at the end.

Carts are numbered by arrival, and each record keeps its day's highest `_seq`.
Only carts beyond the highest one recorded are read, so carts that arrive late
on a recorded day are loaded as well.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.plans import cleaning
from shopstar.plans.load import Batches, load_star
from shopstar.plans.warehouse import Warehouse
from shopstar.session import ensure_utc

BATCH_LOG = "cart_batches"
BATCH_LOG_SCHEMA = "day date, highest_seq bigint"


def arrival_day() -> Column:
    return F.to_date(F.col("_ingested_at"))


def committed_days(warehouse: Warehouse) -> DataFrame:
    """(day, highest_seq) of every committed batch."""
    if not warehouse.exists(BATCH_LOG):
        return warehouse.spark.createDataFrame([], BATCH_LOG_SCHEMA)
    return warehouse.spark.read.schema(BATCH_LOG_SCHEMA).json(warehouse.table_path(BATCH_LOG))


def load_carts_incrementally(
    spark: SparkSession,
    warehouse: Warehouse,
    raw_users: DataFrame,
    raw_products: DataFrame,
    raw_carts: DataFrame,
    max_days: int | None = None,
) -> list[dt.date]:
    """Load the carts that have arrived since the last committed day; return the days committed.

    Dimensions are loaded first (insert-only, so a restart adds nothing).
    `max_days` leaves later days to the next run.
    """
    ensure_utc(spark)
    highest = committed_days(warehouse).agg(F.max("highest_seq")).first()[0]
    pending = raw_carts if highest is None else raw_carts.where(F.col("_seq") > highest)
    # One row per calendar day.
    days = pending.groupBy(arrival_day().alias("day")).agg(F.max("_seq").alias("highest_seq")).orderBy("day").collect()[:max_days]
    last_of = {row.day: row.highest_seq for row in days}
    if max_days is not None:
        pending = pending.where(F.col("_seq") <= max(last_of.values(), default=0))

    def record(day: dt.date) -> None:
        line = json.dumps({"day": str(day), "highest_seq": last_of[day]})
        warehouse.write_note(BATCH_LOG, f"{day}-{last_of[day]}.json", line)

    load_star(
        spark,
        warehouse,
        cleaning.clean_users(raw_users),
        cleaning.clean_products(raw_products),
        cleaning.clean_carts(pending, raw_products).withColumn("arrival_day", arrival_day()),
        batches=Batches("arrival_day", list(last_of), record),
    )
    # Each day came as files of its own.
    warehouse.compact("fact_sales", ["time_id", "user_id"])
    warehouse.compact("rejected_lines", ["cart_seq"])
    return list(last_of)
