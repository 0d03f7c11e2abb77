"""Turning quarantined cart lines into sales once what they lacked has arrived.

A load quarantines lines whose buyer or product the star does not know. When the
missing accounts or products are loaded later, `replay_quarantine` judges the
stored lines anew by the load's own rules, without the carts they came from. Lines
that are now accepted become sales and leave the quarantine in one exchange of
files, so a replay that is stopped can be run again.
"""

from __future__ import annotations

import logging

from pyspark.sql import functions as F

from shopstar.operators import star as ops
from shopstar.operators.skew import spread_left_join
from shopstar.plans.load import GRAIN, first_new_sales, stage_table
from shopstar.plans.warehouse import Warehouse

log = logging.getLogger(__name__)


def replay_quarantine(warehouse: Warehouse) -> dict[str, int]:
    """Load every quarantined line that the star's rules now accept.

    Of several lines for one buyer, product and day the first becomes the sale,
    unless a sale is stored already; the others are discarded as a load would. Lines
    that still break a rule stay, with the reason that now comes first. Only the
    quarantine's files that hold a changed line are replaced. Returns how many
    lines were accepted and how many sales were inserted.
    """
    spark = warehouse.spark
    warehouse.finish_exchanges()
    if not warehouse.exists("rejected_lines"):
        return {"lines_accepted": 0, "sales_inserted": 0}
    stage = warehouse.new_staging_dir()
    run = stage.rsplit("/", 1)[-1]
    lines = warehouse.read("rejected_lines").withColumnsRenamed({"reason": "_old_reason"}).withColumn("_file", F.col("_metadata.file_name"))
    buyers = ops.known_buyers(warehouse.read("dim_users").select("user_id"), None).drop("_clean_user").withColumnRenamed("userId", "user_id")
    judged = ops.tag_sale_lines(spread_left_join(lines, buyers, "user_id"), warehouse.read("dim_products").select("product_id"))
    judged.write.parquet(f"{stage}/judged")
    judged = spark.read.schema(judged.schema).parquet(f"{stage}/judged")

    changed = judged.where(~F.col("reason").eqNullSafe(F.col("_old_reason")))
    files = [r["_file"] for r in changed.select("_file").distinct().collect()]  # one short name per file
    accepted = changed.where("reason is null")
    counts = {"lines_accepted": accepted.count(), "sales_inserted": 0}
    if files:
        added = {"rejected_lines": f"{stage}/rejected_lines"}
        remaining = judged.where(F.col("reason").isNotNull()).join(F.broadcast(changed.select("_file").distinct()), "_file", "left_semi")
        stage_table(remaining, "rejected_lines", added["rejected_lines"])
        if counts["lines_accepted"]:
            time_map = warehouse.read("dim_time").select("time_id", "date")
            sales = first_new_sales(warehouse, accepted, time_map).select(*GRAIN, "unit_price", "quantity", "cart_seq")
            sales.sortWithinPartitions("time_id", "user_id").write.parquet(f"{stage}/new_sales")
            written = spark.read.schema(sales.schema).parquet(f"{stage}/new_sales")
            highest = warehouse.max_id("fact_sales", "sale_id")
            added["fact_sales"] = f"{stage}/fact_sales"
            counts["sales_inserted"] = stage_table(ops.with_row_ids(written, "sale_id", highest), "fact_sales", added["fact_sales"])
            warehouse.record_id_mark("fact_sales", "sale_id", highest + counts["sales_inserted"])
        warehouse.exchange(run, added, {"rejected_lines": files})
    warehouse.discard_staged(stage, ["judged", "new_sales"])
    log.info("replayed the quarantine: %s", counts)
    return counts
