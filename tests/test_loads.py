"""Properties of the star load over the given tables: reruns, restarts,
streams and repartitioning change nothing."""

import contextlib
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from shopstar import queries as q
from shopstar.plans import cleaning, jobs
from shopstar.plans.incremental import committed_days, load_carts_incrementally
from shopstar.plans.load import CART_INPUT, StarLoadViolation, fact_with_dates, load_star
from shopstar.plans.warehouse import STAR_TABLES, Warehouse
from shopstar.sources.collections import raw_carts, raw_products, raw_users
from shopstar.streaming import carts as cart_stream


def bag(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def batch_fact(spark, small):
    wh, _ = q.fresh_star(spark, small)
    return bag(fact_with_dates(wh))


def clean_inputs(spark, folder):
    return (
        cleaning.clean_users(raw_users(spark, folder)),
        cleaning.clean_products(raw_products(spark, folder)),
        cleaning.clean_carts(raw_carts(spark, folder), raw_products(spark, folder)),
    )


def test_reload_inserts_nothing_and_keeps_ids(spark, small):
    wh = Warehouse.fresh(spark)
    users, products, carts = clean_inputs(spark, small)
    load_star(spark, wh, users, products, carts)
    before = {t: bag(wh.read(t)) for t in STAR_TABLES}
    report = load_star(spark, wh, users, products, carts)
    assert {t: bag(wh.read(t)) for t in STAR_TABLES} == before
    assert report.counts["sales_inserted"] == 0 and report.counts["dates_inserted"] == 0
    checks = {r.check_name: r.violations for r in jobs.star_integrity_check(wh).collect()}
    assert set(checks.values()) == {0}


def test_resume_after_dimensions_completes_the_fact(spark, small, batch_fact):
    wh = Warehouse.fresh(spark)
    users, products, carts = clean_inputs(spark, small)
    first = load_star(spark, wh, users, products, carts, stop_after="dimensions")
    assert not wh.exists("fact_sales")
    time_ids = bag(wh.read("dim_time"))
    load_star(spark, wh, users, products, carts)
    assert bag(wh.read("dim_time")) == time_ids
    assert bag(fact_with_dates(wh)) == batch_fact
    assert first.counts["users_inserted"] == wh.read("dim_users").count()


def test_incremental_load_resumes_and_matches(spark, small, batch_fact):
    wh = Warehouse.fresh(spark)
    args = (raw_users(spark, small), raw_products(spark, small), raw_carts(spark, small))
    done = load_carts_incrementally(spark, wh, *args, max_days=200)
    assert committed_days(wh).count() == len(done) > 0
    first_ids = {r.sale_id for r in wh.read("fact_sales").select("sale_id").collect()}
    rest = load_carts_incrementally(spark, wh, *args)
    later_ids = {r.sale_id for r in wh.read("fact_sales").select("sale_id").collect()} - first_ids
    assert later_ids and min(later_ids) > max(first_ids)
    assert wh.read("fact_sales").select("sale_id").distinct().count() == wh.read("fact_sales").count()
    assert not set(done) & set(rest)
    assert bag(fact_with_dates(wh)) == batch_fact
    assert load_carts_incrementally(spark, wh, *args) == []


def test_incremental_load_keeps_the_days_before_a_crash(spark, small, batch_fact, monkeypatch):
    wh = Warehouse.fresh(spark)
    args = (raw_users(spark, small), raw_products(spark, small), raw_carts(spark, small))
    write = Warehouse.write_note

    def crash(self, folder, name, text):
        if self.exists(folder) and committed_days(self).count() == 5:
            raise OSError("made up for the test")
        write(self, folder, name, text)

    monkeypatch.setattr(Warehouse, "write_note", crash)
    with pytest.raises(OSError):
        load_carts_incrementally(spark, wh, *args)
    monkeypatch.undo()
    kept = {r.day for r in committed_days(wh).collect()}
    assert len(kept) == 5
    rest = load_carts_incrementally(spark, wh, *args)
    assert min(rest) > max(kept)
    assert bag(fact_with_dates(wh)) == batch_fact


def test_carts_that_land_late_on_a_recorded_day_are_loaded(spark, small, batch_fact):
    wh = Warehouse.fresh(spark)
    users, products, carts = raw_users(spark, small), raw_products(spark, small), raw_carts(spark, small)
    middle = carts.approxQuantile("_seq", [0.5], 0.0)[0]
    last_day = carts.where(F.col("_seq") <= middle).agg(F.max("_ingested_at")).first()[0]
    # The rest of the carts arrives on the last day that the first run has recorded.
    late = carts.withColumn("_ingested_at", F.when(F.col("_seq") > middle, F.lit(last_day)).otherwise(F.col("_ingested_at")))
    load_carts_incrementally(spark, wh, users, products, carts.where(F.col("_seq") <= middle))
    assert load_carts_incrementally(spark, wh, users, products, late) == [last_day.date()]
    assert bag(fact_with_dates(wh)) == batch_fact


def test_sale_ids_have_no_gaps(spark, small):
    wh, _ = q.fresh_star(spark, small)
    lowest, highest, n = wh.read("fact_sales").agg(F.min("sale_id"), F.max("sale_id"), F.count("*")).first()
    assert (lowest, highest) == (1, n)


def test_numbers_beyond_the_warehouse_types_are_quarantined(spark, small):
    wh = Warehouse.fresh(spark)
    users, products, carts = clean_inputs(spark, small)
    first = carts.where("size(products) > 0").orderBy("_seq").first()
    huge = F.transform("products", lambda line: line.withField("quantity", F.lit(2**40)))
    carts = carts.withColumn("products", F.when(F.col("_seq") == first["_seq"], huge).otherwise(F.col("products")))
    users = users.withColumn("id", F.when(F.col("id") == 2, F.lit(2**40)).otherwise(F.col("id")))
    load_star(spark, wh, users, products, carts)
    reasons = {r.reason for r in wh.read("rejected_lines").where(F.col("cart_seq") == first["_seq"]).collect()}
    assert reasons <= {"quantity_out_of_range", "unknown_product", "unknown_user"}
    assert {r.column_name for r in wh.read("rejected_dimension_rows").where("reason = 'out_of_range' and entity = 'users'").collect()} <= {"user_id"}


def test_streaming_load_matches_batch_and_survives_restart(spark, small, batch_fact):
    assert bag(q.streaming_cart_load(spark, small)) == batch_fact


def test_streaming_daily_revenue_matches_fact(spark, small):
    daily = {r.date: (r.revenue, r.units) for r in q.streaming_daily_revenue(spark, small).collect()}
    wh, _ = q.fresh_star(spark, small)
    want = {
        r.date: (r.revenue, r.units)
        for r in fact_with_dates(wh).groupBy("date").agg(
            F.sum(F.col("unit_price") * F.col("quantity")).cast("decimal(31,2)").alias("revenue"),
            F.sum("quantity").alias("units"),
        ).collect()
    }
    assert daily == want


def test_repartitioned_input_gives_same_star(spark, small, batch_fact):
    wh = Warehouse.fresh(spark)
    users, products, carts = clean_inputs(spark, small)
    load_star(spark, wh, users.repartition(5), products.repartition(3), carts.repartition(7))
    assert bag(fact_with_dates(wh)) == batch_fact


def test_audits_balance(spark, small):
    run = q.run_end_to_end(spark, small)
    counts = run.load.counts
    assert counts["lines_offered"] == counts["lines_rejected"] + counts["lines_duplicate_grain"] + counts["sales_inserted"]
    assert counts["sales_inserted"] == run.warehouse.read("fact_sales").count()
    assert all(r.passed for r in jobs.report_reconciliation(spark, run).collect())
    revenues = {r.revenue for r in run.summary.collect()}
    assert len(revenues) == 1


def test_fail_mode_leaves_stored_star_unchanged(spark, small):
    wh = Warehouse.fresh(spark)
    users, products, carts = clean_inputs(spark, small)
    load_star(spark, wh, users, products, carts)
    before = {t: bag(wh.read(t)) for t in STAR_TABLES}
    row = q.load_star_fail(spark, small).first()
    assert row.loaded is False and row.violations > 0
    with pytest.raises(Exception):
        load_star(spark, wh, users, products, carts, on_violation="fail")
    assert {t: bag(wh.read(t)) for t in STAR_TABLES} == before


def test_fail_mode_counts_rejects_that_an_earlier_load_has_stored(spark, small):
    wh = Warehouse.fresh(spark)
    users, products, carts = clean_inputs(spark, small)
    carts = carts.limit(0)
    load_star(spark, wh, users, products, carts)
    stored = wh.read("rejected_dimension_rows").count()
    assert stored > 0
    with pytest.raises(StarLoadViolation) as refused:
        load_star(spark, wh, users, products, carts, on_violation="fail")
    assert refused.value.violations == stored


def test_plans_have_no_python_udf_or_cartesian_product(spark, small):
    wh, _ = q.loaded_star(spark, small)
    plans = [
        cleaning.clean_users(raw_users(spark, small)),
        cleaning.clean_carts(raw_carts(spark, small), raw_products(spark, small)),
        q.revenue_by_brand_state(spark, small),
        q.star_join(spark, small),
    ]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_scans_prune_columns(spark, small):
    df = q.users_ranges(spark, small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<age:bigint,height:double,weight:double,_seq:bigint>" in text


def test_streaming_restart_from_checkpoint(spark, small, batch_fact):
    wh = Warehouse.fresh(spark)
    users, products, _ = clean_inputs(spark, small)
    no_carts = spark.createDataFrame([], cleaning.clean_carts(raw_carts(spark, small), None, False).schema)
    load_star(spark, wh, users, products, no_carts)
    carts = raw_carts(spark, small)
    middle = carts.approxQuantile("_seq", [0.5], 0.0)[0]
    source = f"{wh.path}/_landing/carts"
    checkpoint = f"{wh.path}/_checkpoints/carts"
    carts.filter(F.col("_seq") <= middle).coalesce(1).write.parquet(source)
    products_raw = raw_products(spark, small)
    cart_stream.start_cart_load(spark, wh, source, products_raw, checkpoint).awaitTermination()
    half = wh.read("fact_sales").count()
    assert 0 < half < len(batch_fact)
    # The second half arrives in the same folder; the restarted stream
    # resumes from its checkpoint and loads only the new file.
    carts.filter(F.col("_seq") > middle).coalesce(1).write.mode("append").parquet(source)
    cart_stream.start_cart_load(spark, wh, source, products_raw, checkpoint).awaitTermination()
    assert bag(fact_with_dates(wh)) == batch_fact
    batches = spark.read.parquet(wh.table_path(cart_stream.STREAM_LOG)).count()
    assert batches == 2


def test_files_written_out_of_order_stream_like_a_batch_load(spark, small, batch_fact):
    wh = Warehouse.fresh(spark)
    users, products, carts = clean_inputs(spark, small)
    load_star(spark, wh, users, products, carts.limit(0))
    source = f"{wh.path}/_landing/carts"
    raw = raw_carts(spark, small)
    for part in (2, 0, 1):
        raw.where(F.floor(F.col("_seq") / 300) % 3 == part).coalesce(1).write.mode("append").parquet(source)
    cart_stream.start_cart_load(spark, wh, source, raw_products(spark, small), f"{wh.path}/_checkpoints/carts").awaitTermination()
    assert bag(fact_with_dates(wh)) == batch_fact


def test_daily_revenue_survives_a_repeated_micro_batch(spark, small):
    wh, _ = q.fresh_star(spark, small)
    output, checkpoint = f"{wh.path}/daily", f"{wh.path}/_checkpoints/daily"
    cart_stream.start_daily_revenue(spark, wh, output, checkpoint).awaitTermination()
    first = bag(cart_stream.latest_daily_revenue(spark, wh, output))
    # Without its commit, as after a crash, the stream repeats the micro-batch whose snapshot is there.
    commits = f"{checkpoint.removeprefix('file:')}/commits"
    for name in ("0", ".0.crc"):
        os.remove(f"{commits}/{name}")
    cart_stream.start_daily_revenue(spark, wh, output, checkpoint).awaitTermination()
    assert bag(cart_stream.latest_daily_revenue(spark, wh, output)) == first != []


def test_daily_revenue_aggregates_in_many_tasks(spark, small):
    wh, _ = q.loaded_star(spark, small)
    query = cart_stream.start_daily_revenue(spark, wh, f"{wh.path}/daily_in_tasks", f"{wh.path}/_checkpoints/daily_in_tasks")
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds}
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) in tasks


def test_loads_shuffle_only_the_cart_columns_they_keep(spark, small):
    carts = clean_inputs(spark, small)[2].select(*CART_INPUT)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            carts.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan.getvalue())
    assert any("products#" in columns for columns in shuffled)
    assert not any("otal" in columns for columns in shuffled)
