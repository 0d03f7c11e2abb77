"""Every named query of the library as a function of (spark, folder).

`folder` holds the landed collections `raw_users`, `raw_products` and
`raw_carts` as Parquet datasets. Queries that need the star load it into a
fresh warehouse under the session's shared folder (`spark.checkpoint.dir`)
and read the result back, so each call is self-contained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.dates import calendar_parts as date_parts
from shopstar.functions.dates import parse_free_form_date
from shopstar.functions.money import to_money
from shopstar.operators import carts as cart_ops
from shopstar.operators import cleanse, customers, history, quality, reports
from shopstar.operators import star as star_ops
from shopstar.operators.skew import spread_left_join
from shopstar.plans import cleaning, jobs
from shopstar.plans.incremental import load_carts_incrementally
from shopstar.plans.load import StarLoadViolation, fact_with_dates, load_star
from shopstar.plans.warehouse import Warehouse
from shopstar.session import ensure_utc, new_run_dir, run_concurrently
from shopstar.sources.collections import collection_path
from shopstar.sources.collections import collection_scan as scan_collection
from shopstar.streaming import carts as cart_stream
from shopstar.sources.collections import raw_carts, raw_products, raw_users


# --------------------------------------------------------------------------
# Helpers


def _users(spark: SparkSession, folder: str) -> DataFrame:
    return raw_users(spark, folder)


def _fingerprint(spark: SparkSession, folder: str) -> tuple:
    """Sizes and modification times of the landed collections' files."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    marks = []
    for name in ("raw_users", "raw_products", "raw_carts"):
        path = jvm.org.apache.hadoop.fs.Path(collection_path(folder, name))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            marks.append((name, None))
            continue
        files = fs.listFiles(path, True)
        while files.hasNext():
            status = files.next()
            marks.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(marks, key=str))


# Stars loaded in this session, by input folder, options and input files.
_LOADED: dict[tuple, tuple] = {}


def fresh_star(
    spark: SparkSession, folder: str, enforce_minimum: bool = True, on_violation: str = "quarantine"
):
    """Clean the collections and load them into a new, empty warehouse.

    Returns (warehouse, load report).
    """
    ensure_utc(spark)
    wh = Warehouse.fresh(spark)
    report = load_star(
        spark,
        wh,
        cleaning.clean_users(raw_users(spark, folder)),
        cleaning.clean_products(raw_products(spark, folder)),
        cleaning.clean_carts(raw_carts(spark, folder), raw_products(spark, folder), enforce_minimum),
        on_violation=on_violation,
    )
    return wh, report


def loaded_star(
    spark: SparkSession, folder: str, enforce_minimum: bool = True, on_violation: str = "quarantine"
):
    """The star loaded from the collections into an empty warehouse.

    Reports are views over a loaded warehouse, so a session loads the star
    once per input and reuses it: the load is keyed by the folder, the load
    options and the size and modification time of every input file, and any
    change to the inputs loads a new star. Returns (warehouse, load report).
    """
    key = (spark.sparkContext.applicationId, folder, enforce_minimum, on_violation, _fingerprint(spark, folder))
    hit = _LOADED.get(key)
    if hit is not None and hit[0].exists("fact_sales"):
        return hit
    loaded = fresh_star(spark, folder, enforce_minimum, on_violation)
    _LOADED[key] = loaded
    return loaded


def _clean_carts(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_carts(raw_carts(spark, folder), raw_products(spark, folder))


# --------------------------------------------------------------------------
# Sources


def collection_scan(spark: SparkSession, folder: str) -> DataFrame:
    return scan_collection(spark, folder, "raw_products")


# --------------------------------------------------------------------------
# User rules


def flatten_address(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.flatten_address(_users(spark, folder)).select("_seq", "id", "city", "state", "country")


def users_required(spark: SparkSession, folder: str) -> DataFrame:
    df = cleanse.flatten_address(_users(spark, folder))
    return df.filter(quality.users_required_ok()).select("_seq", "id")


def dedupe_users(spark: SparkSession, folder: str) -> DataFrame:
    df = cleanse.flatten_address(_users(spark, folder)).filter(quality.users_required_ok())
    return quality.keep_first(df, quality.USER_IDENTITY).select("_seq", "id")


def clean_first_name(spark: SparkSession, folder: str) -> DataFrame:
    df = _users(spark, folder).filter(cleanse.person_name_ok("firstName"))
    return df.select("_seq", cleanse.tidy_name("firstName").alias("firstName"))


def clean_last_name(spark: SparkSession, folder: str) -> DataFrame:
    df = _users(spark, folder).filter(cleanse.person_name_ok("lastName"))
    return df.select("_seq", cleanse.tidy_name("lastName").alias("lastName"))


def clean_maiden_name(spark: SparkSession, folder: str) -> DataFrame:
    df = _users(spark, folder).filter(cleanse.maiden_name_ok())
    return df.select("_seq", cleanse.tidy_name("maidenName").alias("maidenName"))


def users_ranges(spark: SparkSession, folder: str) -> DataFrame:
    df = _users(spark, folder).filter(quality.users_ranges_ok())
    return df.select("_seq", "age", "height", "weight")


def normalize_gender(spark: SparkSession, folder: str) -> DataFrame:
    return _users(spark, folder).select("_seq", cleanse.gender_word().alias("gender"))


def clean_phone(spark: SparkSession, folder: str) -> DataFrame:
    df = _users(spark, folder).filter(cleanse.phone_ok())
    return df.select("_seq", cleanse.strip("phone").alias("phone"))


def clean_username(spark: SparkSession, folder: str) -> DataFrame:
    return _users(spark, folder).select(
        "_seq",
        F.lower(cleanse.strip("username")).alias("username"),
        cleanse.strip("role").alias("role"),
    )


def trim_optional_fields(spark: SparkSession, folder: str) -> DataFrame:
    df = cleanse.flatten_address(_users(spark, folder))
    return df.select("_seq", *[cleanse.strip(F.col(c).cast("string")).alias(c) for c in cleanse.TRIMMED_FIELDS])


def clean_email(spark: SparkSession, folder: str) -> DataFrame:
    df = _users(spark, folder).filter(cleanse.email_ok())
    return df.select("_seq", cleanse.clean_email_value().alias("email"))


def clean_birth_date(spark: SparkSession, folder: str) -> DataFrame:
    df = _users(spark, folder).select("_seq", cleanse.birth_date_value().alias("birthDate"))
    return df.filter(F.col("birthDate").isNotNull())


def clean_users(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_users(_users(spark, folder))


# --------------------------------------------------------------------------
# Product rules


def products_required(spark: SparkSession, folder: str) -> DataFrame:
    return raw_products(spark, folder).filter(quality.products_required_ok()).select("_seq", "id")


def dedupe_products(spark: SparkSession, folder: str) -> DataFrame:
    df = raw_products(spark, folder).filter(quality.products_required_ok())
    return quality.keep_first(df, quality.PRODUCT_IDENTITY).select("_seq", "id")


def products_non_blank(spark: SparkSession, folder: str) -> DataFrame:
    return raw_products(spark, folder).filter(quality.products_non_blank_ok()).select("_seq", "id")


def products_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return raw_products(spark, folder).filter(quality.products_ranges_ok()).select("_seq", "id")


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_products(raw_products(spark, folder))


# --------------------------------------------------------------------------
# Cart rules


def carts_required(spark: SparkSession, folder: str) -> DataFrame:
    return raw_carts(spark, folder).filter(quality.carts_required_ok()).select("_seq", "id")


def carts_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return raw_carts(spark, folder).filter(quality.carts_ranges_ok()).select("_seq", "id")


def normalize_transaction_date(spark: SparkSession, folder: str) -> DataFrame:
    return cart_ops.normalize_transaction_date(raw_carts(spark, folder)).select("_seq", "transaction_date")


def explode_cart_lines(spark: SparkSession, folder: str) -> DataFrame:
    return cart_ops.explode_cart_lines(raw_carts(spark, folder))


def below_minimum_carts(spark: SparkSession, folder: str) -> DataFrame:
    return cart_ops.below_minimum_carts(raw_carts(spark, folder), raw_products(spark, folder))


def enforce_minimum_quantity(spark: SparkSession, folder: str) -> DataFrame:
    kept = cart_ops.enforce_minimum_quantity(raw_carts(spark, folder), raw_products(spark, folder))
    return kept.select("_seq", "id")


def clean_carts(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_carts(raw_carts(spark, folder), raw_products(spark, folder))


def clean_carts_without_minimum(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_carts(raw_carts(spark, folder), None, enforce_minimum=False)


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    carts = clean_carts(spark, folder)
    return carts.select("_seq", "transaction_date", *[v.alias(k) for k, v in date_parts("transaction_date").items()])


def parse_free_form_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every cart's purchase date text with its best-effort reading."""
    carts = raw_carts(spark, folder)
    return carts.select(
        "_seq", "transaction_date", parse_free_form_date("transaction_date").alias("date")
    )


def carts_with_users(spark: SparkSession, folder: str) -> DataFrame:
    carts = clean_carts(spark, folder).select(
        F.col("_seq").alias("cart_seq"), F.col("id").alias("cart_id"), "userId"
    )
    users = cleaning.clean_users(_users(spark, folder)).select(
        F.col("id").alias("userId"), F.col("id").alias("user_id"), F.col("_seq").alias("user_seq"),
        "city", "state", "country",
    )
    return spread_left_join(carts, users, "userId").select(
        "cart_seq", "cart_id", "user_id", "user_seq", "city", "state", "country"
    )


def project_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate sales of clean carts, with the buyer when it is a clean user."""
    carts = clean_carts(spark, folder)
    users = cleaning.clean_users(_users(spark, folder))
    lines = star_ops.cart_sale_lines(carts).filter(F.col("line_no").isNotNull())
    known = star_ops.flag_membership(lines, users.select(F.col("id").alias("user_id")), "user_id", "_known")
    return known.select(
        "cart_seq",
        "line_no",
        F.when(F.col("_known"), F.col("user_id")).alias("user_id"),
        "product_id",
        "date",
        F.when(F.col("price").isNull(), F.lit(0).cast("decimal(10,2)"))
        .otherwise(to_money("price")).alias("unit_price"),
        "quantity",
    )


def dedupe_sales_grain(spark: SparkSession, folder: str) -> DataFrame:
    lines = project_sales_lines(spark, folder).filter(F.col("user_id").isNotNull())
    firsts = star_ops.keep_first_sales(lines.withColumn("price", F.lit(None).cast("double")),
                                       ["user_id", "product_id", "date"])
    return firsts.select("user_id", "product_id", "date", "cart_seq", "line_no")


def distinct_projection(spark: SparkSession, folder: str) -> DataFrame:
    return star_ops.distinct_user_projection(cleaning.clean_users(_users(spark, folder)))


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    return star_ops.dimension_rejects(
        cleaning.clean_users(_users(spark, folder)), cleaning.clean_products(raw_products(spark, folder)), keys=False
    )


# --------------------------------------------------------------------------
# Star load


def load_star_query(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = fresh_star(spark, folder)
    return fact_with_dates(wh)


def load_star_without_minimum(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = loaded_star(spark, folder, enforce_minimum=False)
    return fact_with_dates(wh)


def load_star_fail(spark: SparkSession, folder: str) -> DataFrame:
    """Try a load that aborts on any violation; report whether it loaded."""
    try:
        _, report = fresh_star(spark, folder, on_violation="fail")
        row = (True, report.violations)
    except StarLoadViolation as err:
        row = (False, err.violations)
    return spark.createDataFrame([row], "loaded boolean, violations bigint")


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = loaded_star(spark, folder)
    return wh.read("dim_users")


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = loaded_star(spark, folder)
    return wh.read("dim_products")


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = loaded_star(spark, folder)
    return wh.read("dim_time")


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = loaded_star(spark, folder)
    time = wh.read("dim_time").select("time_id", "date")
    return wh.read("fact_sales").join(F.broadcast(time), "time_id", "left").select(
        "sale_id", "user_id", "product_id", "time_id", "date", "unit_price", "quantity"
    )


def lookup_time_id(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = loaded_star(spark, folder)
    carts = _clean_carts(spark, folder)
    time = wh.read("dim_time").select(F.col("date"), "time_id")
    return carts.select(F.col("_seq").alias("cart_seq"), F.col("transaction_date").alias("date")).join(
        F.broadcast(time), "date", "left"
    ).select("cart_seq", "date", "time_id")


def rejected_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = loaded_star(spark, folder)
    return wh.read("rejected_lines").select("cart_seq", "line_no", "cart_id", "user_id", "product_id", "reason")


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = loaded_star(spark, folder)
    return wh.read_audit("load_audit").select("metric", "value")


def referential_check(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = loaded_star(spark, folder)
    lines = star_ops.cart_sale_lines(_clean_carts(spark, folder))
    return star_ops.missing_references(
        lines, wh.read("dim_users"), wh.read("dim_products"), wh.read("dim_time")
    )


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = loaded_star(spark, folder)
    return reports.star_join(wh.star())


# --------------------------------------------------------------------------
# Reports


_VIEW_OF = {report.name: report.view for report in reports.REPORTS}


def _report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A report read through its published view over the loaded star."""
    wh, _ = loaded_star(spark, folder)
    wh.publish()
    return wh.view(_VIEW_OF[name])


def revenue_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "revenue_by_location")


def revenue_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "revenue_by_product")


def revenue_by_brand_state(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "revenue_by_brand_state")


def rating_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "rating_sales")


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "revenue_by_month")


def best_brand_per_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.best_brand_per_state(_report(spark, folder, "revenue_by_brand_state"))


def top_selling_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_selling_products(_report(spark, folder, "revenue_by_product"))


def approx_distinct_buyers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = loaded_star(spark, folder)
    return reports.approx_distinct_buyers_by_month(wh.read("fact_sales"), wh.read("dim_time"))


def ordered_reports(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = loaded_star(spark, folder)
    return reports.ordered_reports(wh.star())


def publish_star(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = loaded_star(spark, folder)
    wh.publish()
    objects = wh.publish()
    return spark.createDataFrame(objects, "name string, kind string")


def view_scan(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = loaded_star(spark, folder)
    wh.publish()
    return wh.view("vw_top_selling_months")


# --------------------------------------------------------------------------
# Whole jobs, audits and checks


def run_end_to_end(spark: SparkSession, folder: str) -> jobs.EndToEndRun:
    """Clean, load and publish the collections of a folder into a new warehouse."""
    ensure_utc(spark)
    return jobs.end_to_end(
        spark, raw_users(spark, folder), raw_products(spark, folder), raw_carts(spark, folder), Warehouse.fresh(spark)
    )


def end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    return run_end_to_end(spark, folder).summary


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    run = cleaning.run_cleaning(
        spark, raw_users(spark, folder), raw_products(spark, folder), raw_carts(spark, folder),
        new_run_dir(spark, "cleaning"),
    )
    return spark.read.parquet(run.audit_path)


def report_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.report_reconciliation(spark, run_end_to_end(spark, folder))


def star_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Key, grain and reference violations after a load and a second identical load."""
    ensure_utc(spark)
    wh = Warehouse.fresh(spark)
    users = cleaning.clean_users(raw_users(spark, folder))
    products = cleaning.clean_products(raw_products(spark, folder))
    carts = cleaning.clean_carts(raw_carts(spark, folder), raw_products(spark, folder))
    load_star(spark, wh, users, products, carts)
    load_star(spark, wh, users, products, carts)
    return jobs.star_integrity_check(wh)


def ignored_user_changes(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = loaded_star(spark, folder)
    return jobs.ignored_user_changes(cleaning.clean_users(raw_users(spark, folder)), wh.read("dim_users"))


def resume_interrupted_load(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    wh = Warehouse.fresh(spark)
    jobs.resume_interrupted_load(
        spark,
        wh,
        cleaning.clean_users(raw_users(spark, folder)),
        cleaning.clean_products(raw_products(spark, folder)),
        cleaning.clean_carts(raw_carts(spark, folder), raw_products(spark, folder)),
    )
    return fact_with_dates(wh)


def incremental_cart_load(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse.fresh(spark)
    load_carts_incrementally(
        spark, wh, raw_users(spark, folder), raw_products(spark, folder), raw_carts(spark, folder)
    )
    return fact_with_dates(wh)


def _streamed_star(spark: SparkSession, folder: str) -> Warehouse:
    """Load dimensions, then stream every raw cart into the star."""
    ensure_utc(spark)
    wh = Warehouse.fresh(spark)
    dims = wh.new_staging_dir()
    users = cleaning.clean_users(raw_users(spark, folder))
    products = cleaning.clean_products(raw_products(spark, folder))
    run_concurrently(
        lambda: users.write.parquet(f"{dims}/users"), lambda: products.write.parquet(f"{dims}/products")
    )
    users = spark.read.schema(users.schema).parquet(f"{dims}/users")
    products = spark.read.schema(products.schema).parquet(f"{dims}/products")
    no_carts = spark.createDataFrame([], cleaning.clean_carts(raw_carts(spark, folder), None, False).schema)
    load_star(spark, wh, users, products, no_carts, stage_inputs=False)
    query = cart_stream.start_cart_load(
        spark, wh, collection_path(folder, "raw_carts"), raw_products(spark, folder),
        checkpoint=f"{wh.path}/_checkpoints/cart_load",
    )
    query.awaitTermination()
    return wh


def streaming_cart_load(spark: SparkSession, folder: str) -> DataFrame:
    return fact_with_dates(_streamed_star(spark, folder))


def streaming_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    wh = _streamed_star(spark, folder)
    output = f"{wh.path}/daily_revenue"
    query = cart_stream.start_daily_revenue(spark, wh, output, checkpoint=f"{wh.path}/_checkpoints/daily_revenue")
    query.awaitTermination()
    return cart_stream.latest_daily_revenue(spark, wh, output)


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = loaded_star(spark, folder)
    return jobs.quarantine_summary(wh)


# --------------------------------------------------------------------------
# Customers and assortment


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return customers.linked_accounts(raw_users(spark, folder))


def repeat_buyer_rate(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = loaded_star(spark, folder)
    return customers.repeat_buyer_rate(wh.read("fact_sales"), wh.read("dim_time"))


def buyer_retention(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = loaded_star(spark, folder)
    return customers.buyer_retention(wh.read("fact_sales"), wh.read("dim_time"))


def top_brands_per_month(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = loaded_star(spark, folder)
    return customers.top_brands_per_month(wh.read("fact_sales"), wh.read("dim_products"), wh.read("dim_time"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products over the lines that the star accepts, repeat sales included."""
    wh, _ = loaded_star(spark, folder)
    buyers = star_ops.known_buyers(wh.read("dim_users").select("user_id"), None)
    carts = spread_left_join(_clean_carts(spark, folder), buyers, "userId")
    tagged = star_ops.tag_sale_lines(star_ops.cart_sale_lines(carts, "_known_user"), wh.read("dim_products").select("product_id"))
    return customers.products_bought_together(tagged.where("reason is null"))


def reopen_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load and publish a star, then read its reports as a later run does that only has the warehouse's path."""
    wh, _ = loaded_star(spark, folder)
    wh.publish()
    later = Warehouse(spark.newSession(), wh.path, database=f"{wh.database}_later")
    rows = [
        (report.view, *later.view(report.view).agg(F.count(F.lit(1)), F.coalesce(F.sum(report.revenue), F.lit(0)).cast("decimal(31,2)")).first())
        for report in reports.REPORTS
    ]
    return spark.createDataFrame(rows, "view_name string, rows bigint, revenue decimal(31,2)")


def revenue_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = loaded_star(spark, folder)
    return jobs.revenue_waterfall(raw_carts(spark, folder), raw_products(spark, folder), wh)


def late_revenue(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = loaded_star(spark, folder)
    return history.late_revenue(wh.read("fact_sales"), wh.read("dim_time"), raw_carts(spark, folder))


def user_history(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse.fresh(spark)
    jobs.record_user_history(wh, raw_users(spark, folder))
    return jobs.user_history(wh)
