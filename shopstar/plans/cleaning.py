"""Cleaning pipelines for users, products and carts, with their audit.

Each pipeline tags every raw row with `_removed_at`, the first step that
removes it (null for survivors), in the project's fixed step order. The
clean output keeps the untagged rows; the audit counts the tags. Rows that
fail an earlier step never compete in deduplication, and deduplication runs
before normalization, so an invalid first copy still removes a valid later
copy of the same identity.

Apart from deduplication and the minimum-order rule (one shuffle each),
every step is a column expression, so each pipeline is a single projection
over the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.dates import parse_transaction_date
from shopstar.operators import cleanse, quality
from shopstar.operators.carts import below_minimum_carts
from shopstar.session import run_concurrently

USER_STEPS = [
    "extracted", "required", "dedupe", "first_name", "last_name", "maiden_name",
    "ranges", "phone", "email", "birth_date",
]
PRODUCT_STEPS = ["extracted", "required", "dedupe", "non_blank", "ranges"]
CART_STEPS = ["extracted", "minimum_quantity", "required", "ranges", "transaction_date"]

STEPS = {"users": USER_STEPS, "products": PRODUCT_STEPS, "carts": CART_STEPS}

CLEAN_USER_COLUMNS = [
    "id", "firstName", "lastName", "maidenName", "age", "gender", "email", "phone",
    "username", "password", "birthDate", "height", "weight", "cpf", "cnpj", "city",
    "state", "country", "image", "bloodGroup", "eyeColor", "ip", "macAddress",
    "university", "userAgent", "role", "_seq",
]
CLEAN_PRODUCT_COLUMNS = [
    "id", "title", "description", "category", "brand", "sku", "price",
    "discountPercentage", "rating", "stock", "weight", "minimumOrderQuantity",
    "warrantyInformation", "shippingInformation", "availabilityStatus", "returnPolicy",
    "thumbnail", "_seq",
]
CLEAN_CART_COLUMNS = [
    "id", "userId", "products", "total", "discountedTotal", "totalProducts",
    "totalQuantity", "transaction_date", "_ingested_at", "_seq",
]


def tag_users(raw_users: DataFrame, dedupe: bool = True) -> DataFrame:
    """Raw users with flattened address, normalized fields and `_removed_at`."""
    df = cleanse.flatten_address(raw_users)
    if dedupe:
        df = quality.flag_first(df, quality.users_required_ok(), quality.USER_IDENTITY, "_first")
    removed_at = quality.first_failure(
        [
            ("required", quality.users_required_ok()),
            ("dedupe", F.col("_first") if dedupe else F.lit(True)),
            ("first_name", cleanse.person_name_ok("firstName")),
            ("last_name", cleanse.person_name_ok("lastName")),
            ("maiden_name", cleanse.maiden_name_ok()),
            ("ranges", quality.users_ranges_ok()),
            ("phone", cleanse.phone_ok()),
            ("email", cleanse.email_ok()),
            ("birth_date", cleanse.birth_date_value().isNotNull()),
        ]
    )
    df = df.withColumn("_removed_at", removed_at)
    return df.withColumns(cleanse.normalized_user_columns(df.columns))


def tag_products(raw_products: DataFrame) -> DataFrame:
    df = quality.flag_first(
        raw_products, quality.products_required_ok(), quality.PRODUCT_IDENTITY, "_first"
    )
    removed_at = quality.first_failure(
        [
            ("required", quality.products_required_ok()),
            ("dedupe", F.col("_first")),
            ("non_blank", quality.products_non_blank_ok()),
            ("ranges", quality.products_ranges_ok()),
        ]
    )
    return df.withColumn("_removed_at", removed_at)


def tag_carts(raw_carts: DataFrame, raw_products: DataFrame | None, enforce_minimum: bool = True) -> DataFrame:
    """Raw carts with the parsed purchase date and `_removed_at`.

    With `enforce_minimum` the raw, uncleaned catalog decides which carts
    order a product below its minimum; such a cart is removed whole.
    """
    df = raw_carts.withColumn("transaction_date", parse_transaction_date("transaction_date"))
    # Judged before the join, so that columns which only the checks need are not shuffled.
    removed_at = quality.first_failure(
        [
            ("required", quality.carts_required_ok()),
            ("ranges", quality.carts_ranges_ok()),
            ("transaction_date", F.col("transaction_date").isNotNull()),
        ]
    )
    df = df.withColumn("_removed_at", removed_at)
    if enforce_minimum:
        short = below_minimum_carts(raw_carts, raw_products).select("_seq").withColumn("_short", F.lit(True))
        removed_at = F.when(F.col("_short"), F.lit("minimum_quantity")).otherwise(F.col("_removed_at"))
        df = df.join(short, "_seq", "left").withColumn("_removed_at", removed_at).drop("_short")
    return df


def _survivors(tagged: DataFrame, columns: list[str]) -> DataFrame:
    return tagged.filter(F.col("_removed_at").isNull()).select(*columns)


def clean_users(raw_users: DataFrame) -> DataFrame:
    """Validated, deduplicated and normalized users."""
    return _survivors(tag_users(raw_users), CLEAN_USER_COLUMNS)


def clean_products(raw_products: DataFrame) -> DataFrame:
    """Validated and deduplicated products, values as stored."""
    return _survivors(tag_products(raw_products), CLEAN_PRODUCT_COLUMNS)


def clean_carts(raw_carts: DataFrame, raw_products: DataFrame | None, enforce_minimum: bool = True) -> DataFrame:
    """Carts that pass the minimum rule and the checks, with parsed dates."""
    return _survivors(tag_carts(raw_carts, raw_products, enforce_minimum), CLEAN_CART_COLUMNS)


def audit_rows(entity: str, removed: dict[str, int], extracted: int) -> list[tuple]:
    """(entity, step, position, removed, remaining) for each step of an entity."""
    rows, remaining = [], extracted
    for position, step in enumerate(STEPS[entity]):
        n = 0 if position == 0 else int(removed.get(step, 0))
        remaining -= n
        rows.append((entity, step, position, n, remaining))
    return rows


AUDIT_SCHEMA = "entity string, step string, position int, removed bigint, remaining bigint"


@dataclass
class CleaningRun:
    """Where one cleaning run wrote its outputs, and its audit."""

    users_path: str
    products_path: str
    carts_path: str
    audit_path: str
    audit: list[tuple]


def _write_with_audit(tagged: DataFrame, entity: str, columns: list[str], path: str) -> list[tuple]:
    steps = STEPS[entity][1:]
    obs = Observation(f"cleaning_{entity}")
    observed = tagged.observe(
        obs,
        F.count(F.lit(1)).alias("extracted"),
        *[F.count_if(F.col("_removed_at") == F.lit(s)).alias(s) for s in steps],
    )
    _survivors(observed, columns).write.parquet(path)
    metrics = obs.get
    return audit_rows(entity, metrics, int(metrics["extracted"]))


def run_cleaning(
    spark: SparkSession,
    raw_users: DataFrame,
    raw_products: DataFrame,
    raw_carts: DataFrame,
    out_dir: str,
    enforce_minimum: bool = True,
) -> CleaningRun:
    """Clean the three collections, write them and the cleaning audit.

    Each clean dataset is written in one pass; the per-step counts are
    gathered by `observe` during that same pass, so the audit costs no
    extra scan. The three datasets are written as concurrent jobs.
    """
    out_dir = out_dir.rstrip("/")
    paths = {e: f"{out_dir}/clean_{e}" for e in ("carts", "products", "users")}
    carts_audit, products_audit, users_audit = run_concurrently(
        lambda: _write_with_audit(
            tag_carts(raw_carts, raw_products, enforce_minimum), "carts", CLEAN_CART_COLUMNS, paths["carts"]
        ),
        lambda: _write_with_audit(tag_products(raw_products), "products", CLEAN_PRODUCT_COLUMNS, paths["products"]),
        lambda: _write_with_audit(tag_users(raw_users), "users", CLEAN_USER_COLUMNS, paths["users"]),
    )
    audit = carts_audit + products_audit + users_audit
    audit_path = f"{out_dir}/cleaning_audit"
    spark.createDataFrame(audit, AUDIT_SCHEMA).coalesce(1).write.parquet(audit_path)
    return CleaningRun(paths["users"], paths["products"], paths["carts"], audit_path, audit)
