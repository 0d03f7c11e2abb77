"""Each query against an independent DuckDB statement of its result.

Runs on the smallest scale and on the copy with nulls, repeated rows and
repeated keys. Rows are compared as multisets; doubles to 6 places.
"""

import collections
import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from shopstar import queries as q
from shopstar import query_sql as sql

CHECKED = [
    "users_required", "dedupe_users", "flatten_address", "clean_first_name", "clean_last_name",
    "clean_maiden_name", "users_ranges", "normalize_gender", "clean_phone", "clean_username",
    "trim_optional_fields", "clean_email", "clean_birth_date", "clean_users", "products_required",
    "dedupe_products", "products_non_blank", "products_ranges", "clean_products", "carts_required",
    "carts_ranges", "normalize_transaction_date", "explode_cart_lines", "below_minimum_carts",
    "enforce_minimum_quantity", "clean_carts", "calendar_parts", "carts_with_users",
    "project_sales_lines", "dedupe_sales_grain", "distinct_projection", "conform_types", "dim_users",
    "dim_products", "dim_time", "load_star", "rejected_sales_lines", "referential_check",
    "revenue_by_location", "revenue_by_product", "revenue_by_brand_state", "rating_sales",
    "revenue_by_month", "best_brand_per_state", "top_selling_products", "star_join", "cleaning_audit",
    "quarantine_summary", "top_brands_per_month", "repeat_buyer_rate", "buyer_retention",
    "products_bought_together", "linked_accounts",
]

FUNCTIONS = {"load_star": q.load_star_query}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _bag(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def _folders(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    if os.path.isdir(os.path.join(data_dir, "odd")):
        out.append(os.path.join(data_dir, "odd"))
    return out


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}
    for folder in _folders(data_dir):
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in ("raw_users", "raw_products", "raw_carts"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_query_matches_duckdb(spark, data_dir, duck, name, which):
    folder = os.path.join(data_dir, which)
    if folder not in duck:
        pytest.skip(f"{which} not present")
    fn = FUNCTIONS.get(name) or getattr(q, name)
    got = _bag(fn(spark, folder).collect())
    want = _bag(duck[folder].execute(getattr(sql, name.upper() + "_SQL")).fetchall())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
