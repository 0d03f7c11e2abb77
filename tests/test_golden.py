"""The hand-computed golden case, from raw documents to the five reports."""

from decimal import Decimal

import pytest

from golden import CARTS, ORPHAN_CART, frames
from shopstar.operators import reports
from shopstar.plans import cleaning, jobs
from shopstar.plans.load import StarLoadViolation, fact_with_dates, load_star
from shopstar.plans.warehouse import STAR_TABLES, Warehouse

D = Decimal


def load(spark, wh, carts=CARTS, enforce_minimum=True, on_violation="quarantine", users=None):
    raw_u, raw_p, raw_c = frames(spark, carts) if users is None else frames(spark, carts, users)
    return load_star(
        spark, wh, cleaning.clean_users(raw_u), cleaning.clean_products(raw_p),
        cleaning.clean_carts(raw_c, raw_p, enforce_minimum), on_violation=on_violation,
    )


@pytest.fixture(scope="module")
def loaded(spark):
    wh = Warehouse.fresh(spark, "golden")
    report = load(spark, wh)
    return wh, report


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_clean_entities(spark):
    raw_u, raw_p, raw_c = frames(spark)
    users = cleaning.clean_users(raw_u).orderBy("_seq").collect()
    assert [(u.id, u.firstName, u.lastName, u.gender) for u in users] == [
        (1, "Ana", "Silva", "female"), (2, "João pedro", "Souza", "male")
    ]
    assert [r.id for r in cleaning.clean_products(raw_p).orderBy("_seq").collect()] == [10, 11, 12]
    carts = cleaning.clean_carts(raw_c, raw_p).orderBy("_seq").collect()
    assert [(c.id, str(c.transaction_date)) for c in carts] == [
        (100, "2024-03-05"), (101, "2024-03-05"), (102, "2024-04-01")
    ]


def test_star_sizes(loaded):
    wh, report = loaded
    sizes = {t: wh.read(t).count() for t in STAR_TABLES}
    assert sizes == {"dim_users": 2, "dim_products": 3, "dim_time": 2, "fact_sales": 4}
    assert report.counts["lines_duplicate_grain"] == 1
    assert report.counts["sales_inserted"] == 4


def test_reports(spark, loaded):
    wh, _ = loaded
    built = reports.all_reports(wh.star())
    assert rows(built["revenue_by_location"]) == [
        ("Recife", "PE", "Brazil", D("229.80")), ("Campinas", "SP", "Brazil", D("30.00"))
    ]
    assert rows(built["revenue_by_product"]) == [
        (11, "Desk", "Bolt", D("199.80")), (10, "Lamp", "Acme", D("50.00")), (12, "Rice", None, D("10.00"))
    ]
    assert rows(built["revenue_by_brand_state"]) == [
        ("Bolt", "PE", D("199.80")), ("Acme", "SP", D("30.00")), ("Acme", "PE", D("20.00")), (None, "PE", D("10.00"))
    ]
    assert rows(built["rating_sales"]) == [
        (10, "Lamp", "Acme", 4.5, 5, D("50.00")), (12, "Rice", None, 5.0, 4, D("10.00")),
        (11, "Desk", "Bolt", 3.0, 2, D("199.80")),
    ]
    assert rows(built["revenue_by_month"]) == [("Março", D("229.80")), ("Abril", D("30.00"))]


def test_views_match_reports(spark, loaded):
    wh, _ = loaded
    wh.publish()
    built = reports.all_reports(wh.star())
    for report in reports.REPORTS:
        assert rows(wh.view(report.view)) == rows(built[report.name]), report.name


def test_ordered_reports_positions(spark, loaded):
    wh, _ = loaded
    got = rows(reports.ordered_reports(wh.star()).filter("report = 'revenue_by_product'").orderBy("position"))
    assert got == [
        ("revenue_by_product", 1, D("199.80")), ("revenue_by_product", 2, D("50.00")),
        ("revenue_by_product", 3, D("10.00")),
    ]


def test_second_load_changes_nothing(spark):
    wh = Warehouse.fresh(spark, "golden-rerun")
    load(spark, wh)
    before = {t: sorted(rows(wh.read(t))) for t in STAR_TABLES}
    # User 1 moves to another city; dimensions are insert-only.
    from golden import USERS

    moved = [USERS[0][:15] + (("Olinda", "PE", "Brazil"),) + USERS[0][16:]] + USERS[1:]
    report = load(spark, wh, users=moved)
    after = {t: sorted(rows(wh.read(t))) for t in STAR_TABLES}
    assert before == after
    assert report.counts["sales_inserted"] == 0


def test_fail_mode_writes_nothing(spark):
    wh = Warehouse.fresh(spark, "golden-fail")
    with pytest.raises(StarLoadViolation):
        load(spark, wh, carts=CARTS + [ORPHAN_CART], on_violation="fail")
    assert not any(wh.exists(t) for t in STAR_TABLES)


def test_quarantine_rejects_only_the_orphan_cart(spark):
    wh = Warehouse.fresh(spark, "golden-quarantine")
    load(spark, wh, carts=CARTS + [ORPHAN_CART])
    rejected = rows(wh.read("rejected_lines").select("cart_id", "reason"))
    assert rejected == [(107, "unknown_user")]
    assert wh.read("fact_sales").count() == 4


def test_without_minimum_rule(spark):
    wh = Warehouse.fresh(spark, "golden-nominimum")
    load(spark, wh, enforce_minimum=False)
    fact = fact_with_dates(wh)
    total = fact.selectExpr("sum(unit_price * quantity)").first()[0]
    assert total == D("369.70")
    assert rows(wh.read("rejected_lines").select("cart_id", "reason")) == [(104, "unknown_product")]


def test_integrity_and_reconciliation(spark):
    raw_u, raw_p, raw_c = frames(spark)
    run = jobs.end_to_end(spark, raw_u, raw_p, raw_c, Warehouse.fresh(spark, "golden-e2e"))
    summary = {r.report: (r.rows, r.revenue) for r in run.summary.collect()}
    assert {k: v[1] for k, v in summary.items()} == {k: D("259.80") for k in summary}
    checks = jobs.report_reconciliation(spark, run).collect()
    assert all(c.passed for c in checks), checks
    assert all(r.violations == 0 for r in jobs.star_integrity_check(run.warehouse).collect())


def test_ignored_user_changes_lists_differing_rows(spark):
    from golden import USERS

    # A second delivery of user 2 under a new e-mail, with a new city: a
    # separate identity with the same id, which the insert-only dimension ignores.
    moved = USERS[1][:6] + ("moved2@example.test",) + USERS[1][7:15] + (("Santos", "SP", "Brazil"),) + USERS[1][16:24] + (4,)
    raw_u, raw_p, raw_c = frames(spark, users=USERS + [moved])
    wh = Warehouse.fresh(spark, "golden-changes")
    users = cleaning.clean_users(raw_u)
    load_star(spark, wh, users, cleaning.clean_products(raw_p), cleaning.clean_carts(raw_c, raw_p))
    got = rows(jobs.ignored_user_changes(users, wh.read("dim_users")))
    assert got == [(2, 4, "city")]


def test_conform_reports_first_offending_column(spark):
    from golden import PRODUCTS, USERS
    from shopstar.operators.star import dimension_rejects
    from shopstar.schemas import RAW_PRODUCTS

    long_brand = "B" * 21
    long_title = "T" * 51
    # Made-up catalog rows: both texts too long, only the title too long,
    # and a price that does not fit in cents.
    rows = [
        PRODUCTS[0][:1] + (long_title,) + PRODUCTS[0][2:4] + (long_brand,) + PRODUCTS[0][5:],
        PRODUCTS[1][:1] + (long_title,) + PRODUCTS[1][2:],
        PRODUCTS[2][:6] + (99999999.995,) + PRODUCTS[2][7:],
    ]
    raw_u, _, _ = frames(spark)
    products = spark.createDataFrame(rows, RAW_PRODUCTS)
    got = [
        (r.id, r.column_name, r.reason)
        for r in dimension_rejects(cleaning.clean_users(raw_u), cleaning.clean_products(products))
        .filter("entity = 'products'").orderBy("id").collect()
    ]
    assert got == [(10, "brand", "too_long"), (11, "title", "too_long"), (12, "price", "out_of_range")]
