"""Jobs around a loaded star: rejected ids, quarantined lines whose buyer arrives later, live reports, and history."""

import pytest
from pyspark.sql import functions as F

from shopstar import queries as q
from shopstar.operators import reports
from shopstar.plans import cleaning, jobs
from shopstar.plans.load import StarLoadViolation, fact_with_dates, load_star
from shopstar.plans.replay import replay_quarantine
from shopstar.plans.warehouse import STAR_TABLES, Warehouse
from shopstar.sources.collections import raw_carts, raw_products, raw_users


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def inputs(spark, small):
    """Clean users, products and carts, stored once."""
    products = raw_products(spark, small)
    clean = cleaning.clean_users(raw_users(spark, small)), cleaning.clean_products(products), cleaning.clean_carts(raw_carts(spark, small), products)
    return [df.cache() for df in clean]


@pytest.fixture(scope="module")
def whole(spark, inputs):
    wh = Warehouse.fresh(spark)
    load_star(spark, wh, *inputs)
    return wh


def with_half_the_users(spark, inputs):
    """A star whose second half of users has not arrived."""
    users, products, carts = inputs
    wh = Warehouse.fresh(spark)
    middle = users.approxQuantile("_seq", [0.5], 0.0)[0]
    load_star(spark, wh, users.where(F.col("_seq") <= middle), products, carts)
    return wh


KEPT = ["cart_seq", "line_no", "cart_id", "user_id", "product_id", "reason"]


def test_replay_makes_the_star_that_a_whole_load_makes(spark, inputs, whole):
    users, products, carts = inputs
    wh = with_half_the_users(spark, inputs)
    first = {tuple(r) for r in wh.read("fact_sales").collect()}
    assert replay_quarantine(wh)["lines_accepted"] == 0
    load_star(spark, wh, users, products, carts.limit(0))
    counts = replay_quarantine(wh)
    assert 0 < counts["sales_inserted"] <= counts["lines_accepted"]
    assert bag(fact_with_dates(wh)) == bag(fact_with_dates(whole))
    assert bag(wh.read("rejected_lines").select(*KEPT)) == bag(whole.read("rejected_lines").select(*KEPT))
    after = {tuple(r) for r in wh.read("fact_sales").collect()}
    assert first < after and len({r[0] for r in after}) == len(after)
    assert replay_quarantine(wh) == {"lines_accepted": 0, "sales_inserted": 0}
    assert {tuple(r) for r in wh.read("fact_sales").collect()} == after


@pytest.mark.parametrize("moves", [0, 1, 3])
def test_a_stopped_replay_is_completed_by_the_next_writer(spark, inputs, whole, monkeypatch, moves):
    users, products, carts = inputs
    wh = with_half_the_users(spark, inputs)
    load_star(spark, wh, users, products, carts.limit(0))
    move, done = Warehouse._move, []

    def stop(self, source, target):
        if len(done) == moves:
            raise OSError("made up for the test")
        done.append(source)
        move(self, source, target)

    monkeypatch.setattr(Warehouse, "_move", stop)
    with pytest.raises(OSError):
        replay_quarantine(wh)
    monkeypatch.undo()
    replay_quarantine(wh)
    assert bag(fact_with_dates(wh)) == bag(fact_with_dates(whole))
    assert bag(wh.read("rejected_lines").select(*KEPT)) == bag(whole.read("rejected_lines").select(*KEPT))


def test_published_reports_show_later_sales(spark, inputs):
    users, products, carts = inputs
    wh = Warehouse.fresh(spark)
    middle = carts.approxQuantile("_seq", [0.5], 0.0)[0]
    load_star(spark, wh, users, products, carts.where(F.col("_seq") <= middle))
    wh.publish()
    later = Warehouse(spark.newSession(), wh.path, database=f"{wh.database}_elsewhere")

    def revenue(warehouse, read):
        return {read(warehouse, r.view).agg(F.sum(r.revenue)).first()[0] for r in reports.REPORTS}

    def stored():
        return {wh.read("fact_sales").agg(F.sum(F.col("unit_price") * F.col("quantity"))).first()[0]}

    by_name = lambda w, view: w.spark.table(f"{w.database}.{view}")
    first = stored()
    assert revenue(wh, by_name) == revenue(later, Warehouse.view) == first
    load_star(spark, wh, users, products, carts)
    assert revenue(wh, by_name) == revenue(later, Warehouse.view) == stored() != first
    with pytest.raises(Exception, match="(?i)not.found|cannot be found"):
        wh.view("vw_unheard_of")


def test_rows_without_an_id_are_rejected_and_stop_a_strict_load(spark, inputs):
    users, products, carts = inputs
    nameless = F.when(F.col("_seq") % 10 == 0, None).otherwise(F.col("id"))
    users, products = (df.where("id is not null").withColumn("id", nameless) for df in (users, products))
    expected = sum(df.where("id is null").count() for df in (users, products))
    wh = Warehouse.fresh(spark)
    load_star(spark, wh, users, products, carts.limit(0))
    rejects = wh.read("rejected_dimension_rows")
    others = rejects.where("reason != 'missing'").count()
    # A row that is also too long is listed once, for its text.
    too_long = rejects.where("id is null and reason != 'missing'").count()
    assert rejects.where("reason = 'missing'").count() == expected - too_long > 0
    assert wh.read("dim_users").where("user_id is null").count() == 0
    with pytest.raises(StarLoadViolation) as stopped:
        load_star(spark, Warehouse.fresh(spark), users, products, carts.limit(0), on_violation="fail")
    assert stopped.value.violations == expected - too_long + others
    assert all(wh.exists(t) for t in STAR_TABLES[:3])


def test_history_holds_every_change_however_deliveries_are_split(spark, small):
    raw = raw_users(spark, small)
    valid = cleaning.tag_users(raw, dedupe=False).where("_removed_at is null").orderBy("_seq").collect()
    expected, current = [], {}
    for r in valid:
        values = (r.firstName, r.lastName, r.age, r.gender, r.city, r.state, r.country)
        fits = all(len((v or "").rstrip(" ")) <= 20 for v in values if not isinstance(v, int))
        if r.id is None or r.id >= 2**31 or not fits or (r.id in current and current[r.id][0] == values):
            continue
        if r.id in current:
            expected[current[r.id][1]][-1] = r["_seq"]
        version = current[r.id][2] + 1 if r.id in current else 1
        current[r.id] = values, len(expected), version
        expected.append([r.id, version, *values, r["_seq"], None])
    want = sorted(map(tuple, expected), key=str)
    assert max(v[1] for v in want) > 1
    assert bag(q.user_history(spark, small)) == want
    wh = Warehouse.fresh(spark)
    middle = raw.approxQuantile("_seq", [0.6], 0.0)[0]
    assert jobs.record_user_history(wh, raw.where(F.col("_seq") <= middle)) > 0
    assert jobs.record_user_history(wh, raw.where(F.col("_seq") > middle)) > 0
    assert jobs.record_user_history(wh, raw) == 0
    assert bag(jobs.user_history(wh)) == want


def test_late_revenue_adds_up_to_the_fact(spark, small, whole):
    carts = {r["_seq"]: r["_ingested_at"] for r in raw_carts(spark, small).collect()}
    days = {r.time_id: r.date for r in whole.read("dim_time").collect()}
    expected = {}
    for r in whole.read("fact_sales").collect():
        key = days[r.time_id].replace(day=1), carts[r.cart_seq].date().replace(day=1)
        n, revenue = expected.get(key, (0, 0))
        expected[key] = n + 1, revenue + r.unit_price * r.quantity
    found = {(r.month, r.arrived): r for r in q.late_revenue(spark, small).collect()}
    assert {k: (r.sales, r.revenue) for k, r in found.items()} == expected
    for (month, arrived), r in found.items():
        assert r.revenue_so_far == sum(v for (m, a), (_, v) in expected.items() if m == month and a <= arrived)
