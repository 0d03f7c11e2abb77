"""Reports on customers and order value that hold by their own laws."""

from decimal import Decimal

from pyspark.sql import functions as F

from shopstar import queries as q
from shopstar.operators.customers import linked_accounts
from shopstar.schemas import RAW_USERS


def test_accounts_linked_through_a_chain(spark):
    # Made-up deliveries: 1-2 share an e-mail, 2-3 a tax number, 4 has only blanks in common.
    rows = [(1, "A@x.test ", "u1", None), (2, "a@x.test", " ", "77"), (3, None, "u3", " 77"), (4, " ", " ", "")]
    given = spark.createDataFrame(rows, "_seq long, email string, username string, cpf string")
    users = given.select(*(F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_USERS))
    found = {r["_seq"]: (r.customer, r.deliveries) for r in linked_accounts(users).collect()}
    assert found == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}


def test_waterfall_accounts_for_every_line(spark, small):
    rows = {r.outcome: r for r in q.revenue_waterfall(spark, small).collect()}
    assert len(rows) == 10
    lines = spark.read.parquet(f"{small}/raw_carts.parquet").agg(F.sum(F.greatest(F.size("products"), F.lit(0)))).first()[0]
    assert sum(r.lines for r in rows.values()) == lines
    fact = q.load_star_query(spark, small).agg(F.count("*"), F.sum(F.col("unit_price") * F.col("quantity"))).first()
    assert (rows["sold"].lines, rows["sold"].value) == (fact[0], Decimal(fact[1]))
    assert all(r.lines >= 0 and r.value >= 0 for r in rows.values())


def test_reopened_warehouse_shows_the_fact_s_revenue(spark, small):
    revenues = {r.revenue for r in q.reopen_warehouse(spark, small).collect()}
    assert len(revenues) == 1 and revenues.pop() > 0
