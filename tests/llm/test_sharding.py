import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopstar.llm.sharding import curve_index, shard_documents, write_shards

SCHEMA = "doc_id long, text string, source string, lang string, n_chars int, shard string, slot int"


def documents(spark, n):
    """Made-up rows of which a third share all their dimensions; some are null and some rows repeat."""
    rows = [(i, f"text {i}", "src1" if i % 3 == 0 else f"src{i % 17}" if i % 5 else None, "en" if i % 3 == 0 else "fr" if i % 2 else None, 10 if i % 3 == 0 else i * i % 977, "x", 0) for i in range(n)]
    return spark.createDataFrame(rows + rows[:2], SCHEMA)


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_every_cell_and_goes_on_to_a_neighbour(spark, dimensions, bits):
    points = list(itertools.product(range(2**bits), repeat=dimensions))
    names = [f"c{i}" for i in range(dimensions)]
    frame = spark.createDataFrame(points, ",".join(f"{n} int" for n in names))
    along = sorted((r.at, r[:-1]) for r in frame.withColumn("at", curve_index([F.col(n) for n in names], bits)).collect())
    assert [at for at, _ in along] == list(range(len(points)))
    assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for (_, x), (_, y) in itertools.pairwise(along))


@pytest.mark.parametrize("n", [0, 1, 5, 1000])
def test_shards_are_even_and_slots_have_no_gaps(spark, n):
    docs = documents(spark, n)
    found = shard_documents(docs.repartition(3), 16).collect()
    assert Counter(r.doc_id for r in found) == Counter(r.doc_id for r in docs.collect())
    slots = {k: sorted(r.slot for r in found if r.shard == k) for k in range(16)}
    assert all(s == list(range(len(s))) for s in slots.values())
    sizes = [len(s) for s in slots.values()]
    assert sum(sizes) == len(found) and max(sizes) - min(sizes) <= 1


def test_order_does_not_depend_on_partitions(spark):
    docs = documents(spark, 300)
    assert sorted(shard_documents(docs, 7).collect(), key=str) == sorted(shard_documents(docs.repartition(9), 7).collect(), key=str)


def test_readers_can_skip_shards_by_any_dimension(spark, tmp_path):
    rows = [(i, "", f"src{a:02}", f"l{b:02}", c, None, None) for i, (a, b, c) in enumerate(itertools.product(range(16), repeat=3))]
    write_shards(spark.createDataFrame(rows, SCHEMA).repartition(4), str(tmp_path / "shards"), 64)
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert stored.count() == len(rows)
    ends = stored.groupBy("shard").agg(*(f(c).alias(f"{c}_{n}") for c in ("source", "lang", "n_chars") for n, f in (("low", F.min), ("high", F.max)))).collect()
    for dimension, value in (("source", "src05"), ("lang", "l05"), ("n_chars", 5)):
        # With cubes of 4 x 4 x 4 values, a quarter of the shards hold any one value; bounds are approximate.
        assert sum(r[f"{dimension}_low"] <= value <= r[f"{dimension}_high"] for r in ends) <= 20
