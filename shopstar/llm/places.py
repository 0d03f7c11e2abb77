"""Number the rows of a table in sorted order, without any task that sorts or counts all of them.

Rows are cut into ranges of a numeric key at approximate quantiles. The exact sizes
of the ranges, one short row each, give every range its offset; inside a range rows
are numbered by a window. The work is the same however many rows share a group,
as long as their keys differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOST_RANGES = 4096
HIGHEST = 2**63 - 1
TEXT_BYTES = 7
"""Bytes of a text that fit into a positive BIGINT."""


def text_key(text: Column) -> Column:
    """A number that never falls as texts rise in byte order; null texts come first."""
    first = F.rpad(F.hex(F.substring(F.encode(text, "UTF-8"), 1, TEXT_BYTES)), 2 * TEXT_BYTES, "0")
    return F.coalesce(F.conv(first, 16, 10).cast("long"), F.lit(-1))


def quantiles(key: Column, parts: int) -> Column:
    """Aggregate: the key's approximate bounds between `parts` parts of equally many rows."""
    return F.percentile_approx(key, [i / parts for i in range(1, parts)], 10 * parts)


def part_of(key: Column, bounds: list[int]) -> Column:
    """How many of the bounds are not above the key, found by halving."""
    bits = len(bounds).bit_length()
    padded = sorted(bounds) + [HIGHEST] * (2**bits - 1 - len(bounds))
    table = F.split(F.lit(",".join(map(str, padded))), ",").cast("array<long>")
    steps = F.array(*(F.lit(2**i) for i in reversed(range(bits)))) if bits else F.array().cast("array<int>")

    def halve(so_far: Column, step: Column) -> Column:
        at, key = so_far["at"], so_far["key"]
        return F.struct((at + F.when(F.element_at(table, at + step) <= key, step).otherwise(0)).alias("at"), key.alias("key"))

    # The key is part of the start, since what a step reads from outside is worked out anew in each.
    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), key.alias("key")), halve)["at"]


def with_places(rows: DataFrame, name: str, key: Column, order: list[str], group: list[str] | None = None, total: str = "_total") -> DataFrame:
    """Add `name`: each row's place, from 0, among its group's rows sorted by `order`; and `total`, the group's rows.

    `key` is a BIGINT that never falls along `order`. Rows equal in all of `order`
    get different places. `rows` is read three times, so it should be a stored table
    or cheap to repeat.
    """
    group = group or []
    parts = min(MOST_RANGES, 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    bounds = rows.agg(quantiles(key, parts)).first()[0] or []
    ranged = rows.withColumn("_range", part_of(key, sorted(set(bounds))))
    ranges = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(*(F.col(g).alias(f"_of_{g}") for g in group), F.col("_range").alias("_of_range"), F.coalesce(F.sum("_size").over(ranges), F.lit(0)).alias("_offset"), F.sum("_size").over(Window.partitionBy(*group)).alias(total))
    matches = F.col("_range") == F.col("_of_range")
    for g in group:
        matches &= F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    inside = F.row_number().over(Window.partitionBy(*group, "_range").orderBy(*order))
    numbered = ranged.withColumn("_inside", inside).join(offsets, matches, "left")  # all match; an inner join would first work out the range again to test it for null
    return numbered.withColumn(name, F.col("_offset") + F.col("_inside") - 1).select(*rows.columns, name, total)
