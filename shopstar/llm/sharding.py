"""Shards that hold documents alike in several respects, by their order along a Hilbert curve.

Each dimension is quantised into cells of about equally many documents. A Hilbert
curve visits the cells so that neighbours on it are neighbours in every dimension,
and its order is cut into runs of equal length. A shard, and each file and row
group in it, then spans a narrow range of every dimension, so that readers skip
most files whichever dimension they filter by.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shopstar.llm.places import part_of, quantiles, text_key, with_places

DIMENSIONS = ("source", "lang", "n_chars")
BITS = 6
"""Each dimension has 2**BITS cells."""

def curve_steps(dimensions: int) -> tuple[list[int], list[int]]:
    """The Hilbert curve as an automaton over the cells' bits, from the highest down.

    A state is the corner where the curve enters a cube and the axis along which it
    leaves. For state * 2**dimensions + corner, the lists give the corner's place on
    the curve and the state inside it.
    """
    corners = 2**dimensions

    def turn(bits: int, by: int) -> int:
        by %= dimensions
        return (bits << by | bits >> (dimensions - by)) & (corners - 1)

    def gray(place: int) -> int:
        return place ^ place >> 1

    def axis(place: int) -> int:
        """Axis along which the curve leaves the sub-cube at a place: the trailing ones of the odd neighbour."""
        if place == 0:
            return 0
        odd = place if place % 2 else place - 1
        return ((odd + 1 & ~odd).bit_length() - 1) % dimensions

    place_of = {gray(place): place for place in range(corners)}
    places, states = [], []
    for entry in range(corners):
        for along in range(dimensions):
            for corner in range(corners):
                place = place_of[turn(corner ^ entry, -along - 1)]
                enters = 0 if place == 0 else gray(2 * ((place - 1) // 2))
                places.append(place)
                states.append((entry ^ turn(enters, along + 1)) * dimensions + (along + axis(place) + 1) % dimensions)
    return places, states


def curve_index(cells: list[Column], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of a point with these cells, each of `bits` bits."""
    places, states = (F.array(*map(F.lit, table)) for table in curve_steps(len(cells)))
    corners = 2 ** len(cells)

    def corner(bit: int) -> Column:
        return reduce(Column.__add__, (F.shiftright(cell, bit).bitwiseAND(1) * 2**i for i, cell in enumerate(cells)))

    def step(so_far: Column, corner: Column) -> Column:
        at = so_far["state"] * corners + corner + 1
        return F.struct(F.element_at(states, at).alias("state"), (so_far["index"] * corners + F.element_at(places, at)).alias("index"))

    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("index"))
    return F.aggregate(F.array(*map(corner, reversed(range(bits)))), start, step)["index"]


def dimension_keys(docs: DataFrame, dimensions: tuple[str, ...]) -> list[Column]:
    """A number for each dimension that follows its order. Texts are told by what follows the beginning they all share."""
    texts = [d for d in dimensions if isinstance(docs.schema[d].dataType, StringType)]
    ends = docs.agg(F.lit(1), *(f(d) for d in texts for f in (F.min, F.max))).first()[1:]
    shared = {}
    for d, low, high in zip(texts, ends[::2], ends[1::2], strict=True):
        pairs = list(zip(low or "", high or "", strict=False))
        shared[d] = next((i for i, (a, b) in enumerate(pairs) if a != b), len(pairs))
    return [text_key(F.substring(d, shared[d] + 1, 2**31 - 1)) if d in shared else F.coalesce(F.col(d).cast("long"), F.lit(-(2**62))) for d in dimensions]


def shard_documents(docs: DataFrame, shards: int, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """The documents with `shard` and `slot`, their place in it from 0, both along the Hilbert curve.

    Shards differ by one row at most. Nulls come first in their dimension; if any
    dimension has a single value, the others decide. Repeated rows get slots of
    their own. With fewer documents than shards, some shards stay empty; an empty
    table gives no rows. Columns named shard or slot are replaced. `docs` is read
    several times, all but once for its dimensions and doc_id alone, and should be a
    stored table.
    """
    docs = docs.drop("shard", "slot")
    keys = dimension_keys(docs, dimensions)
    bounds = docs.agg(*(quantiles(k, 2**BITS) for k in keys)).first()
    # A frequent value's bound is repeated, so that the cells after it lie as far off as its rows are many.
    cells = [part_of(k, sorted(b or [])) for k, b in zip(keys, bounds, strict=True)]
    rest = 63 - BITS * len(dimensions)  # bits below the curve index, which spread the documents of one cell
    spread = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - rest)
    cell_columns = {f"_cell{i}": cell for i, cell in enumerate(cells)}
    along = docs.withColumns(cell_columns).withColumn("_along", F.shiftleft(curve_index([F.col(c) for c in cell_columns]), rest) + spread).drop(*cell_columns)
    placed = with_places(along, "_place", F.col("_along"), ["_along", *docs.columns])
    placed = placed.withColumn("shard", F.expr(f"_place * {shards} div _total").cast("int"))
    first = F.expr(f"(shard * _total + {shards - 1}) div {shards}")
    return placed.withColumn("slot", F.col("_place") - first).drop("_along", "_place", "_total")


def write_shards(docs: DataFrame, path: str, shards: int, dimensions: tuple[str, ...] = DIMENSIONS) -> None:
    """Write each shard as a folder `shard=<number>` of Parquet files sorted along the curve.

    Tasks take runs of rows, not whole shards, so a shard may be larger than a task's share.
    """
    placed = shard_documents(docs, shards, dimensions).repartitionByRange("shard", "slot")
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
