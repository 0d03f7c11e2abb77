"""A filter of fixed size that tells which hashes are surely not in a column.

It only spares work: values that pass are joined with the column afterwards, so
results are the same however full the filter is.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

BITS = 26
"""The filter has 2**26 bits (8 MB), whatever the size of the column."""


def build_filter(frame: DataFrame, hashed: Column) -> np.ndarray:
    """Set the bit that each 64-bit hash begins with. At most 2**(BITS - 6) numbers reach the driver, in parts."""
    slots = frame.select(F.shiftrightunsigned(hashed, 64 - BITS).alias("slot"))
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    filled = np.zeros(2 ** (BITS - 6), np.uint64)
    for row in slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toLocalIterator():
        filled[row.word] = np.array(row.bits).view(np.uint64)
    return filled


def may_contain(filled: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """Whether the bits that the hashes begin with are set."""
    slots = hashed >> np.uint64(64 - BITS)
    return (filled[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) > 0


def hash_id(number: int) -> np.ndarray:
    """The hash that Spark's xxhash64 function gives a BIGINT."""
    return np.array([xxh64_intdigest(number.to_bytes(8, "little", signed=True), 42)], np.uint64)


def may_hold(docs: DataFrame, ids: DataFrame) -> Column:
    """A condition on `docs` that is false only for documents surely not among `ids` (doc_id)."""
    shared = docs.sparkSession.sparkContext.broadcast(build_filter(ids, F.xxhash64(F.col("doc_id").cast("long"))))
    return F.udf(lambda i: i is not None and bool(may_contain(shared.value, hash_id(i))[0]), "boolean")(F.col("doc_id").cast("long"))


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents, with all their columns, whose doc_id is not among `ids`; only those that may be are shuffled."""
    ids = ids.select("doc_id").distinct()
    maybe = may_hold(docs, ids)
    removed = ids.withColumnRenamed("doc_id", "removed_doc_id")
    return docs.where(~maybe).unionByName(docs.where(maybe).join(removed, F.col("doc_id") == F.col("removed_doc_id"), "left_anti"))
