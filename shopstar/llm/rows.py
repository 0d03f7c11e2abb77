"""Row streams over Arrow: run a generator of rows inside Spark's tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

BATCH_ROWS = 256
"""Rows per Arrow batch handed back to Spark, so that long texts stay small in memory."""


def map_rows(
    frame: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: pa.Schema, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Apply `function` to the stream of each partition's rows and return the rows that it yields."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[tuple] = []
        slices = (b.slice(at, BATCH_ROWS) for b in batches for at in range(0, b.num_rows, BATCH_ROWS))
        rows = (row for piece in slices for row in zip(*(c.to_pylist() for c in piece.columns), strict=True))
        for row in function(rows):
            pending.append(row)
            if len(pending) == batch_rows:
                yield to_batch(pending, schema)
                pending = []
        if pending:
            yield to_batch(pending, schema)

    return frame.mapInArrow(run, from_arrow_schema(schema))


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def texts(docs: DataFrame) -> DataFrame:
    """doc_id and whole text of each document; a null text counts as empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def fold(doc_id: Column | str, folds: int) -> Column:
    """The fold, from 0 to folds - 1, that a document belongs to: crc32 of its id's digits, modulo `folds`."""
    return F.crc32((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string").cast("binary")) % folds
