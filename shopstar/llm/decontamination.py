"""Find benchmark passages inside documents by winnowed fingerprints.

Of every WINDOW consecutive runs of RUN words, the one with the smallest hash
is a fingerprint. Any shared passage of RUN + WINDOW - 1 words therefore has a
fingerprint in common, whatever surrounds it. Documents and benchmark items are
joined on fingerprints, and each match is extended word by word to the passage
that both share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm.membership import build_filter, may_contain
from shopstar.llm.rows import map_rows, texts
from shopstar.llm.words import hashes, plain_words, runs

PASSAGE = 10
"""Words that a document must share with an item in one piece; a shorter item must be shared whole."""
RUN = 5
WINDOW = PASSAGE - RUN + 1

FINGERPRINTS = pa.schema(
    [
        ("fingerprint", pa.int64()),
        ("at", pa.int64()),
        ("before", pa.int64()),
        ("length", pa.int64()),
        ("context", pa.list_(pa.int64())),
    ]
)
"""A run's hash, its first word's number, words of context before it, its length, and the hashes of run and context."""


def winnow(values: np.ndarray, window: int) -> np.ndarray:
    """Positions that hold the smallest value of any `window` consecutive values, ties included."""
    if len(values) <= window:
        return np.flatnonzero(values == values.min()) if len(values) else np.empty(0, np.int64)
    lowest = values[: len(values) - window + 1]
    for offset in range(1, window):
        lowest = np.minimum(lowest, values[offset : offset + len(lowest)])
    # A value is its window's smallest if the highest of the minima around it equals it.
    highest = np.zeros_like(values)
    for offset in range(window):
        part = highest[offset : offset + len(lowest)]
        np.maximum(part, lowest, out=part)
    return np.flatnonzero(values == highest)


def fingerprints(hashed: np.ndarray, kinds: list[tuple[int, int]], filter_bits: np.ndarray | None = None) -> list[tuple]:
    """Rows of FINGERPRINTS for each kind: length of the runs, and of how many the smallest is taken."""
    found = []
    for length, window in kinds:
        values = runs(hashed, length)
        places = winnow(values, window) if window > 1 else np.arange(len(values))
        if filter_bits is not None and len(places):
            places = places[may_contain(filter_bits, values[places])]
        signed = hashed.view(np.int64)
        for place in places.tolist():
            start = max(0, place - window + 1)
            context = signed[start : place + length + window - 1]
            found.append((int(values[place].view(np.int64)), place, place - start, length, context.tolist()))
    return found


def extend(before: int, context: list[int], other_before: int, other: list[int], length: int) -> tuple[int, int]:
    """Words that two contexts share before and after their common run; (-1, -1) if the runs themselves differ."""
    if context[before : before + length] != other[other_before : other_before + length]:
        return -1, -1
    left = right = 0
    while left < min(before, other_before) and context[before - left - 1] == other[other_before - left - 1]:
        left += 1
    after, other_after = context[before + length :], other[other_before + length :]
    while right < min(len(after), len(other_after)) and after[right] == other_after[right]:
        right += 1
    return left, right


def item_fingerprints(benchmark: DataFrame) -> DataFrame:
    """item_id with its FINGERPRINTS; an item of fewer than PASSAGE words is one run."""

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for item_id, text in rows:
            hashed = hashes(plain_words(text))
            if len(hashed):
                kinds = [(RUN, WINDOW)] if len(hashed) >= PASSAGE else [(len(hashed), 1)]
                yield from ((item_id, *x) for x in fingerprints(hashed, kinds))

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    return map_rows(items, run, pa.schema([("item_id", pa.string()), *FINGERPRINTS]))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, the words that lie in passages it shares with benchmark items.

    A passage is PASSAGE consecutive words of an item, or the whole of a shorter
    item. Returns doc_id, n_words, n_hit (words inside shared passages), items
    (ids of the items shared with, as sorted strings) and contaminated.

    Rows that repeat a doc_id with the same text count once. Null and empty texts
    have no words and share nothing. Items without an id still mark words. Of the
    columns only doc_id, item_id and text are read.
    """
    items = item_fingerprints(benchmark)
    short = items.where(F.size("context") == F.col("length")).select("length").distinct().collect()  # below PASSAGE
    kinds = [(RUN, WINDOW), *((r.length, 1) for r in short)]
    shared = docs.sparkSession.sparkContext.broadcast((build_filter(items, F.col("fingerprint")), kinds))

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        bits, kinds = shared.value
        names = FINGERPRINTS.names
        for doc_id, text in rows:
            hashed = hashes(plain_words(text))
            yield doc_id, len(hashed), [dict(zip(names, x, strict=True)) for x in fingerprints(hashed, kinds, bits)]

    def match(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, n_words, at, before, length, context, item_id, other_before, other in rows:
            if other is not None:
                left, right = extend(before, context, other_before, other, length)
                if left >= 0 and (left + length + right >= PASSAGE or len(other) == length):
                    yield doc_id, n_words, item_id, at - left, at + length + right - 1
                    continue
            yield doc_id, n_words, None, None, None

    read_schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("found", pa.list_(pa.struct(list(FINGERPRINTS))))])
    found = map_rows(texts(docs), read, read_schema).select("doc_id", "n_words", F.explode_outer("found").alias("x")).select("doc_id", "n_words", "x.*")
    # Documents without a fingerprint join under a value of their own, so that they spread over all tasks.
    found = found.withColumn("fingerprint", F.coalesce("fingerprint", F.xxhash64("doc_id")))
    theirs = items.select("fingerprint", "item_id", F.col("before").alias("other_before"), F.col("context").alias("other"))
    joined = found.join(theirs, "fingerprint", "left").select("doc_id", "n_words", "at", "before", "length", "context", "item_id", "other_before", "other")
    matched = map_rows(
        joined, match, pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("item_id", pa.string()), ("first", pa.int64()), ("last", pa.int64())])
    )
    spans = F.collect_set(F.when(F.col("first").isNotNull(), F.struct("first", "last")))
    places = F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["last"]))))
    return (
        matched.groupBy("doc_id", "n_words")
        .agg(F.size(places).cast("long").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
        .withColumn("contaminated", F.col("n_hit") > 0)
    )
