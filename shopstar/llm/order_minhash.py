"""Fingerprints whose likeness follows edit distance (order min-hash).

A text's runs of RUN characters, each numbered by occurrence so that repeats
differ, are hashed by many functions. For each function the PICKED smallest
runs are taken, put back in text order, and hashed together: two texts agree
on a part only if they share those runs in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shopstar.llm.rows import map_rows
from shopstar.llm.words import mix, runs

RUN = 5
PICKED = 2
PARTS = 64
"""Hash functions, and so 16-bit parts of a fingerprint."""
BLOCK = 1 << 17
"""Hash values held at a time."""

random = np.random.default_rng(7)
FACTORS = random.integers(0, 2**31, PARTS, np.uint32) * np.uint32(2) + np.uint32(1)
MASKS = random.integers(0, 2**32, PARTS, np.uint32)


def numbered_runs(text: str) -> np.ndarray:
    """32-bit hashes of the text's runs, each with its occurrence number; a shorter text is padded to one run."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if len(points) < RUN:
        points = np.append(points, np.full(RUN - len(points), 2**32, np.uint64))
    hashed = runs(points, RUN)
    places = np.arange(len(hashed), dtype=np.uint64)
    # Equal runs lie side by side, in text order, once hash and place are sorted as one number.
    ordered = np.sort((hashed & ~np.uint64(0xFFFFFFFF)) | places)
    keys = ordered >> np.uint64(32)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    occurrence = places - np.repeat(places[first], np.diff(np.append(first, len(keys))))
    numbered = np.empty(len(hashed), np.uint32)
    numbered[ordered & np.uint64(0xFFFFFFFF)] = mix(keys + (occurrence << np.uint64(32))) >> np.uint64(32)
    return numbered


def fingerprint(text: str) -> np.ndarray:
    """PARTS numbers of 16 bits; equal texts have equal fingerprints."""
    values = numbered_runs(text)
    places = np.empty((PARTS, PICKED), np.int64)
    step = max(1, BLOCK // len(values))
    for start in range(0, PARTS, step):
        block = (values ^ MASKS[start : start + step, None]) * FACTORS[start : start + step, None]
        rows = np.arange(len(block))
        for pick in range(PICKED):
            places[start : start + step, pick] = lowest = block.argmin(axis=1)
            block[rows, lowest] = 0xFFFFFFFF
    places.sort(axis=1)
    picked = values[places].astype(np.uint64)
    return (mix(picked[:, 0] << np.uint64(32) | picked[:, 1]) >> np.uint64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal parts, from 0 to 1."""
    return float((a == b).mean())


def fingerprint_texts(frame: DataFrame, columns: list[str], pairs: list[tuple[str, str]], keep: list[str] | None = None) -> DataFrame:
    """Fingerprint the text columns of each row and compare the given pairs of them.

    Returns doc_id, the columns named in `keep`, `<column>_fingerprint` (hex) for
    each text column and `<one>_<other>_likeness` for each pair. Null texts count
    as empty, which have a fingerprint of their own. Each row gives one row;
    other columns are ignored.
    """
    kept = frame.select("doc_id", *(keep or []))
    made = [*((f"{c}_fingerprint", pa.string()) for c in columns), *((f"{a}_{b}_likeness", pa.float64()) for a, b in pairs)]

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        known = lru_cache(maxsize=2 * len(columns))(fingerprint)  # neighbouring rows often share texts
        for row in rows:
            own, given = row[: -len(columns)], row[-len(columns) :]
            found = dict(zip(columns, map(known, given), strict=True))
            yield *own, *(found[c].tobytes().hex() for c in columns), *(likeness(found[a], found[b]) for a, b in pairs)

    whole = frame.select(*kept.columns, *(F.coalesce(c, F.lit("")).alias(f"{c}_text") for c in columns))
    return map_rows(whole, run, pa.schema([*to_arrow_schema(kept.schema), *made]))
