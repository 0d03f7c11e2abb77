"""Document quality from a small convolutional network over raw bytes.

Filters slide over the text's bytes; each filter's strongest response anywhere
in the document feeds one logistic output. A filter over one-hot bytes is a sum
of table rows, so no embedding or matrix library beyond numpy is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm.rows import fold, map_rows, texts

WIDTH = 6
"""Bytes that a filter sees."""
FILTERS = 16
CHUNK = 4096
"""Bytes per chunk; neighbours overlap by WIDTH - 1, so every window of the text lies in one."""
SAMPLE = 1000
"""Labelled documents of each class that the network is fitted on, at most."""
SAMPLE_CHUNKS = 4
"""Chunks of each sampled document, evenly spaced over its text, at most."""
EPOCHS = 6

SCORES = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])


@dataclass(frozen=True)
class Network:
    tables: np.ndarray
    """Filter weights by offset in the window, byte and filter."""
    output: np.ndarray
    """Output weight of each filter, then the bias."""


def chunks(text: bytes) -> Iterator[np.ndarray]:
    """Overlapping chunks that cover the whole text; a shorter text is padded to one window."""
    data = np.frombuffer(text.ljust(WIDTH, b"\0"), np.uint8)
    for start in range(0, len(data) - WIDTH + 1, CHUNK - WIDTH + 1):
        yield data[start : start + CHUNK]


def responses(tables: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    """Response of every filter at every window of the chunk."""
    n = len(chunk) - WIDTH + 1
    total = tables[0].take(chunk[:n], axis=0)
    for offset in range(1, WIDTH):
        total += tables[offset].take(chunk[offset : offset + n], axis=0)
    return total


def pooled(tables: np.ndarray, text: bytes) -> np.ndarray:
    """Strongest response of each filter over the whole text, squashed to -1..1."""
    return np.tanh(np.max([responses(tables, c).max(axis=0) for c in chunks(text)], axis=0))


def score(network: Network, text: bytes) -> float:
    """Probability that the text has label 1."""
    logit = pooled(network.tables, text) @ network.output[:-1] + network.output[-1]
    return float(1 / (1 + np.exp(-logit)))


def fit(samples: list[tuple[list[bytes], int]], seed: int = 0) -> Network:
    """Fit by stochastic gradient descent (Adagrad); only each filter's strongest window learns.

    Classes weigh by their share in the samples. Without two classes, the
    network gives every text the share of label 1, or 0.5 without samples.
    """
    random = np.random.default_rng(seed)
    tables = random.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32)
    output = np.append(random.normal(0, 0.5, FILTERS), 0.0).astype(np.float32)
    ones = sum(label for _, label in samples)
    if ones in (0, len(samples)):
        share = (ones + 0.5) / (len(samples) + 1)
        return Network(tables, np.append(np.zeros(FILTERS), np.log(share / (1 - share))).astype(np.float32))
    seen_tables, seen_output = np.full_like(tables, 1e-3), np.full_like(output, 1e-3)
    offsets = np.arange(WIDTH)[:, None]
    for _ in range(EPOCHS):
        for at in random.permutation(len(samples)):
            pieces, label = samples[at]
            best, windows = np.full(FILTERS, -np.inf, np.float32), np.zeros((WIDTH, FILTERS), np.uint8)
            for data in pieces:
                for chunk in chunks(data):
                    found = responses(tables, chunk)
                    where = found.argmax(axis=0)
                    top = found[where, np.arange(FILTERS)]
                    better = top > best
                    best[better] = top[better]
                    windows[:, better] = chunk[where + offsets][:, better]
            features = np.append(np.tanh(best), 1).astype(np.float32)
            error = 1 / (1 + np.exp(-(features @ output))) - label
            slope = error * output[:-1] * (1 - features[:-1] ** 2)
            seen_output += (error * features) ** 2
            cells = (offsets, windows, np.arange(FILTERS))
            seen_tables[cells] += slope**2
            tables[cells] -= 0.1 * slope / np.sqrt(seen_tables[cells])
            output -= 0.1 * error * features / np.sqrt(seen_output)
    return Network(tables, output)


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """(doc_id, label, text) of at most `per_class` labelled documents of each class, picked by a hash of the id."""
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    picked = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)]
    return texts(docs).join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").select("doc_id", "label", "text")


def spread_chunks(text: str) -> list[bytes]:
    """The text's bytes, or SAMPLE_CHUNKS chunks evenly spaced over a longer text."""
    data = text.encode()
    if len(data) <= SAMPLE_CHUNKS * CHUNK:
        return [data]
    return [data[int(start) :][:CHUNK] for start in np.linspace(0, len(data) - CHUNK, SAMPLE_CHUNKS)]


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE) -> Network:
    """Fit the network on a bounded sample of labelled documents."""
    schema = pa.schema([("doc_id", pa.int64()), ("label", pa.int32()), ("pieces", pa.list_(pa.binary()))])
    sample = map_rows(sample_labelled(docs, labels, "quality", per_class), lambda rows: ((i, y, spread_chunks(t)) for i, y, t in rows), schema)
    return fit([(r.pieces, r.label) for r in sorted(sample.collect(), key=lambda r: r.doc_id)])


def score_documents(docs: DataFrame, network: Network) -> DataFrame:
    """doc_id and score (0 to 1) of each document's whole text; null and empty texts get the score of no content."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    return map_rows(texts(docs), lambda rows: ((doc_id, score(shared.value, text.encode())) for doc_id, text in rows), SCORES)


def quality(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out_fold: int = 1) -> DataFrame:
    """Score every document for quality, learning only from labels outside the held-out fold.

    Returns doc_id, held_out, score and predicted (1 from 0.5 on). Each row of
    `docs` gives one row, repeated ones too; an empty table gives none. Null
    labels are ignored, and of the columns only doc_id, text and the label are read.
    """
    network = train(docs, labels.where(fold("doc_id", folds) != held_out_fold))
    scored = score_documents(docs, network)
    return scored.select("doc_id", (fold("doc_id", folds) == held_out_fold).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
