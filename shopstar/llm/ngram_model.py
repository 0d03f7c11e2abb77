"""Log-probabilities of texts under a smoothed word n-gram model, run as a backoff automaton.

A state is the run of up to ORDER - 1 tokens that a text has just come through.
It has an arc for every token that the corpus has after this run, and a failure
arc to the run without its first token. The empty run, the last state, has an arc
for every known word and one for all unknown words. The failure arc's weight is
the share of chance that the state leaves to shorter runs. The arc that a text
takes leads to its next state, and the text's score is the sum over its arcs.

The model has every n-gram of the corpus, however rare, and grows with it. No
task holds it whole: n-grams are dealt out by their hash, counted there, and each
chunk of documents gets back the counts of its own n-grams, which are the part of
the automaton that its texts pass through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shopstar.llm.rows import fold, map_rows
from shopstar.llm.word_chunks import Chunk, chunk_words, join_back, open_chunk, pack, unpack
from shopstar.llm.words import FACTOR, hashes, mix, spaced_words
from shopstar.session import new_run_dir

ORDER = 3
"""Tokens of an n-gram, the predicted one included; at most 3, as two bits of a key tell its size."""
FAILURE_WEIGHT, FAILURE_POWER = 3.0, 0.9
"""A state seen n times fails as often as if it had been left so on FAILURE_WEIGHT * n ** FAILURE_POWER more occasions.

Frequent runs have more different successors, but fewer for each occurrence.
"""
WORD_DISCOUNT = 0.5
"""Taken off every word's count and left for unknown words."""
END = hashes([b"\n"])
"""Ends each text and stands before its first word; words never contain it."""
CHUNK_WORDS = 1_300_000
"""Words per chunk, unless one document has more; counting a chunk takes about 70 bytes of memory for each."""
CHUNKS_PER_PART = 2
"""The n-grams are dealt out into one part for so many chunks, so that parts stay about as large whatever the corpus."""

GRAMS = pa.schema([("part", pa.int64()), ("chunk", pa.int64()), ("grams", pa.binary())])
TOTALS = pa.schema([("chunk", pa.int64()), ("part", pa.int64()), ("totals", pa.binary()), ("words", pa.int64()), ("tokens", pa.int64())])
"""Totals of a chunk's n-grams in a part. One row of each part has its number of known tokens and their total."""
SCORES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_tokens", pa.int64()),
        ("n_known", pa.int64()),
        ("train_tokens", pa.int64()),
        ("base_score", pa.float64()),
        ("score", pa.float64()),
    ]
)


class Arcs(NamedTuple):
    """The arcs of n-grams of one size that a chunk's texts pass through, each once."""

    keys: np.ndarray
    """Hash of the n-gram, with its size in the lowest two bits."""
    states: np.ndarray
    """The state that the arc leaves, named by the arc of the size below that leads to it."""
    failures: np.ndarray
    """The arc of the size below for the same token, taken when the state fails."""
    path: np.ndarray
    """The arc at each token of the texts; -1 where the n-gram would start before its document."""


def ascending(keys: np.ndarray, bits: int) -> np.ndarray:
    """Places of the keys, which have `bits` bits, in ascending order.

    Sorting numbers that hold key and place is much faster than sorting places by keys. Where both
    don't fit into 64 bits, the lowest bits of the key don't count.
    """
    width = len(keys).bit_length()
    lost = max(bits + width - 64, 0)
    packed = keys >> np.uint64(lost)
    packed <<= np.uint64(width)
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= np.uint64(2**width - 1)
    return packed.view(np.int64)


def number(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, and for each key the place of its like among them."""
    order = ascending(keys, bits) if bits + len(keys).bit_length() <= 64 else np.argsort(keys)
    ordered = keys[order]
    first = np.append(True, ordered[1:] != ordered[:-1])[: len(keys)]
    numbers = np.empty(len(keys), np.int32)
    numbers[order] = np.cumsum(first, dtype=np.int32) - 1
    return ordered[first], numbers


def find_arcs(chunk: Chunk) -> tuple[list[Arcs], np.ndarray]:
    """The arcs of each size that the chunk's documents pass through, and where documents start.

    Documents stand one after another, each with an end before and after its words.
    """
    lengths = chunk.lengths.astype(np.int64)
    ends = np.cumsum(lengths)
    tokens = np.insert(chunk.codes.astype(np.int32), np.append(ends - lengths, ends), len(chunk.words))
    starts = np.cumsum(lengths + 2) - lengths - 2
    words = np.append(hashes(chunk.words), END)
    none = np.zeros(len(words), np.int32)
    arcs = [Arcs(words & ~np.uint64(3) | np.uint64(1), none, none, tokens)]
    for size in range(2, ORDER + 1):
        shorter = arcs[-1]
        there = np.append(False, shorter.path[:-1] >= 0)
        there[starts] = False
        n = np.uint64(len(words))
        steps = shorter.path[:-1][there[1:]].astype(np.uint64)
        steps *= n
        steps += tokens[there].astype(np.uint64)
        steps, numbers = number(steps, (len(shorter.keys) * len(words)).bit_length())
        states = (steps // n).astype(np.int32)
        keys = mix(shorter.keys[states] * FACTOR + words[steps % n]) & ~np.uint64(3) | np.uint64(size)
        failures = np.empty(len(steps), np.int32)
        failures[numbers] = shorter.path[there]
        path = np.full(len(tokens), -1, np.int32)
        path[there] = numbers
        arcs.append(Arcs(keys, states, failures, path))
    return arcs, starts


def count_grams(chunk: Chunk, counted: Callable[[int], bool]) -> tuple[np.ndarray, np.ndarray]:
    """The chunk's n-grams in ascending order, and how often the documents to be counted have each."""
    arcs, starts = find_arcs(chunk)
    own = np.repeat([counted(doc_id) for doc_id in chunk.doc_ids.tolist()], chunk.lengths.astype(np.int64) + 2)
    own[starts] = False
    n = np.concatenate([np.bincount(a.path[own & (a.path >= 0)], minlength=len(a.keys)).astype(np.uint32) for a in arcs])
    keys = np.concatenate([a.keys for a in arcs])
    del arcs
    order = ascending(keys, 64)
    return keys[order], n[order]


def deal_grams(chunks: DataFrame, parts: int, counted: Callable[[int], bool]) -> DataFrame:
    """GRAMS: the n-grams of each chunk by parts, and how often the documents to be counted have them."""

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        # Parts are told by the highest 32 bits, by which `ascending` always sorts.
        bounds = np.array([2**32 * part // parts for part in range(1, parts)], np.uint64)
        for chunk_number, content in rows:
            keys, n = count_grams(open_chunk(content), counted)
            for part, (a, b) in enumerate(pairwise([0, *np.searchsorted(keys >> np.uint64(32), bounds).tolist(), len(keys)])):
                if a < b:
                    yield part, chunk_number, pack([np.diff(keys[a:b], prepend=np.uint64(0)), n[a:b]])

    return map_rows(chunks, run, GRAMS, batch_rows=16)


def add_up(grams: pa.Table) -> pa.Table:
    """TOTALS of one part's GRAMS."""
    deltas, n = zip(*(unpack(packed, [np.uint64, np.uint32]) for packed in grams["grams"].to_pylist()), strict=True)
    keys = np.concatenate([np.cumsum(d, dtype=np.uint64) for d in deltas])
    order = np.argsort(keys, kind="stable")  # which merges the chunks' sorted runs
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sums = np.add.reduceat(np.concatenate(n)[order], first, dtype=np.uint64)
    words = sums[(keys[first] & np.uint64(3) == 1) & (sums > 0)]
    totals = np.empty(len(keys), np.uint64)
    totals[order] = np.repeat(sums, np.diff(first, append=len(keys)))
    rest = [0] * (len(n) - 1)
    packed = [pack([x]) for x in np.split(totals, np.cumsum([len(x) for x in n])[:-1])]
    columns = [grams["chunk"], grams["part"], packed, [len(words), *rest], [int(words.sum()), *rest]]
    return pa.table(dict(zip(TOTALS.names, columns, strict=True)), schema=TOTALS)


def failure_weight(n: np.ndarray | float) -> np.ndarray | float:
    """Weight of the failure arc of a state seen n times, as a number of occurrences beside those."""
    return FAILURE_WEIGHT * np.maximum(n, 1.0) ** FAILURE_POWER


def weigh_arcs(arcs: list[Arcs], counts: list[np.ndarray], train_tokens: int, distinct: int) -> list[np.ndarray]:
    """Chance of each arc's token in the arc's state, for all sizes. `counts` has how often the corpus has each n-gram."""
    unknown = WORD_DISCOUNT * distinct / train_tokens if train_tokens else 1.0
    chances = [np.where(counts[0] > 0, (counts[0] - WORD_DISCOUNT) / max(train_tokens, 1), unknown)]
    for size in range(1, len(arcs)):
        state = counts[size - 1][arcs[size].states]
        failing = failure_weight(state)
        chances.append((counts[size] + failing * chances[-1][arcs[size].failures]) / (state + failing))
    return chances


def follow(arcs: list[Arcs], weights: list[np.ndarray]) -> np.ndarray:
    """Weight of the arc that the texts take at each token: that of the longest n-gram within the document."""
    taken = weights[0][arcs[0].path]
    for longer, weight in zip(arcs[1:], weights[1:], strict=True):
        there = longer.path >= 0
        taken[there] = weight[longer.path[there]]
    return taken


def score_corpus(docs: DataFrame, folds: int = 7, held_out_fold: int = 2) -> DataFrame:
    """Score every document with a model of those outside the held-out fold, beside a word baseline.

    Tokens are words and each text's end. Unknown words count as one token, as
    they do for the baseline.

    Returns doc_id, held_out, n_tokens, n_known (tokens that the training
    documents have), train_tokens, base_score (as if tokens came independently,
    with one added to every count) and score, both log10 probabilities. Null and
    empty texts consist of their end. Documents need distinct ids; other columns
    are ignored.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "words")
    chunk_words(docs, spaced_words, CHUNK_WORDS).write.parquet(f"{path}/chunks", compression="none")
    chunks = spark.read.parquet(f"{path}/chunks")
    parts = -(-chunks.count() // CHUNKS_PER_PART)
    grams = deal_grams(chunks, parts, lambda doc_id: crc32(str(doc_id).encode()) % folds != held_out_fold)
    grams.groupBy("part").applyInArrow(add_up, from_arrow_schema(TOTALS)).write.parquet(f"{path}/totals", compression="none")
    totals = spark.read.parquet(f"{path}/totals")
    distinct, train_tokens = (n or 0 for n in totals.agg(F.sum("words"), F.sum("tokens")).first())

    def assemble(chunk: Chunk, found: pa.Table) -> pa.Table:
        arcs, starts = find_arcs(chunk)
        known = np.concatenate([next(unpack(packed, [np.uint64])) for packed in found["totals"].to_pylist()])
        counts = np.empty(len(known))
        counts[ascending(np.concatenate([a.keys for a in arcs]), 64)] = known
        counts = np.split(counts, np.cumsum([len(a.keys) for a in arcs])[:-1])
        chances = weigh_arcs(arcs, counts, train_tokens, distinct)
        words = arcs[0].path
        values = np.stack([(counts[0] > 0)[words], np.log10(counts[0] + 1)[words], follow(arcs, [np.log10(c) for c in chances])])
        values[:, starts] = 0
        sums = np.add.reduceat(values, starts, axis=1)
        lengths = chunk.lengths.astype(np.int64) + 1
        base = sums[1] - lengths * np.log10(train_tokens + distinct + 1.0)
        columns = [chunk.doc_ids, lengths, sums[0], np.full(len(lengths), train_tokens), base, sums[2]]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SCORES, strict=True)], schema=SCORES)

    scored = join_back(chunks, totals.select("chunk", "part", "totals"), "part", assemble, SCORES)
    return scored.select("doc_id", (fold("doc_id", folds) == held_out_fold).alias("held_out"), *SCORES.names[1:])
