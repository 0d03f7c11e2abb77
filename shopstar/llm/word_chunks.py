"""Corpora as chunks of word numbers, so that work on distinct words is done once.

A chunk holds some documents as numbers of its own distinct words. Only those
distinct words, about an eighth of all, are shuffled; what is found out about them
is joined back to the chunk, where the documents are put together by position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from shopstar.llm.rows import map_rows, texts

CHUNK_WORDS = 1_500_000
"""Words per chunk if none are given, unless one document has more."""

CHUNKS = pa.schema([("chunk", pa.int64()), ("content", pa.binary())])
WORDS = pa.schema([("chunk", pa.int64()), ("code", pa.int64()), ("word", pa.binary()), ("n", pa.int64())])


class Chunk(NamedTuple):
    doc_ids: np.ndarray
    lengths: np.ndarray
    """Words of each document."""
    codes: np.ndarray
    """Word number at each position of the documents, one after another. The most frequent words have the lowest."""
    words: list[bytes]


def pack(parts: list[np.ndarray | bytes]) -> bytes:
    """Arrays of unsigned numbers and byte strings as one compressed string; numbers byte plane by byte plane."""
    sizes = np.array([len(parts), *map(len, parts)], np.int64)
    planes = [p if isinstance(p, bytes) else p.view(np.uint8).reshape(-1, p.itemsize).T.tobytes() for p in parts]
    return zstandard.ZstdCompressor(level=3).compress(b"".join([sizes.tobytes(), *planes]))


def unpack(packed: bytes, types: list[type]) -> Iterator[np.ndarray | bytes]:
    """The parts given to `pack`, by their types (`bytes` or a numpy type)."""
    data = zstandard.ZstdDecompressor().decompress(packed)
    sizes = np.frombuffer(data, np.int64, len(types) + 1)[1:].tolist()
    at = 8 * (len(types) + 1)
    for size, kind in zip(sizes, types, strict=True):
        if kind is bytes:
            yield data[at : at + size]
            at += size
        else:
            width = np.dtype(kind).itemsize
            yield np.frombuffer(data, np.uint8, size * width, at).reshape(width, -1).T.copy().view(kind).reshape(-1)
            at += size * width


def pack_words(words: list[bytes]) -> list[np.ndarray | bytes]:
    return [np.fromiter(map(len, words), np.uint32, len(words)), b"".join(words)]


def split_words(lengths: np.ndarray, joined: bytes) -> list[bytes]:
    ends = np.cumsum(lengths).tolist()
    return [joined[a:b] for a, b in zip([0, *ends], ends)]


def open_chunk(content: bytes) -> Chunk:
    doc_ids, lengths, codes, sizes, joined = unpack(content, [np.uint64, np.uint32, np.uint32, np.uint32, bytes])
    return Chunk(doc_ids.view(np.int64), lengths, codes, split_words(sizes, joined))


def chunk_words(docs: DataFrame, split: Callable[[str], list], most: int = CHUNK_WORDS) -> DataFrame:
    """Split every text into words (text or bytes) and return the corpus as CHUNKS of about `most` words.

    Which words a chunk numbers follows the order of rows, so `docs` should be
    a stored table, which gives a repeated task the same rows.
    """

    def close(numbers: dict, doc_ids: list[int], parts: list[np.ndarray]) -> bytes:
        codes, words = np.concatenate(parts), list(numbers)
        counts = np.bincount(codes, minlength=len(words))
        order = np.argsort(-counts, kind="stable")
        ranks = np.empty(len(words), np.uint32)
        ranks[order] = np.arange(len(words), dtype=np.uint32)
        ordered = [w if isinstance(w := words[i], bytes) else w.encode() for i in order.tolist()]
        lengths = np.array([len(p) for p in parts], np.uint32)
        return pack([np.array(doc_ids, np.int64).view(np.uint64), lengths, ranks[codes], *pack_words(ordered)])

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        number = TaskContext.get().partitionId() << 32
        numbers, doc_ids, parts, size = {}, [], [], 0
        for doc_id, text in rows:
            words = split(text)
            doc_ids.append(doc_id)
            parts.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint32, len(words)))
            size += len(words)
            if size >= most:
                yield number, close(numbers, doc_ids, parts)
                number, numbers, doc_ids, parts, size = number + 1, {}, [], [], 0
        if doc_ids:
            yield number, close(numbers, doc_ids, parts)

    return map_rows(texts(docs), run, CHUNKS, batch_rows=1)


def distinct_words(chunks: DataFrame, counted: Callable[[int], bool]) -> DataFrame:
    """WORDS: each distinct word of each chunk with its number, and how often the documents to be counted have it."""

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for number, content in rows:
            chunk = open_chunk(content)
            weights = np.repeat([counted(doc_id) for doc_id in chunk.doc_ids.tolist()], chunk.lengths)
            counts = np.bincount(chunk.codes, weights, len(chunk.words)).astype(np.int64).tolist()
            yield from ((number, code, word, n) for code, (word, n) in enumerate(zip(chunk.words, counts, strict=True)))

    return map_rows(chunks, run, WORDS, batch_rows=20_000)


def join_back(chunks: DataFrame, found: DataFrame, order: str, assemble: Callable[[Chunk, pa.Table], pa.Table], schema: pa.Schema) -> DataFrame:
    """Hand each chunk, with the rows of `found` that have its number, sorted by `order`, to `assemble`.

    Both are bounded by the size of a chunk.
    """

    def run(chunk: pa.Table, rows: pa.Table) -> pa.Table:
        return assemble(open_chunk(chunk["content"][0].as_py()), rows.sort_by(order))

    return chunks.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(run, from_arrow_schema(schema))
