"""Byte-level BPE over a corpus, encoding each distinct word once.

Texts are split into words by the vocabulary's pattern and kept as word numbers
in chunks. Distinct words are shuffled, encoded, and joined back to the chunks,
where each document's ids are put together by position. Decoding looks up each
id's bytes in the vocabulary, whose size is fixed.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from shopstar.llm.rows import map_rows
from shopstar.llm.word_chunks import CHUNK_WORDS, Chunk, chunk_words, join_back, open_chunk, pack, pack_words, split_words, unpack
from shopstar.llm.words import hashes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""The split pattern of the rank files."""

ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])
DECODED = pa.schema([*ENCODED, ("decoded", pa.binary())])
PACKETS = pa.schema([("chunk", pa.int64()), ("part", pa.int64()), ("packet", pa.binary())])
KNOWN_WORDS = 150_000
"""Words whose ids a task remembers at a time."""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the picked slices of `flat`; also return where each begins, and the end of the last."""
    sizes = lengths[picks]
    bounds = np.append(0, np.cumsum(sizes))
    return flat[np.repeat(starts[picks] - bounds[:-1], sizes) + np.arange(bounds[-1])], bounds


def deal(words: list[bytes], parts: int) -> np.ndarray:
    """The part, from 0 to parts - 1, that each word belongs to in every chunk."""
    return (hashes(words) % np.uint64(parts)).astype(np.int64)


def encode(docs: DataFrame, ranks: dict[bytes, int], words_per_chunk: int = CHUNK_WORDS) -> DataFrame:
    """doc_id and token ids of each document's whole text, without special tokens.

    Null and empty texts have no ids. Each row gives one row, repeated ones too;
    columns other than doc_id and text are ignored.

    A chunk's distinct words travel in packets, one for each part of all words,
    so that a word meets its copies from other chunks in one task. Smaller chunks
    take less memory and more time. `docs` should be a stored table, which gives a
    repeated task the same rows.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Both uses below read the same shuffled chunks.
    chunks = chunk_words(docs, regex.compile(PATTERN).findall, words_per_chunk).repartition("chunk")

    def send(rows: Iterator[tuple]) -> Iterator[tuple]:
        for number, content in rows:
            words = open_chunk(content).words
            part = deal(words, parts)
            order = np.argsort(part, kind="stable").tolist()
            bounds = np.cumsum(np.bincount(part, minlength=parts)).tolist()
            for at, (start, end) in enumerate(zip([0, *bounds], bounds)):
                if end > start:
                    yield number, at, pack(pack_words([words[i] for i in order[start:end]]))

    def encode_packets(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        known: dict[bytes, bytes] = {}  # ids as 32-bit numbers, which take a fraction of the memory of lists
        for number, part, packet in rows:
            found = []
            for word in split_words(*unpack(packet, [np.uint32, bytes])):
                ids = known.get(word)
                if ids is None:
                    if len(known) == KNOWN_WORDS:
                        known.clear()
                    ids = known[word] = array("I", encoding.encode_ordinary(word.decode())).tobytes()
                found.append(ids)
            sizes = np.fromiter(map(len, found), np.uint32, len(found)) // 4
            yield number, part, pack([sizes, np.frombuffer(b"".join(found), np.uint32)])

    def assemble(chunk: Chunk, packets: pa.Table) -> pa.Table:
        opened = [tuple(unpack(p, [np.uint32, np.uint32])) for p in packets["packet"].to_pylist()]
        sizes, flat = (np.concatenate([np.empty(0, np.uint32), *(x[i] for x in opened)]) for i in (0, 1))
        place = np.empty(len(chunk.words), np.int64)
        place[np.argsort(deal(chunk.words, parts), kind="stable")] = np.arange(len(chunk.words))
        sizes = sizes.astype(np.int64)
        ids, bounds = gather(flat.astype(np.int32), np.cumsum(sizes) - sizes, sizes, place[chunk.codes])
        ends = bounds[np.append(0, np.cumsum(chunk.lengths, dtype=np.int64))]
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
        return pa.Table.from_arrays([pa.array(chunk.doc_ids), lists], schema=ENCODED)

    sent = map_rows(chunks, send, PACKETS, batch_rows=16).repartition("part")
    return join_back(chunks, map_rows(sent, encode_packets, PACKETS, batch_rows=16), "part", assemble, ENCODED)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add to (doc_id, ids) the bytes that the ids stand for."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = np.fromiter(map(len, shared.value), np.int64)
        flat, starts = np.frombuffer(b"".join(shared.value), np.uint8), np.cumsum(lengths) - lengths
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                doc_ids, ids = batch.slice(at, 256).columns
                offsets = np.asarray(ids.offsets)
                data, bounds = gather(flat, starts, lengths, np.asarray(ids.flatten()))
                ends = bounds[offsets - offsets[0]].astype(np.int64)
                texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([doc_ids, ids, texts.cast(pa.binary())], schema=DECODED)

    return encoded.select("doc_id", "ids").mapInArrow(run, from_arrow_schema(DECODED))
