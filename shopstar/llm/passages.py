"""Passages that several documents share, and documents without them.

Texts are cut into short paragraphs where their own words say so: at the runs
of words whose hash is smallest around them. A passage is therefore cut in the
same places wherever it stands, also in the middle of a line. Paragraphs whose
sets of shingles are similar enough are clustered; each cluster stays in the
document with the lowest id.

If their shingles are sorted, two similar sets have one in common among their
first few. These keys bring together every similar pair. Each key's paragraphs
are first compared with one of them, and only where that leaves several clusters
with each other.

Most paragraphs occur once. A first pass over the texts counts bare keys and
leaves a filter of those that several documents have, so that only paragraphs
that may repeat are stored and joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shopstar.llm.decontamination import winnow
from shopstar.llm.membership import build_filter, may_contain, may_hold
from shopstar.llm.near_dedup import deal, new_links, similar_members
from shopstar.llm.rows import map_rows, texts
from shopstar.llm.words import hashes, mix, runs, spaced_words
from shopstar.operators.components import components
from shopstar.session import new_run_dir

PASSAGE = 50
"""Words from which a shared passage is always found."""
SHINGLE = 5
WINDOW = 16
"""Paragraphs have at most this many shingles."""
LEAST = PASSAGE - 1 - 2 * (WINDOW - 1)
"""Words of whole paragraphs that any passage of PASSAGE words has; shorter repeats stay."""
PERCENT = 80
"""Shingles that two similar paragraphs share, of all that either has."""

PARAGRAPHS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("first", pa.int64()),
        ("n", pa.int64()),
        ("content", pa.int64()),
        ("shingles", pa.list_(pa.int64())),
    ]
)
"""`first` is the number of the paragraph's first word, `n` its number of shingles with repeats, `content` a hash of their set.

`shingles` has each one once, sorted; the first few are keys.
"""


class Paragraphs(NamedTuple):
    bounds: np.ndarray
    """Number of each paragraph's first shingle in the text, and the number of all."""
    shingles: np.ndarray
    """Each paragraph's distinct shingles, sorted."""
    starts: np.ndarray
    """Where each paragraph's distinct shingles start, and the number of all."""
    is_key: np.ndarray
    """Whether a shingle is among the first of its paragraph: one more than a similar paragraph may lack."""


def cut(text: str) -> Paragraphs:
    """The text's paragraphs; a text without words has none."""
    words = hashes(spaced_words(text))
    shingles = runs(words, max(1, min(SHINGLE, len(words))))
    if not len(shingles):
        return Paragraphs(np.zeros(1, np.int64), shingles, np.zeros(1, np.int64), np.empty(0, bool))
    first = winnow(shingles, WINDOW)
    bounds = np.concatenate([[0] if first[0] else [], first, [len(shingles)]]).astype(np.int64)
    sizes = np.diff(bounds)
    # A row for each paragraph, filled up with the highest value, so that all are sorted at once.
    filled = np.arange(sizes.max()) < sizes[:, None]
    rows = np.full(filled.shape, 2**64 - 1, np.uint64)
    rows[filled] = mix(shingles + np.uint64(1))
    rows.sort(axis=1)
    filled[:, 1:] &= rows[:, 1:] != rows[:, :-1]
    place = filled.cumsum(axis=1)
    sizes = place[:, -1]
    is_key = place <= sizes[:, None] * (100 - PERCENT) // 100 + 1
    return Paragraphs(bounds, rows[filled], np.append(0, np.cumsum(sizes)), is_key[filled])


def shared_keys(docs: DataFrame) -> DataFrame:
    """Hashes of the keys that paragraphs of at least two documents have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                parts = map(cut, batch.column(0).slice(at, 256).to_pylist())
                found = [np.unique(mix(part.shingles[part.is_key])) for part in parts]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], names=["key"])

    keys = docs.select("text").mapInArrow(run, "key long")
    return keys.groupBy("key").agg(F.count("*").alias("docs")).where("docs > 1").select("key")


def candidates(docs: DataFrame, filled: np.ndarray) -> DataFrame:
    """PARAGRAPHS that may share a key with another document."""
    shared = docs.sparkSession.sparkContext.broadcast(filled)

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            found = cut(text)
            if not len(found.shingles):
                continue
            places = np.flatnonzero(np.logical_or.reduceat(found.is_key & may_contain(shared.value, mix(found.shingles)), found.starts[:-1]))
            if len(places):
                contents = np.add.reduceat(mix(found.shingles), found.starts[:-1]).view(np.int64)
                signed = found.shingles.view(np.int64)
                for place in places.tolist():
                    first, end = found.bounds[place : place + 2].tolist()
                    yield doc_id, first, end - first, int(contents[place]), signed[found.starts[place] : found.starts[place + 1]].tolist()

    return map_rows(docs, run, PARAGRAPHS, batch_rows=2048)


def sets_of(paragraphs: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, elements) of at least the contents with these ids; hardly any others are shuffled."""
    # The ids are hashes already: the filter takes them as they are.
    wanted = paragraphs.sparkSession.sparkContext.broadcast(build_filter(ids, F.col("id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_contain(wanted.value, batch.column(0).to_numpy().view(np.uint64))))

    found = paragraphs.select("content", "shingles").mapInArrow(run, "id long, elements array<long>")
    return found.groupBy("id").agg(F.first("elements").alias("elements"))


def similar_to_pivot(keyed: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between each key's pivot and the sets that are similar to it."""
    pairs = keyed.where("id != pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
    sides = [sets.select(F.col("id").alias(c), F.col("elements").alias(f"of_{c}")) for c in ("a", "b")]
    common = F.size(F.array_intersect("of_a", "of_b"))
    similar = 100 * common >= PERCENT * (F.size("of_a") + F.size("of_b") - common)
    return pairs.join(sides[0], "a").join(sides[1], "b").where(similar).select("a", "b")


def similar_to_others(keyed: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between components that still belong together.

    Keys of two sets are done, and so are those within one component.
    """
    labelled = keyed.where("size > 2").join(labels, F.col("id") == F.col("node"), "left").select("key", "id", F.coalesce("component", "id").alias("label"))
    mixed = labelled.groupBy("key").agg(F.count("*").alias("size"), F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    return new_links(deal(labelled, "key", mixed).join(sets, "id"), "key", ["elements"], similar_members(PERCENT), "id")


def cluster(paragraphs: DataFrame) -> DataFrame:
    """(content, kept_in): the lowest doc_id among documents with the same or a similar paragraph."""
    spark, path = paragraphs.sparkSession, new_run_dir(paragraphs.sparkSession, "contents")
    keys = F.slice("shingles", 1, (F.floor(F.size("shingles") * (100 - PERCENT) / 100) + 1).cast("int"))
    paragraphs.groupBy(F.col("content").alias("id")).agg(F.min("doc_id").alias("lowest"), F.first(keys).alias("keys")).write.parquet(f"{path}/contents")
    contents = spark.read.parquet(f"{path}/contents")
    of_key = Window.partitionBy("key")
    keyed = contents.select(F.explode("keys").alias("key"), "id").withColumns({"size": F.count("*").over(of_key), "pivot": F.min("id").over(of_key)})
    keyed.where("size > 1").write.parquet(f"{path}/keyed")
    keyed = spark.read.parquet(f"{path}/keyed")

    sets_of(paragraphs, keyed.select("id")).write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")
    links = similar_to_pivot(keyed, sets).checkpoint()
    labels = components(links)
    more = similar_to_others(keyed, labels, sets).checkpoint()
    if not more.isEmpty():
        labels = components(links.unionByName(more))

    lowest = contents.select("id", "lowest")
    kept = labels.join(lowest, F.col("id") == F.col("node")).groupBy("component").agg(F.min("lowest").alias("kept_in"))
    kept = labels.join(kept, "component").select("node", "kept_in")
    return lowest.join(kept, F.col("id") == F.col("node"), "left").select(F.col("id").alias("content"), F.coalesce("kept_in", "lowest").alias("kept_in"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages that a document shares with one of a lower doc_id.

    Returns doc_id, first_word and last_word (numbers of white-space separated
    words from 0), and kept_in (lowest doc_id that has the passage's beginning).
    Every shared passage of PASSAGE words or more is found, up to WINDOW words
    from its ends; repeats of fewer than LEAST words are left out.

    Repeats within one document don't count, and rows that repeat a doc_id are
    one document. Null and empty texts have no passages; other columns are ignored.
    """
    spark, given = docs.sparkSession, texts(docs)
    path = new_run_dir(spark, "paragraphs")
    # The values are hashes already: the filter takes them as they are.
    keys = build_filter(shared_keys(given), F.col("key"))
    candidates(given, keys).write.parquet(path)
    paragraphs = spark.read.schema(from_arrow_schema(PARAGRAPHS)).parquet(path)
    repeated = paragraphs.select("doc_id", "first", "n", "content").join(cluster(paragraphs), "content").where("kept_in < doc_id")
    found = repeated.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("first", "n", "kept_in"))).alias("paragraphs"))

    def join_up(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, parts in rows:
            start, end, kept_in = parts[0]["first"], -1, 0
            for part in [*parts, {"first": -1, "n": 0, "kept_in": 0}]:
                if part["first"] != end:
                    if end - start + SHINGLE - 1 >= LEAST:
                        yield doc_id, start, end + SHINGLE - 2, kept_in
                    start, kept_in = part["first"], part["kept_in"]
                end = part["first"] + part["n"]

    return map_rows(found, join_up, pa.schema([(c, pa.int64()) for c in ("doc_id", "first_word", "last_word", "kept_in")]))


def cut_out(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words in the spans (first and last word number) and the white space after them."""
    ends = [(m.start(), m.end()) for m in regex.finditer(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", text)]
    kept, at = [], 0
    for first, last in sorted(spans):
        kept.append(text[at : max(at, ends[first][0])])
        at = max(at, ends[last][1])
    return "".join([*kept, text[at:]])


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents, with all their columns, without their repeated passages.

    Only texts that may have passages are shuffled to meet them.
    """
    spans = passages.groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "last_word")).alias("spans"))
    maybe = may_hold(docs, passages.select("doc_id").distinct())
    spans = spans.select(F.col("doc_id").alias("span_doc_id"), F.col("spans").alias("span_words"))
    joined = docs.where(maybe).join(spans, F.col("doc_id") == F.col("span_doc_id"), "left")
    edit = F.udf(lambda text, found: cut_out(text or "", [tuple(s) for s in found]) if found else text, "string")
    return docs.where(~maybe).unionByName(joined.withColumn("text", edit("text", "span_words")).select(docs.columns))
