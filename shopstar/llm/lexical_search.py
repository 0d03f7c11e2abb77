"""The best documents for each search item by term frequency and rarity, found exactly by dual-tree search.

Items and documents each stand in a hierarchy whose nodes keep, for every term, the
largest value below them. The sum of products of two nodes' values bounds the score
of every pair below. Once each item of a node has its full number of results, a
document node whose bound stays below the weakest of them is skipped with all its
documents; what remains is scored in whole numbers.

Documents are read once and kept as counts of those terms that some item has. Every
task searches its own documents for all items of a block, and Spark picks the best
of all tasks.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shopstar.llm.membership import build_filter, may_contain
from shopstar.llm.rows import map_rows, texts
from shopstar.llm.words import hashes, plain_words
from shopstar.session import new_run_dir

RESULTS = 10
"""Documents per item."""
FANOUT = 16
"""Children of a node in both hierarchies."""
BATCH_COUNTS = 2_000_000
"""Term counts of the documents that a task searches at a time, unless one document has more."""
BLOCK_TERMS = 50_000
"""Terms of the items searched for at a time, about; more items take more passes over the counts."""
SCALE = 1_000_000_000

COUNTED = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])
"""A document's number of terms, and the hash and count of each that items have."""


@dataclass(frozen=True)
class Items:
    """A block of items in nodes of FANOUT, like ones side by side."""

    ids: list
    terms: np.ndarray
    """Sorted hashes of the block's terms."""
    rows: list[np.ndarray]
    """For each node, the row of each term in the node's weights; terms that it lacks have the last, empty one."""
    weights: list[np.ndarray]
    """For each node, the weight of its terms (rows) in its items (columns)."""
    highest: np.ndarray
    """Largest weight of each term (row) in each node (column)."""


class Hierarchy:
    """A batch of documents, like ones side by side; level 0 holds their own values, higher ones the largest below."""

    def __init__(self, owners: np.ndarray, terms: np.ndarray, values: np.ndarray) -> None:
        """The value of each document's terms, sorted by document, which are numbered from 0 without gaps."""
        self.levels = []
        while True:
            starts = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
            self.levels.append((np.append(starts, len(owners)), terms, values))
            if len(starts) == 1:
                return
            owners = owners // FANOUT
            order = np.lexsort((terms, owners))
            owners, terms, values = owners[order], terms[order], values[order]
            first = np.flatnonzero(np.append(True, (owners[1:] != owners[:-1]) | (terms[1:] != terms[:-1])))
            owners, terms, values = owners[first], terms[first], np.maximum.reduceat(values, first)

    def node(self, level: int, number: int) -> tuple[np.ndarray, np.ndarray]:
        starts, terms, values = self.levels[level]
        part = slice(starts[number], starts[number + 1])
        return terms[part], values[part]

    def children(self, level: int, number: int) -> range:
        return range(number * FANOUT, min((number + 1) * FANOUT, len(self.levels[level - 1][0]) - 1))


class Search:
    """The best documents so far for each item of a block."""

    def __init__(self, items: Items) -> None:
        self.items = items
        self.best: list[list[tuple[int, int]]] = [[] for _ in items.ids]
        self.weakest = np.full((len(items.weights), FANOUT), 1)  # scores must be above 0
        self.weakest.reshape(-1)[len(items.ids) :] = np.iinfo(np.int64).max

    def visit(self, docs: Hierarchy, doc_ids: np.ndarray, level: int, number: int, nodes: np.ndarray) -> None:
        """Search a document node for the items of these nodes."""
        terms, values = docs.node(level, number)
        bounds = (values[:, None] * self.items.highest[terms][:, nodes]).sum(axis=0)
        nodes = nodes[bounds >= self.weakest[nodes].min(axis=1)]
        if not len(nodes):
            return
        if level > 1:
            for child in docs.children(level, number):
                self.visit(docs, doc_ids, level - 1, child, nodes)
            return
        members = docs.children(1, number) if level else range(number, number + 1)
        starts, own_terms, own_values = docs.levels[0]
        part = slice(starts[members[0]], starts[members[-1] + 1])
        own_terms, own_values, begins = own_terms[part], own_values[part], starts[members[0] : members[-1] + 1] - starts[members[0]]
        for node in nodes.tolist():
            rows, weights = self.items.rows[node], self.items.weights[node]
            bounds = (values[:, None] * weights[rows[terms]]).sum(axis=0)
            open_items = np.flatnonzero(bounds >= self.weakest[node])
            if len(open_items):
                scores = np.add.reduceat(own_values[:, None] * weights[:, open_items][rows[own_terms]], begins, axis=0)
                for doc, item in np.argwhere(scores >= self.weakest[node, open_items]).tolist():
                    self.offer(node * FANOUT + int(open_items[item]), int(scores[doc, item]), int(doc_ids[members[doc]]))

    def offer(self, item: int, score: int, doc_id: int) -> None:
        best = self.best[item]
        if len(best) < RESULTS:
            heapq.heappush(best, (score, -doc_id))
        else:
            heapq.heappushpop(best, (score, -doc_id))
        if len(best) == RESULTS:
            self.weakest.reshape(-1)[item] = best[0][0]


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term, times): hashes of each item's terms and how often it has them. Equal rows count once."""

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for item_id, text in rows:
            found = Counter(plain_words(text))
            yield from zip([item_id] * len(found), hashes(list(found)).view(np.int64).tolist(), found.values(), strict=True)

    rows = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    schema = pa.schema([("item_id", to_arrow_type(items.schema["item_id"].dataType)), ("term", pa.int64()), ("times", pa.int64())])
    return map_rows(rows, run, schema, batch_rows=20_000).groupBy("item_id", "term").agg(F.sum("times").alias("times"))


def count_terms(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """COUNTED for each document; `wanted` is a filter of the items' terms."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            hashed = hashes(plain_words(text))
            terms, counts = np.unique(hashed[may_contain(shared.value, hashed)], return_counts=True)
            yield doc_id, len(hashed), terms.view(np.int64), counts

    return map_rows(texts(docs), run, COUNTED)


def side_by_side(owners: np.ndarray, terms: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The owners' numbers in an order that puts those with the same heaviest term together."""
    by_weight = np.lexsort((terms, -weight, owners))
    heaviest = by_weight[np.flatnonzero(np.append(True, owners[by_weight][1:] != owners[by_weight][:-1]))]
    return owners[heaviest][np.lexsort((owners[heaviest], terms[heaviest]))]


def arrange(rows: list[tuple], n_docs: int) -> Items:
    """Items from (item_id, hashes, times, documents that have each term)."""
    owners = np.repeat(np.arange(len(rows)), [len(r[1]) for r in rows])
    hashed, times, held = (np.concatenate([np.array(r[i], np.int64) for r in rows]) for i in (1, 2, 3))
    rarity = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    vocabulary, terms = np.unique(hashed, return_inverse=True)
    order = side_by_side(owners, terms, times * rarity)
    places = np.empty(len(rows), np.int64)
    places[order] = np.arange(len(rows))
    places = places[owners]
    nodes = -(-len(rows) // FANOUT)
    highest = np.zeros((len(vocabulary), nodes), np.int64)
    all_rows, all_weights = [], []
    for node in range(nodes):
        part = places // FANOUT == node
        own, numbers = np.unique(terms[part], return_inverse=True)
        weights = np.zeros((len(own) + 1, FANOUT), np.int64)
        weights[numbers, places[part] % FANOUT] = (times * rarity)[part]
        row_of = np.full(len(vocabulary), len(own), np.int32)
        row_of[own] = np.arange(len(own))
        highest[own, node] = weights[:-1].max(axis=1)
        all_rows.append(row_of)
        all_weights.append(weights)
    return Items([rows[i][0] for i in order.tolist()], vocabulary, all_rows, all_weights, highest)


def search_counts(counted: DataFrame, items: Items, n_docs: int, n_terms: int, schema: pa.Schema) -> DataFrame:
    """(item_id, doc_id, score): each task's best documents for each item."""
    shared, most = counted.sparkSession.sparkContext.broadcast(items), BATCH_COUNTS

    def search_batch(search: Search, batch: list[tuple]) -> None:
        index = search.items
        owners = np.repeat(np.arange(len(batch)), [len(r[2]) for r in batch])
        hashed, counts = (np.concatenate([np.array(r[i], np.int64) for r in batch]) for i in (2, 3))
        terms = np.minimum(np.searchsorted(index.terms, hashed), len(index.terms) - 1)
        held = index.terms[terms] == hashed
        owners, terms, counts = owners[held], terms[held], counts[held]
        if not len(owners):
            return
        length = 100 - 75 + 75 * np.array([r[1] for r in batch], np.int64) * n_docs // n_terms
        values = SCALE * counts // (1000 * counts + 8 * length[owners])
        order = side_by_side(owners, terms, values * index.highest.max(axis=1)[terms])
        places = np.empty(len(batch), np.int64)
        places[order] = np.arange(len(order))
        sorted_by_place = np.lexsort((terms, places[owners]))
        docs = Hierarchy(places[owners][sorted_by_place], terms[sorted_by_place], values[sorted_by_place])
        doc_ids = np.array([r[0] for r in batch], np.int64)[order]
        search.visit(docs, doc_ids, len(docs.levels) - 1, 0, np.arange(len(index.weights)))

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        search, batch, size = Search(shared.value), [], 0
        for row in rows:
            batch.append(row)
            size += len(row[2])
            if size >= most:
                search_batch(search, batch)
                batch, size = [], 0
        if batch:
            search_batch(search, batch)
        for item_id, best in zip(search.items.ids, search.best, strict=True):
            yield from ((item_id, -minus_id, score) for score, minus_id in best)

    return map_rows(counted.where("size(terms) > 0"), run, schema, batch_rows=20_000)


def best_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The RESULTS documents with the highest scores above 0 for each item: item_id, rank, doc_id and score.

    Terms are lower-case runs of letters, digits and non-ASCII characters. A term
    counts more the fewer documents have it, and each further occurrence in a
    document counts less, the less so the longer the document. Equal scores go by
    rising doc_id.

    Null and empty texts have no terms, match nothing and don't count as documents.
    Items with the same item_id (null too) are one item with the terms of all their
    different texts. Repeated documents are ranked each. Empty tables give no rows.
    Only doc_id, item_id and text are read.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "search")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    wanted = stored(item_terms(items), "item_terms")
    counted = stored(count_terms(docs, build_filter(wanted, F.col("term"))), "counted")
    n_docs, n_terms = counted.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("docs"))
    known = stored(wanted.join(held, "term"), "known_terms")
    blocks = 1 + known.count() // BLOCK_TERMS
    schema = pa.schema([("item_id", to_arrow_type(items.schema["item_id"].dataType)), ("doc_id", pa.int64()), ("score", pa.int64())])
    found = []
    for block in range(blocks):
        members = known.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).groupBy("item_id")
        listed = members.agg(F.collect_list(F.struct("term", "times", "docs")).alias("t")).select("item_id", "t.term", "t.times", "t.docs")
        rows = [tuple(r) for r in listed.collect()]
        if rows:
            found.append(search_counts(counted, arrange(rows, n_docs), n_docs, n_terms, schema))
    if not found:
        nothing = items.select("item_id").limit(0)
        return nothing.select("item_id", *(F.lit(0).cast(t).alias(n) for n, t in (("rank", "int"), ("doc_id", "long"), ("score", "long"))))
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best_first))
    return ranked.where(F.col("rank") <= RESULTS).select("item_id", "rank", "doc_id", "score")
