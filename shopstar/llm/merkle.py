"""A Merkle manifest of a dataset: digests that prove any document unchanged against one root.

Leaves are digests of documents. In each source, and then over the sources, every
ARITY consecutive digests are hashed into one until a single digest is left.

The tree is worked out by time-forward processing. Nodes carry labels that rise from
the leaves to the root, and a queue ordered by label hands each digest to its parent,
which is worked out when its turn comes. A second sweep goes through the labels
backwards and hands every node the digests beside its path to the root. The queue is
external: between blocks of BLOCK nodes it is a table that Spark sorts by label, so no
task holds more than a block at a time; inside a block it is a heap.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shopstar.llm.places import text_key, with_places
from shopstar.llm.rows import map_rows
from shopstar.session import new_run_dir

ARITY = 16
LEVELS = 2
"""Levels of the tree that a block spans."""
BLOCK = ARITY**LEVELS

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

PATH = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
"""For each level from a node up to the root, the joined digests before and after the node's own in its run."""
NODES = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("digest", pa.string()), ("size", pa.int64())])
"""A tree's nodes of one level in order, and how many the level has."""
MESSAGES = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("path", PATH), ("subroot", pa.string()), ("root", pa.string())])
"""What a node learns from above."""
PROOFS = pa.schema([("doc_id", pa.int64()), ("leaf", pa.string()), ("subroot", pa.string()), ("root", pa.string()), ("path", PATH)])
CHECKS = pa.schema([*list(PROOFS)[:4], ("proof_sha256", pa.string()), ("folded_root", pa.string())])

Path = list[dict[str, str]]


def document_digest(**received: Column) -> Column:
    """Digest of a document's FIELDS, each as its length in bytes, a colon and its value, or a dash if null.

    Columns given by a field's name take its place.
    """
    values = [received.get(f, F.col(f)).cast("string") for f in FIELDS]
    parts = (F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def digest(joined: str) -> str:
    return sha256(joined.encode()).hexdigest()


def fold(own: str, path: Path) -> str:
    """The root that follows from a node's digest and those beside its path."""
    for step in path:
        own = digest(step["before"] + own + step["after"])
    return own


def sweep_up(digests: list[str], size: int) -> dict[tuple[int, int], str]:
    """Digests of a block's nodes by label (level, number), from the given ones up to the block's highest.

    `size` is how many nodes the tree has on the level of the given ones; where one is left, the tree ends.
    """
    sizes = [size]
    for _ in range(LEVELS):
        sizes.append(-(-sizes[-1] // ARITY))
    known = {(0, i): own for i, own in enumerate(digests)}
    queue = [((1, i // ARITY), i, own) for i, own in enumerate(digests)] if size > 1 else []  # sorted, and so a heap
    while queue:
        level, number = label = queue[0][0]
        children = []
        while queue and queue[0][0] == label:
            children.append(heapq.heappop(queue)[2])
        known[label] = digest("".join(children))
        if level < LEVELS and sizes[level] > 1:
            heapq.heappush(queue, ((level + 1, number // ARITY), number, known[label]))
    return known


def sweep_down(known: dict[tuple[int, int], str], path: Path) -> dict[tuple[int, int], Path]:
    """Each node's path to the root, given that of the block's highest node."""
    top = max(known)
    paths = {top: path}
    for level, number in sorted(known, reverse=True):
        if (level, number) != top:
            start = number - number % ARITY
            before = "".join(known[level, i] for i in range(start, number))
            after = "".join(known.get((level, i), "") for i in range(number + 1, start + ARITY))
            paths[level, number] = [{"before": before, "after": after}, *paths[level + 1, number // ARITY]]
    return paths


def in_blocks(nodes: DataFrame, work: Callable[[str, int, list[tuple]], Iterable[tuple]], schema: pa.Schema) -> DataFrame:
    """Hand the rows of each block, sorted by place, to `work`, one block after the other."""
    labelled = nodes.select(F.expr(f"place div {BLOCK}").alias("block"), *nodes.columns)
    ordered = labelled.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (block, tree), members in groupby(rows, itemgetter(0, 1)):
            yield from work(tree, block, [m[2:] for m in members])

    return map_rows(ordered, run, schema)


def highest_of_blocks(nodes: DataFrame) -> DataFrame:
    """NODES of the level above a block's: the highest node of each block."""

    def work(tree: str, block: int, members: list[tuple]) -> Iterator[tuple]:
        known = sweep_up([m[1] for m in members], members[0][2])
        yield tree, block, known[max(known)], -(-members[0][2] // BLOCK)

    return in_blocks(nodes.select(*NODES.names), work, NODES)


def inform(nodes: DataFrame, messages: DataFrame | None, tell: Callable[..., tuple], schema: pa.Schema, kept: tuple[str, ...] = ()) -> DataFrame:
    """Hand each node its path, subroot and root, given those of the blocks' highest nodes.

    Without messages the highest nodes are roots. `tell` makes a row of `schema`
    from tree, place, digest, the `kept` columns, path, subroot and root.
    """
    given = nodes.select(*NODES.names, *kept)
    if messages is not None:
        # A message from above goes to a node's block, whose number is the node's place.
        told = messages.select("tree", (F.col("place") * BLOCK).alias("place"), "path", "subroot", "root")
        given = given.unionByName(told, allowMissingColumns=True)
    else:
        given = given.select("*", *(F.lit(None).cast(from_arrow_schema(MESSAGES)[c].dataType).alias(c) for c in MESSAGES.names[2:]))

    def work(tree: str, block: int, members: list[tuple]) -> Iterator[tuple]:
        own = [m for m in members if m[1] is not None]
        known = sweep_up([m[1] for m in own], own[0][2])
        path, subroot, root = next((m[-3:] for m in members if m[1] is None), ([], None, known[max(known)]))
        paths = sweep_down(known, path)
        for i, (place, digest_, _, *rest) in enumerate(own):
            yield tell(tree, place, digest_, *rest[:-3], paths[0, i], subroot, root)

    return in_blocks(given, work, schema)


class Levels:
    """Every block level of a set of trees, stored; the last holds the roots."""

    def __init__(self, nodes: DataFrame, folder: str) -> None:
        self.spark, self.folder, self.tables = nodes.sparkSession, folder, []
        self.store(nodes)
        while self.tables[-1].agg(F.max("size")).first()[0] not in (None, 1):
            self.store(highest_of_blocks(self.tables[-1]))

    def store(self, nodes: DataFrame) -> None:
        path = f"{self.folder}/{len(self.tables)}"
        nodes.write.parquet(path)
        self.tables.append(self.spark.read.schema(nodes.schema).parquet(path))

    def descend(self, messages: DataFrame | None, tell: Callable[..., tuple], schema: pa.Schema, kept: tuple[str, ...] = ()) -> DataFrame:
        """Pass messages from the roots down to the first level and return what `tell` makes of each of its nodes."""
        for nodes in reversed(self.tables[1:]):
            messages = inform(nodes, messages, lambda tree, place, _, *told: (tree, place, *told), MESSAGES)
        return inform(self.tables[0], messages, tell, schema, kept)


def prove(leaves: DataFrame, tell: Callable[..., tuple], schema: pa.Schema, kept: tuple[str, ...]) -> DataFrame:
    """Build the tree over leaves (doc_id, source, leaf and the `kept` columns) and `tell` each leaf's path, subroot and root."""
    folder = new_run_dir(leaves.sparkSession, "merkle")
    leaves.write.parquet(f"{folder}/leaves")
    leaves = leaves.sparkSession.read.schema(leaves.schema).parquet(f"{folder}/leaves")
    key = F.coalesce("doc_id", F.lit(-(2**63) + 1))
    placed = with_places(leaves, "place", key, ["doc_id", "leaf", *kept], ["source"], "size")
    by_source = Levels(placed.withColumnsRenamed({"source": "tree", "leaf": "digest"}), f"{folder}/nodes")
    subroots = by_source.tables[-1].select(F.col("tree").alias("source"), F.col("digest").alias("subroot"))
    over_sources = with_places(subroots, "place", text_key(F.col("source")), ["source"], None, "size")
    top = Levels(over_sources.select(F.lit("").alias("tree"), "place", F.col("subroot").alias("digest"), "size", "source"), f"{folder}/sources")
    messages = top.descend(None, lambda tree, place, own, source, path, _, root: (source, 0, path, own, root), MESSAGES, ("source",))
    return by_source.descend(messages, tell, schema, kept)


def leaves_of(docs: DataFrame, *more: Column) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), document_digest().alias("leaf"), *more)


def manifest(docs: DataFrame) -> DataFrame:
    """PROOFS of each document: its leaf, its source's subroot, the root, and the digests beside its path.

    `fold(leaf, path)` gives the root again, so a document can be checked without the
    others. Each row is a leaf, repeated ones too; nulls in any field are told from
    empty texts. An empty table gives no rows. Other columns play no part.
    """
    return prove(leaves_of(docs), lambda tree, place, leaf, doc_id, path, subroot, root: (doc_id, leaf, subroot, root, path), PROOFS, ("doc_id",))


def verify(docs: DataFrame, **received: Column) -> DataFrame:
    """Check what was received of each document against the manifest of `docs`.

    `received` gives columns of `docs` that hold the received values, by the field
    they stand for. Returns CHECKS, with a digest of the path instead of the path and
    the root that follows from the received document, and `verified`, whether that is
    the manifest's root. Rows are treated as in `manifest`.
    """

    def tell(tree: str, place: int, leaf: str, doc_id: int, claim: str, path: Path, subroot: str, root: str) -> tuple:
        proof = digest("".join(step["before"] + step["after"] for step in path))
        return doc_id, leaf, subroot, root, proof, fold(claim, path)

    checked = prove(leaves_of(docs, document_digest(**received).alias("claim")), tell, CHECKS, ("doc_id", "claim"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
