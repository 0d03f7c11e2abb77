"""Groups of near-duplicate documents from SetSketch registers.

A document is its set of word shingles. Each register of its sketch holds, on a
logarithmic scale, the smallest of exponentially distributed hash values over
the set, so sketches of parts merge by taking the higher register and two sets
agree on a register about as often as they share elements.

Equal sets become one class first. Bands of registers propose pairs of classes,
the registers' joint likelihood discards pairs that are surely too different,
and the full sets confirm the rest. Each band's classes are first compared with
one of them only, which joins most near copies at the cost of one comparison
each; only components that this leaves apart are compared among each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from shopstar.llm.membership import build_filter, hash_id, may_contain
from shopstar.llm.rows import map_rows, texts
from shopstar.llm.words import hashes, mix, runs, spaced_words
from shopstar.operators.components import components
from shopstar.session import new_run_dir

REGISTERS = 256
BANDS, BAND_ROWS = 32, 4
"""At a similarity of 0.8, all bands miss a pair with a chance of (1 - 0.8**4)**32, or 5 in 100 million."""
BASE, RATE = 1.001, 20.0
"""Spacing of the registers' scale, and rate of the exponential values."""
SLACK = 14.0
"""Log-likelihood by which the wanted similarity may fall short of the best one before a pair is discarded."""
BATCH_SHINGLES = 1 << 16
BLOCK = 1000
"""Classes that are compared with each other in one go; larger groups are dealt out in pairs of blocks."""

random = np.random.default_rng(11)
FACTORS = random.integers(0, 2**31, REGISTERS, np.uint32) * np.uint32(2) + np.uint32(1)
MASKS = random.integers(0, 2**32, REGISTERS, np.uint32)

SKETCHES = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("content", pa.string()), ("registers", pa.binary())])
PAIRS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def shingles(text: str, width: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of `width` words; all words as one run if there are fewer."""
    words = hashes(spaced_words(text))
    return np.unique(runs(words, min(width, len(words)))) if len(words) else words


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """A row of REGISTERS for each set; no set may be empty."""
    elements = (mix(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    lowest = np.empty((REGISTERS, len(sets)), np.uint32)
    for i in range(REGISTERS):
        lowest[i] = np.minimum.reduceat((elements ^ MASKS[i]) * FACTORS[i], starts)
    exponential = -np.log1p(-(lowest.T + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)) + 2**14, 0, 2**16 - 1).astype(np.uint16)


def likely(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, least: float) -> np.ndarray:
    """Whether registers (rows of `a` and `b`) of sets with these sizes allow a similarity of `least`.

    How often one register is higher, lower or equal gives the likelihood of each
    similarity; the pair stays if its best one from `least` on comes within SLACK
    of the best of all.
    """
    higher, lower = (a > b).sum(axis=-1), (a < b).sum(axis=-1)
    similar = np.linspace(0, 1, 51)
    share_a = (size_a / (size_a + size_b))[:, None]
    share_b = 1 - share_a
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)
    up, down = chance(share_a - share_b * similar), chance(share_b - share_a * similar)
    equal = REGISTERS - higher - lower
    fit = higher[:, None] * np.log(up) + lower[:, None] * np.log(down) + equal[:, None] * np.log(np.clip(1 - up - down, 1e-9, 1))
    fit[similar > np.minimum(share_a / share_b, share_b / share_a) + 0.02] = -np.inf
    return fit[:, similar >= least - 1e-9].max(axis=1) >= fit.max(axis=1) - SLACK


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """SKETCHES of every document that has words: size, digest and registers of its set."""

    def finish(batch: list[tuple[int, np.ndarray]]) -> Iterator[tuple]:
        for (doc_id, found), row in zip(batch, registers([s for _, s in batch]), strict=True):
            yield doc_id, len(found), xxh3_128_hexdigest(found.tobytes()), row.tobytes()

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        batch: list[tuple[int, np.ndarray]] = []
        size = 0
        for doc_id, text in rows:
            found = shingles(text, width)
            if len(found):
                batch.append((doc_id, found))
                size += len(found)
            if size >= BATCH_SHINGLES:
                yield from finish(batch)
                batch, size = [], 0
        if batch:
            yield from finish(batch)

    return map_rows(texts(docs), run, SKETCHES)


def band_keys(rows: np.ndarray) -> np.ndarray:
    """A hash for each band of each row of registers."""
    grouped = np.ascontiguousarray(rows[..., : BANDS * BAND_ROWS]).view(np.uint64)
    return mix(mix(grouped) + np.arange(1, BANDS + 1, dtype=np.uint64))


def in_bands(classes: DataFrame) -> DataFrame:
    """(key, id, n) of every band of every class."""

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, n, stored in rows:
            yield node, n, band_keys(np.frombuffer(stored, np.uint16)).view(np.int64).tolist()

    keyed = map_rows(classes.select("id", "n", "registers"), run, pa.schema([("id", pa.int64()), ("n", pa.int64()), ("keys", pa.list_(pa.int64()))]))
    return keyed.select(F.explode("keys").alias("key"), "id", "n")


def close_in_size(least: float) -> F.Column:
    return F.least("n", "other_n") >= F.greatest("n", "other_n") * (least - 1e-9)


def filter_likely(pairs: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) of classes whose registers allow the similarity."""

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for a, b, n_a, n_b, of_a, of_b in rows:
            one, other = (np.frombuffer(x, np.uint16)[None] for x in (of_a, of_b))
            if likely(one, other, np.array([n_a]), np.array([n_b]), least)[0]:
                yield a, b

    sides = [classes.select(F.col("id").alias(c), F.col("n").alias(f"n_{c}"), F.col("registers").alias(f"of_{c}")) for c in ("a", "b")]
    return map_rows(pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "n_a", "n_b", "of_a", "of_b"), run, PAIRS)


def full_sets(wanted: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """(id, elements) of at least the wanted documents, made again from their text."""
    bits = docs.sparkSession.sparkContext.broadcast(build_filter(wanted, F.xxhash64("id")))

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            if may_contain(bits.value, hash_id(doc_id))[0]:
                yield doc_id, shingles(text, width).view(np.int64).tolist()

    return map_rows(texts(docs), run, pa.schema([("id", pa.int64()), ("elements", pa.list_(pa.int64()))]))


def confirm(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of documents whose full sets are similar enough."""
    sets = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), docs, width)
    sides = [sets.select(F.col("id").alias(c), F.col("elements").alias(f"of_{c}")) for c in ("a", "b")]
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    return pairs.join(sides[0], "a").join(sides[1], "b").where(100 * common >= percent * union).select("a", "b")


def deal(members: DataFrame, group: str, sizes: DataFrame) -> DataFrame:
    """Repeat members so that any two of a group meet in one (group, one, two), of at most 2 * BLOCK members.

    `sizes` has the groups wanted and their `size`. A group is cut into blocks by
    a hash of the id, and each pair of blocks (one, two) is a task of its own;
    `own` is the member's block.
    """
    blocks = sizes.select(group, F.ceil(F.col("size") / BLOCK).alias("blocks"))
    dealt = members.join(blocks, group).withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    return dealt.withColumns({"one": F.least("own", "other"), "two": F.greatest("own", "other")}).drop("other")


def new_links(dealt: DataFrame, group: str, columns: list[str], similar: Callable[..., Callable[[int, np.ndarray], np.ndarray]], named: str) -> DataFrame:
    """Links (a, b) that join the labels of similar members of each (group, one, two), and no more than that takes.

    `similar` gets the group and its members' `columns` as arrays and returns a
    function that picks, for one member, the similar ones among others. Links
    name members by their `named` column.
    """

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (key, one, two), members in groupby(rows, key=lambda row: row[:3]):
            own, label, name, *values = zip(*(m[3:] for m in members), strict=True)
            own, label, name = np.array(own), np.array(label), np.array(name)
            if (label == label[0]).all():
                continue
            pick = similar(key, *values)
            for i in range(len(own)):
                others = np.flatnonzero((label != label[i]) & ((one == two) | (own != own[i])))
                found = pick(i, others) if len(others) else others
                for joined in np.unique(label[found]).tolist():
                    yield int(name[i]), int(name[found[label[found] == joined][0]])
                    label[label == joined] = label[i]

    keys = (group, "one", "two")
    ordered = dealt.repartition(*keys).sortWithinPartitions(*keys)
    return map_rows(ordered.select(*keys, "own", "label", F.col(named).alias("name"), *columns), run, PAIRS)


def likely_members(least: float) -> Callable[..., Callable[[int, np.ndarray], np.ndarray]]:
    """Members of a band that may be similar enough by their registers; each pair counts in its first common band."""

    def of_band(key: int, n: tuple, stored: tuple) -> Callable[[int, np.ndarray], np.ndarray]:
        sizes, rows = np.array(n), np.stack([np.frombuffer(r, np.uint16) for r in stored])
        keys = band_keys(rows)
        band = int(np.flatnonzero(keys[0] == np.array(key).view(np.uint64))[0])

        def pick(i: int, others: np.ndarray) -> np.ndarray:
            others = others[np.minimum(sizes[others], sizes[i]) >= np.maximum(sizes[others], sizes[i]) * (least - 1e-9)]
            others = others[~(keys[others, :band] == keys[i, :band]).any(axis=1)]
            return others[likely(rows[others], rows[i], sizes[others], np.full(len(others), sizes[i]), least)] if len(others) else others

        return pick

    return of_band


def similar_members(percent: int) -> Callable[..., Callable[[int, np.ndarray], np.ndarray]]:
    """Members whose full sets are similar enough, found through the members of each element."""

    def of_cluster(key: int, sets: tuple) -> Callable[[int, np.ndarray], np.ndarray]:
        sizes = np.array([len(x) for x in sets])
        elements, owner = np.concatenate([np.array(x, np.int64) for x in sets]), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(elements, kind="stable")
        elements, owner = elements[order], owner[order]

        def pick(i: int, others: np.ndarray) -> np.ndarray:
            first, last = (np.searchsorted(elements, sets[i], side) for side in ("left", "right"))
            bounds = np.append(0, np.cumsum(last - first))
            common = np.bincount(owner[np.repeat(first - bounds[:-1], last - first) + np.arange(bounds[-1])], minlength=len(sets))[others]
            return others[100 * common >= percent * (sizes[others] + sizes[i] - common)]

        return pick

    return of_cluster


def remaining_links(banded: DataFrame, labels: DataFrame, classes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between components that still belong together.

    Bands with two classes are done, and so are those within one component. In
    the others, registers tell which components may belong together; these make
    up clusters, whose members' full sets are compared. Each set is moved once
    for each block of its cluster, whatever the number of similar pairs.
    """
    labelled = classes.select("id", "n").join(labels, F.col("id") == F.col("node"), "left").select("id", "n", F.coalesce("component", "id").alias("label"))
    of_bands = banded.select("key", "id").join(labelled, "id")
    mixed = of_bands.groupBy("key").agg(F.count("*").alias("size"), F.min("label").alias("low"), F.max("label").alias("high"))
    dealt = deal(of_bands, "key", mixed.where("size > 2 and low != high")).join(classes.select("id", "registers"), "id")
    clusters = components(new_links(dealt, "key", ["n", "registers"], likely_members(percent / 100), "label"))
    members = labelled.join(clusters, F.col("label") == F.col("node")).select("id", "label", F.col("component").alias("cluster")).checkpoint()
    sets = full_sets(members, docs, width)
    dealt = deal(members, "cluster", members.groupBy("cluster").agg(F.count("*").alias("size"))).join(sets, "id")
    return new_links(dealt, "cluster", ["elements"], similar_members(percent), "id")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked, directly or through others, by similar shingle sets.

    Two documents are linked if their sets of `width`-word shingles share at
    least `percent` per cent of their union. Returns doc_id, n_shingles,
    component_id (the smallest doc_id of the group) and kept (true for that one).

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text with fewer words is one shingle; null texts and those without words have
    none and stay alone. Rows that repeat a doc_id count as one document; other
    columns are ignored.
    """
    spark, least = docs.sparkSession, percent / 100
    path = new_run_dir(spark, "sketches")
    sketch(docs, width).write.parquet(f"{path}/documents")
    sketches = spark.read.parquet(f"{path}/documents")
    sketches.groupBy("content").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("registers").alias("registers")
    ).write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")
    banded = in_bands(classes)
    common = banded.groupBy("key").agg(F.min_by("id", "id").alias("other"), F.min_by("n", "id").alias("other_n"), F.count("*").alias("size"))
    banded.join(common.where("size > 1"), "key").write.parquet(f"{path}/bands")
    banded = spark.read.parquet(f"{path}/bands")

    first = banded.where((F.col("id") != F.col("other")) & close_in_size(least)).select(F.col("other").alias("a"), F.col("id").alias("b")).distinct()
    links = confirm(filter_likely(first, classes, least).checkpoint(), docs, width, percent).checkpoint()
    labels = components(links)
    more = remaining_links(banded, labels, classes, docs, width, percent).checkpoint()
    if not more.isEmpty():
        labels = components(links.unionByName(more))

    members = sketches.select("doc_id", "n_shingles", "content").distinct().join(classes.select("content", "id"), "content")
    grouped = members.join(labels, members.id == labels.node, "left").select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id")).distinct().join(grouped, "doc_id", "left")
        .select("doc_id", F.coalesce("n_shingles", F.lit(0)).cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
