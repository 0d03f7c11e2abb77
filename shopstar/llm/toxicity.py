"""Toxicity from the nearest labelled examples, by TF-IDF cosine over an inverted index.

Terms are words and beginnings of words, so that a term also covers inflected
and compound forms; the index has every term of the examples. A text's nearest
examples are found exactly. Rare terms list the examples that have them, and
these lists are added up first. Common terms keep their largest weight per block of
examples, which bounds the block's best cosine, and only blocks that may hold a nearer
example are finished. Similar examples share a block, which keeps the bounds tight.
Neighbours vote by their cosine; the examples' own votes, each without itself,
turn the share of toxic votes into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shopstar.llm import words
from shopstar.llm.byte_convnet import sample_labelled
from shopstar.llm.rows import fold, map_rows, texts
from shopstar.llm.words import mix, plain_words
from shopstar.session import new_run_dir

SAMPLE = 2000
"""Labelled documents of each class in the index, at most."""
NEIGHBOURS = 15
BLOCK = 64
"""Examples per block of the index."""
COMMON = 1 / 16
"""Share of the examples from which a term counts as common."""
LEAST_WEIGHT = 0.01
"""Weight of terms that both classes have equally often, beside the root of the chi-square of others."""
EVIDENCE = 20
"""Terms named as evidence, at most: those that add most to the cosines of the nearest examples."""
BEGINNINGS = range(4, 9)
"""Lengths, in bytes, of the beginnings of words that count as terms."""
FIRST_BYTES = np.array([2**64 - 2 ** (64 - 8 * n) for n in range(9)], np.uint64)
"""Masks that keep the first n of eight bytes."""
STARS = np.array([ord("*") << (56 - 8 * n) for n in range(8)] + [0], np.uint64)
"""A star after the first n of eight bytes."""
BATCH_TEXTS = 128
BATCH_CHARACTERS = 2_000_000
"""Characters of the texts that are read together, at most, unless one text has more."""
BATCH_LISTED = 4_000_000
"""Entries of rare terms' lists that the texts searched together have, at most, unless one text has more."""
DIGITS = 6
"""Decimals to which cosines are compared."""

EXAMPLES = pa.schema([("doc_id", pa.int64()), ("label", pa.int32()), ("terms", pa.binary()), ("counts", pa.binary())])
"""An example's label, its terms' hashes and how often it has them."""
SCORES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("score", pa.float64()),
        ("neighbours", pa.list_(pa.int64())),
        ("terms", pa.list_(pa.string())),
    ]
)


def forms(word: bytes) -> list[bytes]:
    """The terms that a word stands for: its beginnings, marked by a star, and the word itself."""
    return [word[:n] + b"*" for n in BEGINNINGS if n <= len(word)] + [word]


def hashes(terms: list[bytes]) -> np.ndarray:
    """A term's first eight bytes tell beginnings and short words apart, so only longer words are hashed whole."""
    short = np.array([len(t) < 8 or t.endswith(b"*") for t in terms], bool)
    return np.where(short, mix(np.array(terms, "S8").view(">u8").astype(np.uint64)), words.hashes(terms))


@dataclass(frozen=True)
class Words:
    """The different words of texts that are read together, and which of them each text has."""

    plain: bytes
    places: np.ndarray
    """Where each different word starts in `plain`."""
    sizes: np.ndarray
    terms: np.ndarray
    """Numbers of each word's terms: a column for each length of a beginning, then the word itself; -1 for unknown ones."""
    held: np.ndarray
    """The different words of each text, one text after another."""
    times: np.ndarray
    """How often the text has each."""
    ends: np.ndarray
    """Where each text starts in `held`, and the end."""


@dataclass(frozen=True)
class Found:
    """The terms of a text, by rising number, how often it has each, and a word and column of `read` that name it."""

    terms: np.ndarray
    counts: np.ndarray
    words: np.ndarray
    columns: np.ndarray
    read: Words

    def name(self, i: int) -> bytes:
        place, size = int(self.read.places[self.words[i]]), int(self.read.sizes[self.words[i]])
        return forms(self.read.plain[place : place + size])[self.columns[i] if self.columns[i] < len(BEGINNINGS) else -1]


class TermReader:
    """Finds the terms of many texts at once in a sorted vocabulary of hashes, each different word once."""

    def __init__(self, vocabulary: np.ndarray) -> None:
        self.vocabulary = vocabulary

    def numbers(self, hashed: np.ndarray) -> np.ndarray:
        """Place of each hash in the vocabulary, -1 for those that it lacks."""
        if not len(self.vocabulary):
            return np.full(len(hashed), -1)
        order = np.argsort(hashed)
        rising = hashed[order]
        at = np.searchsorted(self.vocabulary, rising)
        numbers = np.empty(len(hashed), np.int64)
        numbers[order] = np.where(self.vocabulary[np.minimum(at, len(self.vocabulary) - 1)] == rising, at, -1)
        return numbers

    def words(self, texts: list[str]) -> Words:
        parts = [t.encode().translate(words.PLAIN) for t in texts]
        plain = b" ".join([b"", *parts, b" " * 8])
        letters = np.frombuffer(plain, np.uint8) != ord(" ")
        edges = np.flatnonzero(letters[1:] != letters[:-1]) + 1
        places, sizes = edges[::2], edges[1::2] - edges[::2]
        owners = np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), places)
        heads = np.ndarray(len(plain) - 7, ">u8", plain, 0, 1)[places].astype(np.uint64) & FIRST_BYTES[np.minimum(sizes, 8)]
        own = mix(heads)
        long = np.flatnonzero(sizes >= 8)
        own[long] = words.hashes([plain[start:end] for start, end in zip(places[long].tolist(), (places + sizes)[long].tolist(), strict=True)])

        _, first, number = np.unique(own, return_index=True, return_inverse=True)
        held, times = np.unique(owners * len(first) + number, return_counts=True)
        places, sizes, heads = places[first], sizes[first], heads[first]
        terms = np.full((len(first), len(BEGINNINGS) + 1), -1, np.int32)
        for column, size in enumerate(BEGINNINGS):
            enough = np.flatnonzero(sizes >= size)
            terms[enough, column] = self.numbers(mix(heads[enough] & FIRST_BYTES[size] | STARS[size]))
        terms[:, -1] = self.numbers(own[first])
        texts_of, words_of = np.divmod(held, max(len(first), 1))
        return Words(plain, places, sizes, terms, words_of, times, np.searchsorted(texts_of, np.arange(len(texts) + 1)))

    def __call__(self, texts: list[str]) -> list[Found]:
        read = self.words(texts)
        terms = read.terms[read.held]
        row, column = np.nonzero(terms >= 0)
        terms = terms[row, column]
        owners = np.repeat(np.arange(len(texts)), np.diff(read.ends))[row]
        keys = owners * len(self.vocabulary) + terms
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
        counts = np.add.reduceat(read.times[row[order]], first) if len(first) else first
        once = order[first]
        ends = np.searchsorted(owners[once], np.arange(len(texts) + 1)).tolist()
        found = terms[once], counts, read.held[row[once]], column[once]
        return [Found(*(f[start:end] for f in found), read) for start, end in zip(ends, ends[1:])]


@dataclass(frozen=True)
class Index:
    """Labelled examples in blocks of BLOCK columns. Workers get it as lists only and spread the common terms out themselves."""

    vocabulary: np.ndarray
    """Sorted hashes of all terms."""
    idf: np.ndarray
    """Inverse document frequency of each term, times its association with the label."""
    starts: np.ndarray
    """Where each term's list starts in `holders` and `held`."""
    holders: np.ndarray
    """Examples (columns) that have a term."""
    held: np.ndarray
    """The term's normalized weight in each of them."""
    ids: np.ndarray
    toxic: np.ndarray
    base: tuple[int, int]
    """Toxic and all examples without any term of the index."""

    @cached_property
    def rows(self) -> np.ndarray:
        """Row of each common term in `weights` and `block_max`, -1 for rare ones."""
        common = np.diff(self.starts) > COMMON * len(self.ids)
        return np.where(common, np.cumsum(common) - 1, -1)

    @cached_property
    def weights(self) -> np.ndarray:
        """For each block, the weight of each common term in each example; empty columns fill up the last block."""
        terms = np.repeat(self.rows, np.diff(self.starts))
        often = terms >= 0
        spread = np.zeros((max(-(-len(self.ids) // BLOCK), 1), self.rows.max(initial=-1) + 1, BLOCK), np.float32)
        spread[self.holders[often] // BLOCK, terms[often], self.holders[often] % BLOCK] = self.held[often]
        return spread

    @cached_property
    def block_max(self) -> np.ndarray:
        """Largest weight of each common term in each block."""
        return np.ascontiguousarray(self.weights.max(axis=2).T)

    def listed(self, terms: np.ndarray) -> np.ndarray:
        """How many examples the list of each rare term names; 0 for common ones."""
        return np.where(self.rows[terms] < 0, self.starts[terms + 1] - self.starts[terms], 0)


Steps = tuple[np.ndarray, np.ndarray]
"""Vote shares and the probabilities they stand for."""


def association(every: np.ndarray, toxic: np.ndarray, n: int, ones: int) -> np.ndarray:
    """How far each term tells toxic from clean examples: the root of its chi-square, and a little for every term.

    `every` and `toxic` count the examples, and the toxic ones, that have the term.
    """
    spread = every * (n - every) * ones * (n - ones)
    # With both labels and presence split in two, the difference of products is n * toxic - every * ones.
    return LEAST_WEIGHT + np.sqrt(n) * np.abs(n * toxic - every * ones) / np.sqrt(np.maximum(spread, 1))


def alike_together(weights: np.ndarray) -> np.ndarray:
    """The columns in an order whose blocks hold similar ones: halved again and again across their main direction."""

    def halve(columns: np.ndarray) -> list[np.ndarray]:
        if len(columns) <= BLOCK:
            return [columns]
        own = weights[:, columns]
        centre = own.mean(axis=1)
        direction = own[:, 0] - centre
        for _ in range(8):
            along = direction @ own - direction @ centre
            direction = own @ along - centre * along.sum()
            direction = direction / max(np.linalg.norm(direction), 1e-30)
        ordered = columns[np.argsort(direction @ own, kind="stable")]
        middle = -(-len(columns) // BLOCK) // 2 * BLOCK
        return halve(ordered[:middle]) + halve(ordered[middle:])

    return np.concatenate(halve(np.arange(weights.shape[1])))


def build_index(examples: list[tuple[int, int, np.ndarray, np.ndarray]], vocabulary: np.ndarray, frequencies: np.ndarray, n_docs: int) -> Index:
    """Index (doc_id, label, term numbers, counts) under the corpus's document frequencies, without votes."""
    held = [e for e in examples if len(e[2])]
    bare = [label for _, label, terms, _ in examples if not len(terms)]
    labels = np.array([label for _, label, *_ in held], np.float64)
    owners = np.repeat(np.arange(len(held), dtype=np.int32), [len(e[2]) for e in held])
    terms, counts = (np.concatenate([np.empty(0, np.int32), *(e[i] for e in held)]) for i in (2, 3))
    sizes = np.bincount(terms, minlength=len(vocabulary))
    idf = np.log((n_docs + 1) / (frequencies + 1) + 1)
    idf = idf * association(sizes.astype(np.float64), np.bincount(terms, labels[owners], len(vocabulary)), len(held), labels.sum())
    values = np.log(counts)
    del counts
    values += 1
    values *= idf[terms]
    values /= np.maximum(np.sqrt(np.bincount(owners, values**2, len(held))), 1e-12)[owners]
    values = values.astype(np.float32)
    common = sizes > COMMON * len(held)
    spread = np.zeros((common.sum(), len(held)), np.float32)
    often = common[terms]
    spread[(np.cumsum(common) - 1)[terms[often]], owners[often]] = values[often]
    order = alike_together(spread) if held else np.empty(0, np.int64)
    del spread
    columns = np.empty(len(held), np.uint16)
    columns[order] = np.arange(len(held))
    by_term = np.argsort(terms, kind="stable")
    return Index(
        vocabulary, idf, np.append(0, np.cumsum(sizes)), columns[owners[by_term]], values[by_term],
        np.array([held[i][0] for i in order], np.int64), labels[order], (sum(bare), len(bare)),
    )


@dataclass(frozen=True)
class Nearest:
    """A text's nearest examples, from the nearest on, with their cosines, and what each of its terms adds to these."""

    columns: np.ndarray
    cosines: np.ndarray
    terms: np.ndarray
    added: np.ndarray


def nearest(index: Index, found: list[tuple[np.ndarray, np.ndarray]], without: list[int] | None = None) -> list[Nearest]:
    """The nearest examples of texts given by their terms and counts, exactly; equal cosines go by rising doc_id.

    `without` names the doc_id of an example to leave out for each text.
    """
    width = len(index.weights) * BLOCK
    query = np.zeros((len(found), index.weights.shape[1]), np.float32)
    by_rare = np.zeros((len(found), width), np.float32)
    listed = []
    for i, (terms, counts) in enumerate(found):
        values = (1 + np.log(counts)) * index.idf[terms]
        values = (values / max(np.sqrt(values @ values), 1e-12)).astype(np.float32)
        rows = index.rows[terms]
        often = rows >= 0
        query[i, rows[often]] = values[often]
        # The lists of the rare terms, one after another.
        sizes = index.listed(terms)
        ends = np.cumsum(sizes)
        entries = np.repeat(index.starts[terms] - ends + sizes, sizes) + np.arange(ends[-1])
        holders, parts = index.holders.take(entries), index.held.take(entries) * np.repeat(values, sizes)
        by_rare[i] = np.bincount(holders, parts, width)
        listed.append((values, rows, ends, holders, parts))

    bounds = by_rare.reshape(len(found), -1, BLOCK).max(axis=2) + query @ index.block_max + 10.0**-DIGITS
    cosines = np.zeros((len(found), width), np.float32)

    def finish(block: int, members: np.ndarray) -> None:
        part = slice(block * BLOCK, (block + 1) * BLOCK)
        cosines[members, part] = by_rare[members, part] + query[members] @ index.weights[block]

    best = bounds.argmax(axis=1)
    for block in np.unique(best).tolist():
        finish(block, np.flatnonzero(best == block))
    # One more than needed, as one may be left out.
    weakest = np.partition(cosines, -NEIGHBOURS - 1, axis=1)[:, -NEIGHBOURS - 1]
    for block in range(bounds.shape[1]):
        members = np.flatnonzero((bounds[:, block] >= weakest) & (best != block))
        if len(members):
            finish(block, members)

    results = []
    for i, (row, (terms, _), (values, rows, ends, holders, parts)) in enumerate(zip(cosines, found, listed, strict=True)):
        if without:
            row[: len(index.ids)][index.ids == without[i]] = 0
        least = max(np.partition(row, -NEIGHBOURS)[-NEIGHBOURS], 10.0**-DIGITS)
        columns = np.flatnonzero(row >= least - 10.0**-DIGITS / 2)
        own = row[columns].astype(np.float64).round(DIGITS)
        order = np.lexsort((index.ids[columns], -own))[:NEIGHBOURS]
        columns, own = columns[order], own[order]
        near = np.zeros(width, bool)
        near[columns] = True
        hits = np.flatnonzero(near.take(holders))
        added = np.bincount(np.searchsorted(ends, hits, "right"), parts[hits], len(terms)).astype(np.float64)
        often = np.flatnonzero(rows >= 0)
        common = index.weights[columns // BLOCK, rows[often][:, None], columns % BLOCK]
        added[often] = values[often] * common.sum(axis=1)
        results.append(Nearest(columns, own, terms, added))
    return results


def share_of_votes(index: Index, found: Nearest) -> float:
    return float(found.cosines @ index.toxic[found.columns] / found.cosines.sum()) if len(found.columns) else 0.5


def calibrate(shares: np.ndarray, toxic: np.ndarray) -> Steps:
    """Probabilities that never fall as the share of votes rises (pool adjacent violators)."""
    pools: list[list[float]] = []
    for share, label in sorted(zip(shares, toxic, strict=True)):
        pools.append([share, label, 1.0])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            share, ones, size = pools.pop()
            pools[-1] = [share, pools[-1][1] + ones, pools[-1][2] + size]
    if not pools:
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return np.array([p[0] for p in pools]), np.array([(p[1] + 0.5) / (p[2] + 1) for p in pools])


def distinct_examples(sample: DataFrame) -> DataFrame:
    """One example of each group with the same label and the same words in the same order, so that no text votes many times over."""

    def mark(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((doc_id, label, xxh3_128_digest(b" ".join(plain_words(text)))) for doc_id, label, text in rows)

    marked = map_rows(sample, mark, pa.schema([("doc_id", pa.int64()), ("label", pa.int32()), ("mark", pa.binary())]))
    first = marked.groupBy("label", "mark").agg(F.min("doc_id").alias("doc_id"))
    return sample.join(F.broadcast(first.select("doc_id")), "doc_id").select("doc_id", "label", "text")


def batches_of(rows: Iterable[tuple], size_of: Callable[[tuple], int], most: int) -> Iterator[list[tuple]]:
    """Runs of up to BATCH_TEXTS rows that end once their sizes exceed `most` in all."""
    pending, size = [], 0
    for row in rows:
        pending.append(row)
        size += size_of(row)
        if len(pending) == BATCH_TEXTS or size > most:
            yield pending
            pending, size = [], 0
    if pending:
        yield pending


def search(index: Index, rows: Iterable[tuple[int, str]], leave_out: bool = False) -> Iterator[tuple[int, Found, Nearest | None]]:
    """The terms and the nearest examples of each (doc_id, text), None for texts without any term of the index.

    With `leave_out` a text's own example is none of them.
    """
    reader = TermReader(index.vocabulary)
    read = batches_of(rows, lambda row: len(row[1]), BATCH_CHARACTERS)
    found = ((doc_id, own) for batch in read for (doc_id, _), own in zip(batch, reader([text for _, text in batch]), strict=True))
    for batch in batches_of(found, lambda row: int(index.listed(row[1].terms).sum()), BATCH_LISTED):
        full = [(doc_id, (own.terms, own.counts)) for doc_id, own in batch if len(own.terms)]
        results = iter(nearest(index, [f for _, f in full], [i for i, _ in full] if leave_out else None) if full else [])
        for doc_id, own in batch:
            yield doc_id, own, next(results) if len(own.terms) else None


def probability(index: Index, steps: Steps, found: Nearest | None) -> float:
    if found is None:
        return (index.base[0] + 0.5) / (index.base[1] + 1)
    return float(np.interp(share_of_votes(index, found), *steps))


def evidence(found: Found, near: Nearest | None) -> list[str]:
    """Names of the terms that add most to the cosines of the nearest examples; equal ones go by their names' hashes."""
    if near is None:
        return []
    added = near.added.round(DIGITS)
    least = np.partition(added, -EVIDENCE)[-EVIDENCE] if len(added) > EVIDENCE else 0
    most = np.flatnonzero((added >= least) & (near.added > 0))
    names = [found.name(i) for i in most.tolist()]
    return [names[i].decode(errors="replace") for i in np.lexsort((words.hashes(names), -added[most]))[:EVIDENCE]]


def hashed_examples(examples: DataFrame) -> DataFrame:
    """EXAMPLES of (doc_id, label, text)."""

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, label, text in rows:
            found: Counter = Counter()
            for word, n in Counter(plain_words(text)).items():
                for term in forms(word):
                    found[term] += n
            yield doc_id, label, hashes(list(found)).tobytes(), np.array([*found.values()], np.int32).tobytes()

    return map_rows(examples, run, EXAMPLES)


def document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """How many of all documents hold each of the index's terms, and the number of documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        reader, n = TermReader(shared.value), 0
        held = np.zeros(len(shared.value) + 1, np.int64)  # the last one is for unknown terms
        for batch in batches_of(rows, lambda row: len(row[0]), BATCH_CHARACTERS):
            read = reader.words([text for (text,) in batch])
            for start, end in zip(read.ends.tolist(), read.ends[1:].tolist()):
                held[read.terms[read.held[start:end]]] += 1  # adds 1 to each, however often it is named
            n += len(batch)
        yield -1, n
        terms = np.flatnonzero(held[:-1])
        yield from zip(terms.tolist(), held[terms].tolist(), strict=True)

    schema = pa.schema([("term", pa.int64()), ("docs", pa.int64())])
    counted = map_rows(texts(docs).select("text"), count, schema, batch_rows=20_000)
    found = counted.groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    frequencies = np.zeros(len(vocabulary) + 1, np.int64)
    frequencies[found["term"].to_numpy()] = found["docs"].to_numpy()  # the number of documents goes to the end
    return frequencies[:-1], int(frequencies[-1])


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE) -> tuple[Broadcast, Steps]:
    """Index a bounded sample of labelled documents under the whole corpus's document frequencies, and calibrate its votes.

    Only hashes and counts of the examples' terms reach the driver, never their texts.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "examples")
    sample_labelled(docs, labels, "toxic", per_class).write.parquet(f"{path}/sample")
    distinct_examples(spark.read.parquet(f"{path}/sample")).write.parquet(f"{path}/distinct")
    examples = spark.read.parquet(f"{path}/distinct")
    rows = hashed_examples(examples).toArrow()  # less memory than rows of Python objects
    hashed = [np.frombuffer(h.as_buffer(), np.uint64) for h in rows["terms"]]
    vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *hashed]))
    numbers = [np.searchsorted(vocabulary, h).astype(np.int32) for h in hashed]
    counts = [np.frombuffer(c.as_py(), np.int32) for c in rows["counts"]]
    held = sorted(zip(rows["doc_id"].to_pylist(), rows["label"].to_pylist(), numbers, counts, strict=True), key=itemgetter(0))
    del rows, hashed, numbers, counts
    index = build_index(held, vocabulary, *document_frequencies(docs, vocabulary))
    shared = spark.sparkContext.broadcast(index)

    def vote(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((doc_id, share_of_votes(shared.value, near)) for doc_id, _, near in search(shared.value, rows, leave_out=True) if near)

    own = examples.select("doc_id", "text").repartition(spark.sparkContext.defaultParallelism)
    votes = dict(map_rows(own, vote, pa.schema([("doc_id", pa.int64()), ("share", pa.float64())])).collect())
    return shared, calibrate(np.array([votes[i] for i in index.ids.tolist()]), index.toxic)


def score_documents(docs: DataFrame, shared: Broadcast, steps: Steps) -> DataFrame:
    """doc_id, score (0 to 1) and its evidence: the nearest examples' ids and the terms found."""

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, found, near in search(shared.value, rows):
            ids = shared.value.ids[near.columns].tolist() if near else []
            yield doc_id, probability(shared.value, steps, near), ids, evidence(found, near)

    return map_rows(texts(docs), run, SCORES)


def toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out_fold: int = 0) -> DataFrame:
    """Score every document for toxicity, learning only from labels outside the held-out fold.

    Returns doc_id, held_out, score, predicted (1 from 0.5 on), neighbours and
    terms. Each row of `docs` gives one row, repeated ones too; an empty table
    gives none. Texts without any term of the examples, null and empty ones among
    them, get the toxic share of such examples. Without labels every score is 0.5.
    """
    scored = score_documents(docs, *train(docs, labels.where(fold("doc_id", folds) != held_out_fold)))
    return scored.select(
        "doc_id", (fold("doc_id", folds) == held_out_fold).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "neighbours", "terms",
    )


def without_toxic(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents, with all their columns, whose score stays below `least`; null and empty texts stay."""
    shared, steps = train(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = ((not text.as_py(), text.as_py() or "") for text in batch.column("text"))
            kept = [empty or probability(shared.value, steps, near) < least for empty, _, near in search(shared.value, rows)]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
