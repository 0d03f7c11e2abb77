import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopstar.llm.membership import without
from shopstar.llm.near_dedup import likely, near_duplicates, registers
from shopstar.llm.passages import LEAST, PASSAGE, SHINGLE, candidates, cluster, cut, repeated_passages, without_passages
from shopstar.llm.rows import texts as texts_of
from shopstar.operators.components import components

from .conftest import sentence


def groups(texts, width, percent):
    """Brute force: each document's set size and the lowest id it is linked to."""
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set())
    low = list(range(len(sets)))
    for _ in sets:
        before = list(low)
        for a in range(len(sets)):
            for b in range(a):
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]):
                    low[a] = low[b] = min(low[a], low[b])
        if low == before:
            break
    return {i: (len(s), low[i], low[i] == i) for i, s in enumerate(sets)}


def edited(words, rng, n):
    """A copy of the words with `n` of them replaced."""
    words = list(words)
    for place in rng.sample(range(len(words)), n):
        words[place] = f"edit{rng.random()}"
    return " ".join(words)


def test_near_duplicates_match_brute_force(make_docs, odd_texts):
    rng = random.Random(5)
    base, chain = sentence(3, 150).split(), sentence(4, 100).split()
    texts = odd_texts + [edited(base, rng, n) for n in [0, 1, 2, 3, 4, 5, 6, 7, 8] * 8]
    texts += [" ".join(chain[i : i + 70]) for i in range(0, 30, 3)] + ["One", "TWO  words"]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(make_docs(texts), width=4).collect()}
    assert found == groups(texts, 4, 80)


def test_no_documents(make_docs):
    empty = make_docs(["x"]).limit(0)
    assert near_duplicates(empty).count() == 0
    assert repeated_passages(empty).count() == 0


def test_likelihood_keeps_similar_pairs_and_drops_others():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 4000).astype(np.uint64)
    for shared, expected in ((950, True), (890, True), (500, False), (0, False)):
        a, b = pool[:1000], pool[1000 - shared : 2000 - shared]
        rows = registers([a, b])
        assert likely(rows[:1], rows[1:], np.array([1000]), np.array([1000]), 0.8)[0] == expected


def test_registers_of_a_union_are_the_higher_ones():
    values = np.random.default_rng(2).integers(0, 2**63, 500).astype(np.uint64)
    one, other, both = registers([values[:300], values[200:], values])
    assert (np.maximum(one, other) == both).all()


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 200), (301, 300), (300, 301)]
    rng.shuffle(links)
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)} | {300: 300, 301: 300}
    assert found == expected


def test_shared_passages_are_found_anywhere_and_cut(make_docs, odd_texts):
    passage = sentence(50, PASSAGE)
    texts = odd_texts + [f"{sentence(60 + i, 20 + 7 * i)} {passage} {sentence(80 + i, 33)}" for i in range(12)] + [sentence(99, 200), sentence(98, 10)]
    docs, first = make_docs(texts), len(odd_texts)
    found = repeated_passages(docs)
    by_doc = defaultdict(list)
    for row in found.collect():
        by_doc[row.doc_id].append((row.first_word, row.last_word, row.kept_in))
    # The long text that occurs twice, and all but the first that has the passage.
    assert sorted(by_doc) == [9, *range(first + 1, first + 12)]
    for i in range(1, 12):
        (start, end, kept_in), = by_doc[first + i]
        assert end - start + 1 >= LEAST and first <= kept_in < first + i
        # A paragraph at the passage's end may have a word more and still be similar.
        assert 20 + 7 * i - SHINGLE < start and end < 20 + 7 * i + PASSAGE + SHINGLE
    left = {r.doc_id: r for r in without_passages(docs, found).collect()}
    assert len(left) == len(texts) and left[0].asDict().keys() == set(docs.columns)
    for i, text in enumerate(texts):
        if i not in by_doc:
            assert left[i].text == text
        else:
            start, end, _ = by_doc[i][0]
            words = text.split()
            assert left[i].text.split() == words[:start] + words[end + 1 :]


def test_similar_paragraphs_match_brute_force(make_docs):
    rng = random.Random(8)
    base = sentence(40, 300).split()
    texts = [edited(base, rng, 12) for _ in range(40)] + ["so " * 30, "so " * 40, ""]
    docs = texts_of(make_docs(texts))
    everything = np.full(2**20, 2**64 - 1, np.uint64)
    found = {r.content: r.kept_in for r in cluster(candidates(docs, everything)).collect()}

    places = defaultdict(set)
    for i, text in enumerate(texts):
        parts = cut(text)
        for start, end in zip(parts.starts, parts.starts[1:]):
            places[frozenset(parts.shingles[start:end].tolist())].add(i)
    sets, low = list(places), [min(docs) for docs in places.values()]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    assert len(links) > 30 and Counter(found.values()) == Counter(low)


@pytest.mark.parametrize("removed", [[], [3], [0, 1, 4]])
def test_without_keeps_all_other_rows(make_docs, spark, removed):
    docs = make_docs(["a", None, "c", "d", "e"])
    ids = spark.createDataFrame([(i,) for i in removed + removed], "doc_id long")
    assert Counter(r.doc_id for r in without(docs, ids).collect()) == Counter(set(range(5)) - set(removed))
