import math
import random
import re
from collections import Counter

from shopstar.llm import lexical_search
from shopstar.llm.lexical_search import best_documents

from .conftest import sentence


def terms_of(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))


def expected(texts, items):
    """Brute force: every document's score for every item."""
    counts = [Counter(terms_of(t)) for t in texts]
    sizes = [c.total() for c in counts]
    n_docs, n_terms = sum(s > 0 for s in sizes), sum(sizes)
    held = Counter(t for c in counts for t in c)
    wanted = {}
    for item_id, text in set(items):
        wanted.setdefault(item_id, []).extend(terms_of(text))
    found = set()
    for item_id, terms in wanted.items():
        scores = []
        for doc_id, (own, size) in enumerate(zip(counts, sizes)):
            m = 100 - 75 + 75 * size * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t in terms if own[t])
            scores.append((-score, doc_id))
        found |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(s for s in scores if s[0])[:10], 1)}
    return found


def search(spark, docs, items):
    table = spark.createDataFrame([(i, t, 1, None) for i, t in items], "item_id string, text string, doc_id int, score string")
    return {tuple(r) for r in best_documents(docs, table).collect()}


def test_results_match_brute_force(make_docs, odd_texts, spark, monkeypatch):
    rng = random.Random(3)
    words = sentence(7, 400).split()
    text = lambda n: " ".join(words[min(399, int(rng.expovariate(0.02)))] for _ in range(n))
    texts = list(odd_texts) + [text(rng.randint(1, 60)) for _ in range(1500)] + [text(30)] * 40
    items = [(str(i), text(rng.randint(1, 25)).upper()) for i in range(60)]
    items += [("0", items[0][1]), ("1", "one two"), (None, "naïve; x"), ("none", None), ("blank", "?!"), ("other", "zzzzzz"), ("again", "one one two")]
    items += [("copies", texts[-1]), ("long", texts[8])]
    want = expected(texts, items)
    assert search(spark, make_docs(texts).repartition(3), items) == want
    # Small batches and blocks of items change nothing.
    monkeypatch.setattr(lexical_search, "BATCH_COUNTS", 500)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 400)
    assert search(spark, make_docs(texts), items) == want


def test_empty_tables(make_docs, spark):
    docs = make_docs(["some text", None])
    assert search(spark, docs.limit(0), [("1", "text")]) == set()
    assert search(spark, docs, []) == set()
    assert search(spark, docs, [("1", "text")]) == {("1", 1, 0, expected(["some text"], [("1", "text")]).pop()[-1])}
