import random
import re

import numpy as np

from shopstar.llm.decontamination import PASSAGE, decontaminate, winnow

from .conftest import sentence


def expected(texts, items):
    """Brute force: words, words inside shared windows, and the items shared with."""
    words = lambda text: re.findall(rb"[a-z0-9\x80-\xff]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    windows = {}
    for item_id, text in items:
        w = words(text)
        for k in range(max(1, len(w) - PASSAGE + 1) if w else 0):
            windows.setdefault(tuple(w[k : k + PASSAGE]), set()).add(item_id)
    found = {}
    for doc_id, text in enumerate(texts):
        w, hit, shared = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for k in range(len(w) - size + 1):
                if (ids := windows.get(tuple(w[k : k + size]))) is not None:
                    hit.update(range(k, k + size))
                    shared |= {str(i) for i in ids if i is not None}
        found[doc_id] = (len(w), len(hit), sorted(shared), bool(hit))
    return found


def test_hits_match_brute_force(make_docs, odd_texts, spark):
    rng = random.Random(2)
    items = [(i, sentence(200 + i, n)) for i, n in enumerate([10, 11, 30, 60, 200, 9, 5, 4, 1])]
    items += [(20, None), (21, ""), (22, "?!"), (None, sentence(230, 12)), (3, sentence(203, 60)), (24, "go " * 15)]
    texts = list(odd_texts) + ["go " * 40, "Go, go; " * 4]
    for _, text in items:
        w = (text or "").split()
        for size in (9, 10, 11, len(w)):
            start = rng.randrange(max(1, len(w) - size + 1))
            texts.append(f"{sentence(rng.random(), 7)}... {', '.join(w[start : start + size]).upper()} {sentence(rng.random(), 5)}")
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id long")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in decontaminate(make_docs(texts), benchmark).collect()}
    assert found == expected(texts, items)


def test_empty_tables(make_docs, spark):
    docs, benchmark = make_docs(["some text"]), spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert decontaminate(docs.limit(0), benchmark).count() == 0
    assert [r.contaminated for r in decontaminate(docs, benchmark.limit(0)).collect()] == [False]


def test_every_window_has_its_smallest_value():
    values = np.random.default_rng(0).integers(0, 40, 500).astype(np.uint64)
    places = set(winnow(values, 6).tolist())
    for start in range(len(values) - 5):
        window = values[start : start + 6]
        assert {start + int(i) for i in np.flatnonzero(window == window.min())} <= places
