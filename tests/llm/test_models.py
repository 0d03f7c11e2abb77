import math
import os

import numpy as np
import pytest

from shopstar.llm import byte_convnet, ngram_model, toxicity
from shopstar.llm.rows import fold

from .conftest import sentence


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    read = lambda name: spark.read.parquet(os.path.join(data_dir, "sf0.01", f"{name}.parquet"))
    return read("documents"), read("labels")


def ranked_right(scores, labels):
    """Share of pairs of a one and a zero in which the one has the higher score."""
    ones, zeros = scores[labels == 1], scores[labels == 0]
    return ((ones[:, None] > zeros).mean() + (ones[:, None] == zeros).mean() / 2).item()


@pytest.mark.parametrize("operator, label, least", [(byte_convnet.quality, "quality", 0.95), (toxicity.toxicity, "toxic", 0.8)])
def test_held_out_labels_are_predicted(corpus, operator, label, least):
    docs, labels = corpus
    scored = operator(docs, labels).join(labels, "doc_id").where(f"held_out and {label} is not null").toPandas()
    assert ranked_right(scored["score"].to_numpy(), scored[label].to_numpy()) >= least


@pytest.mark.parametrize("operator", [byte_convnet.quality, toxicity.toxicity])
def test_odd_documents_and_labels(make_docs, odd_texts, spark, operator):
    docs = make_docs(odd_texts)
    schema = "doc_id long, quality int, toxic int, score double"
    for labels in ([], [(3, None, None, None), (None, 1, 1, 0.0)], [(3, 1, 1, None)], [(i, i % 2, i % 2, None) for i in range(9)]):
        rows = operator(docs, spark.createDataFrame(labels, schema)).collect()
        assert sorted(r.doc_id for r in rows) == list(range(len(odd_texts)))
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
        assert len({r.score for r in rows if not odd_texts[r.doc_id]}) == 1
    assert operator(docs.limit(0), spark.createDataFrame([], schema)).count() == 0


def test_nearest_examples_match_a_full_search():
    rng = np.random.default_rng(4)

    def made_up_text():
        return np.unique(np.minimum(rng.geometric(0.1, rng.integers(1, 6)) - 1, 29), return_counts=True)

    examples = [(i, int(rng.random() < 0.4), *made_up_text()) for i in range(700)]
    index = toxicity.build_index(examples, np.arange(30, dtype=np.uint64), np.arange(30), 700)
    assert 0 < len(index.block_max) < 30 and sorted(index.ids) == list(range(700))

    def vector(terms, counts):
        whole = np.zeros(30)
        whole[terms] = (1 + np.log(counts)) * index.idf[terms]
        return whole / np.linalg.norm(whole)

    every = np.array([vector(*e[2:]) for e in examples])
    for without in (None, list(range(80))):
        found = toxicity.nearest(index, [e[2:] for e in examples[:80]], without)
        for i, own in enumerate(found):
            cosines = every @ every[i]
            if without:
                cosines[i] = 0
            best = np.lexsort((np.arange(700), -cosines.round(toxicity.DIGITS)))[: toxicity.NEIGHBOURS]
            best = best[cosines[best] > 0]
            assert np.allclose(own.cosines, cosines[best], atol=1e-5) and math.isclose(own.added.sum(), cosines[best].sum(), rel_tol=1e-4)
            assert min(cosines[index.ids[own.columns]], default=1) >= min(cosines[best], default=1) - 2e-6


def test_every_term_of_the_examples_is_in_the_index(make_docs, spark):
    docs = make_docs([f"{sentence(i, 30)} same" for i in range(12)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id long, toxic int")
    index = toxicity.train(docs, labels)[0].value
    terms = {t for r in docs.collect() for w in r.text.encode().split() for t in toxicity.forms(w)}
    assert set(index.vocabulary.tolist()) == set(toxicity.hashes(sorted(terms)).tolist())


def test_only_copies_are_merged_as_examples(make_docs, spark):
    texts = [f"{sentence(i % 9, 20)} same" for i in range(12)]
    examples = make_docs(texts).selectExpr("doc_id", "cast(0 as int) as label", "text")
    assert sorted(r.doc_id for r in toxicity.distinct_examples(examples).collect()) == list(range(9))


def test_toxic_documents_go_and_others_stay(spark, data_dir):
    docs, labels = (spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{name}.parquet")) for name in ("documents", "labels"))
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns
    share = kept.join(labels, "doc_id").groupBy("toxic").count().toPandas().set_index("toxic")["count"]
    every = labels.groupBy("toxic").count().toPandas().set_index("toxic")["count"]
    assert share[0] >= 0.97 * every[0] and share.get(1, 0) <= 0.2 * every[1]


def test_language_model(corpus):
    docs, _ = corpus
    rows = ngram_model.score_corpus(docs).toPandas().set_index("doc_id")
    texts = {r.doc_id: (r.text or "", r.fold) for r in docs.select("doc_id", "text", fold("doc_id", 7).alias("fold")).collect()}
    counts = toxicity.Counter()
    for text, part in texts.values():
        if part != 2:
            counts.update([*text.encode().lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    for doc_id, (text, part) in texts.items():
        tokens, row = [*text.encode().lower().split(), None], rows.loc[doc_id]
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (part == 2, len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
    held_out = rows[rows.held_out]
    assert held_out.score.sum() > held_out.base_score.sum()


def ngram_chance(counts, token, before, known, total):
    """Chance of a token after a tuple of others, from the counts of all n-grams."""
    if not before:
        found = counts[(token,)]
        return (found - ngram_model.WORD_DISCOUNT) / total if found else ngram_model.WORD_DISCOUNT * known / total
    shorter = ngram_chance(counts, token, before[1:], known, total)
    failing = ngram_model.failure_weight(counts[before])
    return (counts[(*before, token)] + failing * shorter) / (counts[before] + failing)


def test_every_ngram_of_the_corpus_counts(make_docs):
    texts = [" ".join(sentence(i % 5, 30).split()[i % 7 :: 1 + i % 3]) for i in range(40)] + ["", "new words only", "a"]
    docs = make_docs(texts).repartition(6)
    held_out = {r.doc_id for r in docs.where(fold("doc_id", 7) == 2).collect()}
    counts, order = toxicity.Counter(), ngram_model.ORDER
    tokens = [[None, *text.split(), None] for text in texts]
    for i, found in enumerate(tokens):
        if i not in held_out:
            counts.update(tuple(found[max(end - size, 0) : end]) for end in range(2, len(found) + 1) for size in range(1, min(order, end) + 1))
    words = [gram[0] for gram in counts if len(gram) == 1]
    total = sum(counts[(w,)] for w in words)
    chance = lambda token, before: ngram_chance(counts, token, before, len(words), total)
    rows = {r.doc_id: r.score for r in ngram_model.score_corpus(docs).collect()}
    for i, found in enumerate(tokens):
        score = sum(math.log10(chance(found[at], tuple(found[max(at - order + 1, 0) : at]))) for at in range(1, len(found)))
        assert math.isclose(rows[i], score, rel_tol=1e-9)
    for before in [(), (None,), tuple(tokens[0][:2]), tuple(tokens[3][4:6]), ("unknown", "words")]:
        assert math.isclose(sum(chance(w, before) for w in [*words, "an unknown word"]), 1, rel_tol=1e-9)


def test_numbers_of_equal_keys_are_equal():
    rng = np.random.default_rng(3)
    for bits in (5, 30, 64):
        keys = rng.integers(0, 2**bits, 500, np.uint64, endpoint=False)
        keys = np.append(keys, keys[::3])
        distinct, numbers = ngram_model.number(keys, bits)
        assert (distinct == np.unique(keys)).all() and (distinct[numbers] == keys).all()


def test_language_model_on_odd_documents(make_docs, odd_texts):
    rows = ngram_model.score_corpus(make_docs(odd_texts)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(odd_texts)))
    assert all(r.score < 0 and r.base_score < 0 for r in rows)
    assert ngram_model.score_corpus(make_docs(["x"]).limit(0)).count() == 0


def test_an_ngram_seen_once_counts_in_a_large_corpus(make_docs):
    once, other = "b a d c", "c d a b"
    docs = make_docs(["a b c d " * 20_000, once, *[other] * 20])
    parts = {r.doc_id: r.fold for r in docs.select("doc_id", fold("doc_id", 7).alias("fold")).collect()}
    unseen = next(i for i, part in parts.items() if i > 1 and part not in (parts[0], parts[1]))
    docs = docs.where(f"doc_id in (0, 1, {unseen})")
    scores = {r.doc_id: r.score for r in ngram_model.score_corpus(docs, held_out_fold=parts[unseen]).collect()}
    without = {r.doc_id: r.score for r in ngram_model.score_corpus(docs, held_out_fold=parts[1]).collect()}
    assert scores[1] > without[1] + 1


def test_terms_of_texts_read_together_match_their_words(odd_texts):
    texts = [*odd_texts, "Toxicity toxic TOXIC tox toxically, abcdefgh abcdefghi abcd", *(sentence(i, 40) for i in range(9))]
    counted = [toxicity.Counter(f for w in toxicity.plain_words(text or "") for f in toxicity.forms(w)) for text in texts]
    vocabulary = np.unique(toxicity.hashes([*{f for own in counted[::2] for f in own}]))
    for own, found in zip(counted, toxicity.TermReader(vocabulary)([text or "" for text in texts]), strict=True):
        names = [found.name(i) for i in range(len(found.terms))]
        assert dict(zip(names, found.counts.tolist())) == {f: n for f, n in own.items() if toxicity.hashes([f])[0] in vocabulary}
        assert (vocabulary[found.terms] == toxicity.hashes(names)).all() and (np.diff(found.terms) > 0).all()
