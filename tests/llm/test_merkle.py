from hashlib import sha256

from pyspark.sql import functions as F

from shopstar.llm.merkle import ARITY, fold, manifest, verify

from .conftest import sentence

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf string, root int"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def expected(rows):
    """Brute force: every document's leaf, subroot, root and the digests beside its path."""

    def build(level):
        """Root of a tree and, per leaf, its siblings from the bottom up."""
        beside, members = [[] for _ in level], [[i] for i in range(len(level))]
        while len(level) > 1:
            for start in range(0, len(level), ARITY):
                run = range(start, min(start + ARITY, len(level)))
                for i in run:
                    for leaf in members[i]:
                        beside[leaf] += [level[j] for j in run if j != i]
            members = [sum(members[s : s + ARITY], []) for s in range(0, len(level), ARITY)]
            level = [h(*level[s : s + ARITY]) for s in range(0, len(level), ARITY)]
        return level[0], beside

    def leaf(row):
        return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))

    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in sources:
        members = sorted(((r[0], leaf(r)) for r in rows if r[1] == s))
        trees[s] = (members, *build([d for _, d in members]))
    root, above = build([trees[s][1] for s in sources])
    return sorted(
        (doc_id, own, subroot, root, h(*beside[i], *above[k]))
        for k, s in enumerate(sources)
        for members, subroot, beside in [trees[s]]
        for i, (doc_id, own) in enumerate(members)
    )


def made_up_rows(odd_texts):
    """One source with most rows, others of one or a few, a missing one, and repeated rows."""
    texts = [sentence(i, 3) for i in range(700)] + list(odd_texts)
    rows = [(i * 7 % 713, "big" if i % 3 else ["é", "", "a", None, "b" * 9, "b" * 9 + "c"][i // 3 % 6], None if i % 5 else "en", i, t, "x", 1) for i, t in enumerate(texts)]
    rows += [(2000 + i, f"single {i:03}", None, None, "", None, None) for i in range(40)]
    return rows + rows[:3]


def test_digests_match_brute_force(spark, odd_texts):
    rows = made_up_rows(odd_texts)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    received = F.when(F.col("doc_id") % 4 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    found = verify(docs, text=received).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == expected(rows)
    changed = {r[0] for r in rows if r[0] % 4 == 0 and r[4] is not None}
    assert {r.doc_id for r in found if not r.verified} == changed


def test_a_path_leads_from_a_leaf_to_the_root(spark, odd_texts):
    rows = made_up_rows(odd_texts)[:300]
    found = manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows) and len({r.root for r in found}) == 1
    assert all(fold(r.leaf, [s.asDict() for s in r.path]) == r.root for r in found)


def test_one_document_and_none(spark):
    docs = spark.createDataFrame([(1, None, None, None, None, None, None)], SCHEMA)
    (only,) = manifest(docs).collect()
    assert only.leaf == only.subroot == only.root == h("1:1----") and only.path == []
    assert manifest(docs.limit(0)).count() == 0
