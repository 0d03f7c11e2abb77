from shopstar.llm.order_minhash import PARTS, fingerprint, fingerprint_texts, likeness

from .conftest import sentence


def test_likeness_follows_edits_and_order():
    text = sentence(1, 400)
    words = text.split()
    slightly = " ".join(words[:200] + ["new"] + words[200:])
    half = " ".join(words[:200]) + " " + sentence(2, 200)
    turned = " ".join(words[200:] + words[:200])
    near = [likeness(fingerprint(text), fingerprint(other)) for other in (text, slightly, half, sentence(3, 400))]
    assert near[0] == 1 and near[1] > 0.85 and 0.85 > near[2] > near[3] and near[3] < 0.1
    # The same runs in another order: a plain set comparison would call these equal.
    assert likeness(fingerprint(text), fingerprint(turned)) < 0.8


def test_repeats_count():
    assert likeness(fingerprint("abcdefgh " * 3), fingerprint("abcdefgh " * 60)) < 0.6


def test_odd_texts(make_docs, odd_texts):
    docs = make_docs(odd_texts).selectExpr("*", "'' as edited")
    rows = {r.doc_id: r for r in fingerprint_texts(docs, ["text", "edited"], [("text", "edited")], keep=["lang"]).collect()}
    assert len(rows) == len(odd_texts)
    assert rows[0].text_fingerprint == rows[1].text_fingerprint == rows[5].edited_fingerprint
    assert rows[3].text_fingerprint == rows[4].text_fingerprint and rows[8].text_fingerprint == rows[9].text_fingerprint
    assert all(len(r.text_fingerprint) == 4 * PARTS and 0 <= r.text_edited_likeness <= 1 for r in rows.values())
    assert fingerprint_texts(docs.limit(0), ["text"], []).count() == 0
