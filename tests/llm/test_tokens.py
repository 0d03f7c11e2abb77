import os
import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from shopstar.llm.byte_bpe import PATTERN, decode, encode, read_ranks
from shopstar.llm.token_counter import TokenCounter, count_tokens

PIECES = ["'s", "'re", "'ll", " ", "  ", "\n", "\t", "a", "th", "ing", "23", "!", "é", "日本", " ", "<|endoftext|>", "'", "x'd", " don't", "internationalization", "aaaaaaaaaaaa", "zqxj", "🙂", "--"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_counts_match_the_library_on_random_texts(vocabulary):
    rng = random.Random(3)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(60))) for _ in range(1500)] + ["", "x" * 3000, " " * 999, "ab" * 2000 + " hi"]
    expected = [len(e.ids) for e in Tokenizer.from_file(vocabulary).encode_batch(texts, add_special_tokens=False)]
    counter = TokenCounter(vocabulary and open(vocabulary, encoding="utf-8").read())
    assert counter(texts) == expected
    counter.transducer.clear()
    assert [counter([t])[0] for t in texts[:100]] == expected[:100]


def test_counts_of_odd_documents(make_docs, odd_texts, vocabulary):
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(make_docs(odd_texts), vocabulary).collect()}
    library = Tokenizer.from_file(vocabulary)
    assert found == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(odd_texts)}


def test_encoding_is_the_library_s_and_decodes_to_the_text(make_docs, odd_texts, ranks):
    rows = decode(encode(make_docs(odd_texts), ranks), ranks).collect()
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert len(rows) == len(odd_texts)
    for row in rows:
        text = odd_texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_no_documents(make_docs, ranks, vocabulary):
    assert decode(encode(make_docs(["x"]).limit(0), ranks), ranks).count() == 0
    assert count_tokens(make_docs(["x"]).limit(0), vocabulary).count() == 0
