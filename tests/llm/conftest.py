import random

import pytest

SCHEMA = "doc_id long, text string, lang string, component_id string, kept int"
"""Documents with extra columns whose names clash with those of results."""


def sentence(seed: int, n: int) -> str:
    """`n` made-up words that only this seed has."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from texts, numbered from 0, with null and clashing extra columns."""

    def make(texts):
        return spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts at the edges: missing, empty, blank, short, repeated, very long, with rare characters."""
    long = sentence(1, 30_000)
    return [None, "", " \n\t ", "one", "one", "Two words", "é日本 🙂 naïve x", "a " * 3000, long, long, "x" * 20_000, sentence(2, 80), "'s 'll don't\r\n  end  "]
