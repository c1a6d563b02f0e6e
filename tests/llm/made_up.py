"""Small made-up texts for the corpus operators."""

from __future__ import annotations

import random

import pytest

SYLLABLES = ("ka", "lo", "mi", "ter", "na", "vos", "pel", "dri", "sun", "gar", "ble", "qui")


def made_up_words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, empty and blank texts, repeated rows, a long text and columns
    whose names the operators use themselves."""
    long_text = " ".join(made_up_words(60_000, 1))
    rows = [(1, "", "a", 0), (2, None, "a", 1), (3, " \n\t", None, 2), (4, "one", "b", None), (5, long_text, "b", 4),
            (5, long_text, "b", 4), (None, "two words", "a", 5), (7, long_text, None, 6), (8, "é ü 日本 " * 30, "c", 7)]
    return spark.createDataFrame([(*r, 1, "x", 2) for r in rows],
                                 "doc_id long, text string, source string, n_chars long, id long, node string, score int")
