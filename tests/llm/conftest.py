"""Small made-up documents for the corpus operators."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, sequence_id string, score string"


@pytest.fixture(scope="session")
def prose():
    """Invented text of ``n`` words, the same for the same seed."""

    def make(seed: int, n: int, letters: str = "abcdefghij") -> str:
        chance = random.Random(seed)
        return " ".join("".join(chance.choices(letters, k=chance.randint(2, 9))) for _ in range(n))

    return make


@pytest.fixture(scope="session")
def odd_documents(spark, prose):
    """Nulls in every column, empty and long texts, repeated rows and ids, and
    columns named like those that operators add."""
    rows = [(i, prose(i, 60), "xx" if i % 2 else "yy", f"s{i % 3}") for i in range(12)]
    rows += [rows[3], (4, prose(99, 70), "xx", None), (None, prose(5, 60), None, "s1"), (None, None, None, None)]
    rows += [(20, None, "xx", "s0"), (21, "", "yy", "s0"), (22, " \n\t ", None, "s1"), (23, "!?", "xx", "s2"), (24, prose(7, 30_000), "yy", "s2")]
    return spark.createDataFrame([(*r, len(r[1] or ""), "mine", "mine") for r in rows], DOCUMENTS)
