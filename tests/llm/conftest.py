"""Small documents, made up for these tests, with the odd rows every operator must accept."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size int"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("aeioulnrst") for _ in range(pick.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="session")
def make(spark):
    """Documents from (doc_id, text, source) rows; the extra columns clash with names the operators use inside."""

    def build(rows):
        full = [(i, t, "en", s, None if t is None else len(t), "mine", 7) for i, t, s in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(3) if full else spark.createDataFrame([], SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_rows():
    long = prose(1, 30_000)
    return [
        (1, None, "a"), (2, "", "a"), (3, " \t\n ", None), (None, "one two", "b"), (None, None, None), (4, long, "b"), (5, long, "b"),
        (6, prose(2, 80), "a"), (6, prose(2, 80), "a"), (7, prose(2, 80), "c"), (7, prose(3, 80), "c"), (8, "ünï çödé 😀 text\nline", "c"), (9, "x" * 50_000, "a"),
    ]
