"""Small documents with the odd rows that every operator has to take.  All texts are made up for the tests."""

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, copies string, hub string, word string"


def sentence(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(2, 8))) for _ in range(n))


def frame(spark, texts: dict, source="s1", lang="en"):
    """Documents by id, with extra columns whose names operators use inside."""
    rows = [(i, t, lang, source if isinstance(source, str) else source(i), len(t or ""), "x", "y", "z") for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """NULL in every column, empty and blank texts, a repeated row, and one very long text."""
    docs = frame(spark, {1: None, 2: "", 3: " \n\t ", 4: "one", 5: sentence(5, 40), 6: sentence(6, 60_000), 7: "é中\U0001f600 " * 30})
    nulls = spark.createDataFrame([(None,) * 8, (None, sentence(5, 40), *(None,) * 6)], COLUMNS)
    return docs.unionByName(docs.where("doc_id = 5")).unionByName(nulls)
