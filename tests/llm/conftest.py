"""Small documents that the tests make up: copies, ties, odd and missing texts."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, word string, start int, size long"


def made_up_texts() -> list[str | None]:
    """Invented prose with exact and near copies, shared lines and odd characters."""
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdefghinorst", k=draw.randint(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    texts = [prose(draw.randint(60, 200)) for _ in range(30)]
    shared = "\n".join(prose(12) for _ in range(5))
    texts += [texts[0], texts[0].upper(), texts[1], texts[2] + " more", f"{prose(80)}\n{shared}\n{prose(70)}", f"{prose(60)}\n{shared}"]
    texts += [None, "", " \n\t ", "word", "É é ß <|endoftext|> don't 123 x́", "ha " * 300, prose(9000), "## ** " * 90]
    return texts


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    texts = made_up_texts()
    return [(i, t, "en" if i % 3 else None, [None, "a", "b"][i % 3], None, "x", "y", 1, 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """All columns but the first two are there to clash with names that operators use."""
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def odd_docs(spark, rows):
    """Repeated rows and a null id."""
    return spark.createDataFrame([*rows[:3], *rows[:3], (None, *rows[4][1:]), (None, *rows[36][1:])], SCHEMA)
