import random

import pytest

WORDS = "the river bends north past old mills where herons wait for silver fish while boats drift under grey stone".split()


def prose(seed: int, n: int) -> str:
    """Made-up text of ``n`` words that hardly repeats itself."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n))


@pytest.fixture()
def documents(spark):
    """A function that makes a documents table, with a column whose name clashes with inner ones."""

    def table(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string")

    return table


@pytest.fixture(scope="session")
def odd_texts():
    """Copies, ties, NULL and empty texts, white space only, a long text and repeated lines."""
    shared = prose(1, 60)
    return [
        (1, f"{prose(2, 40)}\n{shared}"),
        (2, f"{shared}\n{prose(3, 30)}"),
        (3, f"{prose(4, 20)} {shared} {prose(5, 20)}"),
        (4, None),
        (5, ""),
        (6, " \t\r\n \x0b\x0c"),
        (7, "Ünïcode line of some length\nünïcode line of some length\nUNICODE LINE of some length"),
        (8, "unicode line of some length \r\nshort"),
        (9, prose(6, 3000)),
        (10, prose(6, 3000)),
        (11, "ha " * 200),
        (12, prose(6, 3000).replace("river", "stream", 1)),
        (13, "one two"),
        (14, "One two"),
    ]
