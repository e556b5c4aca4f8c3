"""Made-up documents for the tests of the corpus operators."""

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string, key string, rank string, label string"


def prose(rng: random.Random, n: int, vocabulary: int = 3000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="session")
def documents_of(spark):
    """A documents table of given ``(doc_id, text, source)`` rows, with further columns whose names operators use."""

    def build(rows):
        return spark.createDataFrame(
            [(i, text, "en", source, len(text or ""), "s", "k", "r", "l") for i, text, source in rows], COLUMNS
        )

    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Null and empty fields, blanks, one very long text, repeated rows and texts in several scripts."""
    rng = random.Random(1)
    long_text = prose(rng, 60_000)
    return [
        (1, None, "a"), (2, "", "a"), (3, " \t\n ", None), (4, "one", "b"), (5, long_text, "b"), (6, long_text + " end", None),
        (7, "ä é 漢字 \U0001f600 <b>&", "c"), (8, prose(rng, 40), "a"), (8, prose(rng, 40), "a"), (9, "same text here", "a"),
        (9, "same text here", "a"), (10, "two\x00 nul", ""),
    ]
