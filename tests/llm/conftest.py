"""Odd documents that every corpus operator must take: all of them are made up for the tests."""

from __future__ import annotations

import pytest

# Missing and empty texts, text without words, repeated rows, a repeated id and a very long text.
ODD_ROWS = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (4, "one two"), (4, "another text"), (None, "no id"),
            (5, "same words again " * 40), (6, "same words again " * 40), (7, "word " * 30_000), (8, "é中 ß x!")]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """The odd rows, with extra columns named like those that operators add."""
    rows = [(i, t, "en", 1, "a") for i, t in ODD_ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int, id string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
