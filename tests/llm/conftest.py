"""Small tables for the corpus tests; all texts are made up."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id bigint, text string, lang string, id string, words string, place string"


@pytest.fixture()
def docs(spark):
    """Make a documents table, with extra columns named like the operators' own."""

    def make(rows):
        return spark.createDataFrame([(i, text, "en", "x", "y", "z") for i, text in rows], DOCS)

    return make


@pytest.fixture(scope="session")
def prose():
    """Texts of random words, with edits and shared passages."""
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]

    def text(length):
        return " ".join(pick.choice(vocabulary) for _ in range(length))

    def edited(source, edits):
        words = source.split()
        for _ in range(edits):
            words[pick.randrange(len(words))] = "edit" + str(pick.random())
        return " ".join(words)

    return text, edited
