"""Small tables for the corpus operators."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

# Executors import the library by the same path as the tests.
ROOT = str(Path(__file__).parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])

# Null, empty, blank, short, repeated and very long texts, and texts that repeat an id.
ODD_TEXTS = [
    (1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, "word"), (6, "Word"), (7, "x" * 70_000), (8, "a b c d " * 5000),
    (9, "one\n\n two  three   four <|endoftext|> # five"), (9, "another text under the same id"), (None, "no id at all"),
    (None, None), (10, "é́ 日本語 🙂 don't stop now"), (10, "é́ 日本語 🙂 don't stop now"),
]


@pytest.fixture()
def make_docs(spark):
    """Documents with columns whose names operators may use themselves."""

    def make(rows):
        rows = [(i, t, "en", None, 0, "own", 1) for i, t in rows]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_chars long, node string, row int"
        )

    return make


@pytest.fixture()
def odd_docs(make_docs):
    return make_docs(ODD_TEXTS)
