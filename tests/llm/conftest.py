"""Tables that tests build row by row."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts; its other columns clash with names that operators use inside."""

    def make(texts, ids=None):
        rows = [(i, t, "x", 1) for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, key string, n_words int")

    return make
