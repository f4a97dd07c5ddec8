"""A small builder of document tables for the corpus operators' tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from (doc_id, text) pairs, with a column no operator expects."""

    def make(rows):
        filled = [(doc_id, text, "xx", "made-up", None, 0) for doc_id, text in rows]
        schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, start int"
        return spark.createDataFrame(filled, schema)

    return make
