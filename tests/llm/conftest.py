"""Fixtures for tests of the corpus operators."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def documents_of(spark):
    """A documents table from (doc_id, text) rows, with extra columns whose names clash with results."""

    def build(rows):
        ddl = "doc_id bigint, text string, score string, lang string, range int, kept string"
        return spark.createDataFrame([(i, text, "x", None, 1, None) for i, text in rows], ddl)

    return build


@pytest.fixture(scope="session")
def tokenizers() -> str:
    """The folder of public tokenizer files."""
    return os.environ["TOKENIZER_DIR"]
