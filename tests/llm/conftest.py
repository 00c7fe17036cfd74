"""Helpers of the text operator tests; every text in these tests is made up."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Build documents from texts, or from (id, text) pairs."""

    def build(*rows):
        pairs = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, "s", "x") for i, t in pairs],
                                     "doc_id long, text string, source string, id string")

    return build


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def folder(spark, tmp_path):
    """Write documents (id, text, source) as the table of a dataset folder and return its path."""

    def write(rows) -> str:
        table = [(i, t, "en" if i and i % 2 else None, s, None if t is None else len(t)) for i, t, s in rows]
        spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long").repartition(
            3).write.parquet(f"{tmp_path}/documents.parquet")
        return str(tmp_path)

    return write
