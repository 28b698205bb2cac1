"""Small tables for the corpus operators; their texts are made up."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Builder of a documents table from ``(doc_id, text)`` rows."""
    def build(rows):
        return spark.createDataFrame([(i, t, None, None, None if t is None else len(t)) for i, t in rows], DOCUMENTS)
    return build


@pytest.fixture(scope="session")
def sample_texts(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()
    return [row["text"] or "" for row in rows]
