"""Helpers for the text-operator tests: small documents the tests build themselves."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    def build(rows, partitions: int = 3):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS).repartition(partitions)
    return build
