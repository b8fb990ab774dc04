"""Fixtures of the corpus tests."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Build a documents table from ``(doc_id, text)`` rows, with columns whose names clash with results."""

    def build(rows):
        rows = [(i, text, None if i is None else "en", "web", 0, "x") for i, text in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score int, component_id string")

    return build
