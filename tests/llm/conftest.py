"""Rows that the corpus tests share."""

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, text_hash string, row string, tag string"


@pytest.fixture(scope="session")
def rows_of(spark):
    """Documents with extra columns whose names clash with those that operators use inside."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t), "x", "y", "z") for i, t in rows], COLUMNS)
    return make
