import pytest

ODD_TEXTS = [None, "", " \t\n", "...!!! 123", "One two", "one TWO", "word", "word", "long " * 30000, "x" * 50000, "é😀 ß\x00end"]


@pytest.fixture()
def documents(spark):
    """Rows made up for the tests: nulls in every column, empty and very long
    texts, repeated rows, and columns named like those that operators add."""
    rows = [(i, text, "en" if i % 3 else None, "a" if i % 2 else None, -1.0) for i, text in enumerate(ODD_TEXTS)]
    rows += [(3, ODD_TEXTS[3], "en", "a", -1.0)] * 2 + [(None, "without an id", "de", "b", -1.0), (None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double")
