import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Build a DataFrame with columns doc_id and text from a list of texts or (id, text) rows."""

    def build(rows, columns="doc_id long, text string"):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame(rows, columns).repartition(3)

    return build


ODD = [None, "", " \n\t ", "one", "one two", "é ü \x00 \x0b x", "word " * 30_000, "a" * 100_000]
"""Null, empty, blank, short, unusual, very long and very repetitive texts."""
