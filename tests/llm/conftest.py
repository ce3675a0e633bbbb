import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with NULLs, an empty text, a repeated row and a column whose name an operator also uses."""
    rows = [
        (1, "The quick brown fox", "a", 1),
        (2, None, "a", 2),
        (3, "", None, 3),
        (4, "x" * 30_000 + " tail of a long word", "b", 4),
        (5, "same text twice", "b", 5),
        (5, "same text twice", "b", 5),
        (None, "a row without an id", None, None),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
