import pytest

SCHEMA = "doc_id long, text string, lang string, source string, size int, score string"

# Made-up rows with everything that can be odd about a table of documents.
ODD = [
    (3, "The cat sat on the mat and looked at the dog.", "en", "a", 1, "x"),
    (3, "The cat sat on the mat and looked at the dog.", "en", "a", 1, "x"),
    (1, None, None, None, None, None),
    (2, "", "en", "a", 2, "y"),
    (None, "Der Hund lief durch den Wald.", "de", "b", 3, "z"),
    (7, "long " * 30_000, "en", None, 4, "x"),
    (8, "12 -- 34 €", None, "b", 5, "x"),
    (9, "x" * 5_000 + "\t\n\x1c café İΣ", "fr", "c", 6, "x"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
