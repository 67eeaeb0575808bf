import pytest

SCHEMA = "doc_id long, text string, lang string, source string, `copies` string, `sequence_id` string, `file` string"


@pytest.fixture(scope="session")
def table(spark):
    """Make a table of documents from (id, text, lang, source), with further columns whose names operators use inside."""

    def make(rows):
        return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)

    return make


# Made-up texts: nulls, empty and blank ones, repeated rows and ids, a long text, odd white space.
ODD = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \n\t ", "en", "a"),
    (4, "one two  three", "en", "b"),
    (4, "one two  three", "en", "b"),
    (4, "another text with the same id", None, "b"),
    (5, "one two three", "de", None),
    (None, "no id at all", "de", "c"),
    (None, None, "de", "c"),
    (6, "word " * 30_000, "en", "a"),
    (7, "naïve café 12345 — ok", "fr", "é"),
    (8, "\r\none two three", "fr", "c"),
]


@pytest.fixture(scope="session")
def odd_docs(table):
    return table(ODD)


@pytest.fixture(scope="session")
def no_docs(table):
    return table([])
