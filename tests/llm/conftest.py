import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, line string, word string, row string"


@pytest.fixture(scope="session")
def documents_of(spark):
    """Builds a documents table, with extra columns whose names clash with inner ones."""

    def build(rows):
        rows = [(i, text, "en", source, None if text is None else len(text), "x", "y", "z")
                for i, text, source in rows]
        return spark.createDataFrame(rows, DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def odd_documents(documents_of):
    """Made-up rows: nulls in every column, empty and blank texts, a repeated row and one very long text."""
    return documents_of([
        (1, None, None), (2, "", "a"), (3, " \n\n ", "a"), (4, "one", None), (4, "one", None), (None, "no id here", "b"),
        (5, "a very long line of words " * 20_000, "a"), (6, "é" * 50_000, "b"), (7, "tail\n" * 3_000, "a")])
