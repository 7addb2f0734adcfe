import pytest

COLUMNS = "doc_id long, text string, source string, id long, size int, body string, n int, words string, bucket int"


@pytest.fixture()
def documents(spark):
    """Build a documents table that also has columns named like the operators' own."""
    def build(texts, source="s"):
        rows = [(i, t, source, 7, 7, "x", 7, "x", 7) for i, t in (texts.items() if isinstance(texts, dict) else texts)]
        return spark.createDataFrame(rows, COLUMNS)
    return build
