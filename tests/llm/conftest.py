import pytest
from pyspark.sql import DataFrame


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from ``{doc_id: text}``, all of source ``s``."""

    def make(texts: dict, source: str = "s") -> DataFrame:
        rows = [(i, t, "en", source, None if t is None else len(t)) for i, t in texts.items()]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return make
