import pytest
from pyspark.sql import Row


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts; ids count from 0 unless given."""

    def build(texts, ids=None):
        rows = [Row(doc_id=i, text=t, n_tokens="clash", score="clash") for i, t in zip(ids or range(len(texts)), texts, strict=True)]
        return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, score string")

    return build
