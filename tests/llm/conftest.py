import pytest


@pytest.fixture(scope="session")
def frame(spark):
    """Builds a small table of documents from (doc_id, text) rows, spread over two partitions."""

    def make(rows, columns="doc_id bigint, text string"):
        return spark.createDataFrame(rows, columns).repartition(2)

    return make
