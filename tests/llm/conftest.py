import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """A function that makes a table of documents from texts, with a column whose name may clash."""
    def make(*values):
        rows = [(n, v, "kept") for n, v in enumerate(values)]
        return spark.createDataFrame(rows, "doc_id long, text string, score string")
    return make
