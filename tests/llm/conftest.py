import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Rows of made-up documents with a column whose name clashes with those of intermediate results."""
    def make(rows, schema="doc_id bigint, text string, row string, node string"):
        width = schema.count(",") + 1
        return spark.createDataFrame([tuple(r) + ("x",) * (width - len(r)) for r in rows], schema)
    return make
