import pytest


@pytest.fixture()
def documents(spark):
    """Documents from (doc_id, text) pairs, with a column that jobs might use as a name of their own."""

    def make(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, count string")

    return make


def rows(df):
    return [r.asDict() for r in df.collect()]
