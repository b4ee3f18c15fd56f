import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.IntegerType()),
    # Names that operators use inside must not get in the way.
    T.StructField("score", T.StringType()), T.StructField("node", T.StringType())])


@pytest.fixture(scope="session")
def documents(spark):
    """A documents table from texts, or from (text, lang, source) rows."""

    def make(rows):
        rows = [(r, None, None) if r is None or isinstance(r, str) else r for r in rows]
        return spark.createDataFrame(
            [(i, t, lang, source, len(t or ""), "x", None) for i, (t, lang, source) in enumerate(rows)], DOCUMENTS)

    return make
