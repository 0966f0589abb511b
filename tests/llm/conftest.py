import os

import pytest
from pyspark.sql.functions import lit

from tests.llm.made_up import COLLIDING_COLUMN_NAMES, DOCUMENT_SCHEMA, EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def corpus(spark, tmp_path_factory):
    """Return a factory that builds a Parquet-backed corpus from (id, text[, language[, source]]) rows.

    Extra columns are added to expose column name collisions.
    """

    def create_corpus(rows):
        path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
        docs = spark.createDataFrame(
            [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
        ).coalesce(3)
        docs.withColumns(
            dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("other"))
        ).write.parquet(path)
        return spark.read.parquet(path)

    return create_corpus


@pytest.fixture(scope="session")
def odd_docs(corpus):
    return corpus(EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def tokenizer_path():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
