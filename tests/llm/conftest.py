import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, table, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_clashing_columns(table(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("no_docs") / "documents.parquet")
    table(spark, []).write.parquet(path)
    return spark.read.parquet(path)
