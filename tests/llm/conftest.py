import pytest

from duebook.llm.queries import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sample_texts(spark, data_dir):
    """Return the text of each sample document, keyed by document ID."""
    return dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])
