import pytest

from bronzegate.llm.queries import read_documents
from tests.helpers import records
from tests.llm.corpus import documents, make_edge_case_rows, add_conflicting_columns


@pytest.fixture
def odd_docs(spark):
    return add_conflicting_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_dir(sample):
    return str(sample.folder)


@pytest.fixture(scope="session")
def sample_docs(spark, sample_dir):
    return sorted(
        records(read_documents(spark, sample_dir)), key=lambda row: row["doc_id"]
    )
