import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(sample_folder):
    """Return the sample corpus rows, keyed and ordered by ``doc_id``."""
    rows = (
        pq.read_table(f"{sample_folder}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="session")
def sample_texts(sample_documents):
    return {doc_id: row["text"] for doc_id, row in sample_documents.items()}
