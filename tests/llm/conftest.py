from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import get_sample_folder


@pytest.fixture(scope="session")
def corpus() -> Path:
    """A sample dataset of 1,000 documents, plus pages, embeddings and conversations."""
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus: Path) -> list[tuple[int, str]]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(corpus / "documents.parquet").to_pylist()
    ]
