from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_prose
from tests.support import arrow_table, data_dir, read_rows


@pytest.fixture(scope="session")
def sample_dir(spark, tmp_path_factory):
    """Write the sample documents and labels, plus two copies of each synthetic edge-case or very long text."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = read_rows(data_dir("sf0.01"), "documents")
    edge_case_docs = [
        {"doc_id": -1 - i, "text": text}
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(0, 60_000)] * 2)
    ]
    pq.write_table(
        arrow_table(docs + edge_case_docs, DOCUMENTS_SCHEMA),
        corpus_dir / "documents.parquet",
        row_group_size=300,
    )
    pq.write_table(
        pq.read_table(f"{data_dir('sf0.01')}/labels.parquet"),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    return {doc["doc_id"]: doc for doc in read_rows(sample_dir, "documents")}


@pytest.fixture(scope="session")
def sample_quality(sample_dir):
    return {
        label["doc_id"]: label["quality"] for label in read_rows(sample_dir, "labels")
    }
