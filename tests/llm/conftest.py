from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, make_fuzz_texts


@pytest.fixture(scope="session")
def corpus_dir(
    tmp_path_factory: pytest.TempPathFactory, larger_sample_dir: Path
) -> Path:
    """Create a data directory with sample documents, plus edge-case and fuzz texts with no language or source."""
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = (
        pq.read_table(larger_sample_dir / "documents.parquet").slice(0, 400).to_pylist()
    )
    rows += [
        {"doc_id": -index, "text": text}
        for index, text in enumerate([*EDGE_CASE_TEXTS, *make_fuzz_texts(300)], 1)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), data_dir / "documents.parquet"
    )
    return data_dir


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir: Path) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(corpus_dir / "documents.parquet").to_pylist()
    }
