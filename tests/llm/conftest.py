import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(sample) -> list[str]:
    return pq.read_table(f"{sample}/documents.parquet")["text"].to_pylist()
