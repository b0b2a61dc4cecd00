import pyarrow.parquet as pq
import pytest


@pytest.fixture(autouse=True)
def few_partitions(configured):
    configured({"spark.sql.shuffle.partitions": "4"})


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    """Return the path to the dataset with nulls if available, falling back to the standard dataset."""
    return str(data_root / ("odd" if (data_root / "odd").is_dir() else "sf0.01"))


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[dict]:
    return (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
