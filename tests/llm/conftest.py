import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import LARGE_SCALE_SETTINGS, settings


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def corpus(medium_dir) -> dict[int, str]:
    """Return the sample corpus as a mapping from doc_id to text, sorted by doc_id."""
    docs = pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist(), strict=True))


@pytest.fixture
def at_scale(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield
