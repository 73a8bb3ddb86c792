import pytest

from retailflow.llm.pieces import load_tokenizer
from retailflow.sql_specs import load_library_specs


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    """Return the path to a realistic corpus of 1,000 documents."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def specs() -> dict[str, str]:
    return load_library_specs()


@pytest.fixture(scope="session")
def tokenizer():
    return load_tokenizer()
