"""Fixtures for the corpus tests. ``TOKENIZER_DIR`` points to the directory containing the vocabulary files."""

import pytest
from tokenizers import Tokenizer

from hazeline.llm.queries import VOCABULARY
from hazeline.llm.tokens import BytePairEncoder, tokenizer_path


@pytest.fixture(scope="session")
def corpus_dir(given_tables) -> str:
    return str(given_tables / "sf0.01")


@pytest.fixture(scope="session")
def encoder() -> BytePairEncoder:
    return BytePairEncoder(tokenizer_path(VOCABULARY))


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to reference token IDs using the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(tokenizer_path(VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
