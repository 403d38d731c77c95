import os

import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.byte_bpe import DEFAULT_TOKENIZER, Encoder


@pytest.fixture(scope="session")
def encoder() -> Encoder:
    return Encoder.load()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """Load the ``tokenizers`` reference implementation, which provides the expected token ids."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
