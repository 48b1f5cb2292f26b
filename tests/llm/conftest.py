"""Tokenizer fixture shared by several test modules."""

import pytest
from tokenizers import Tokenizer

from newslens.llm.queries import TOKENIZER
from newslens.llm.tokenizer import tokenizer_path


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to reference token IDs with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
