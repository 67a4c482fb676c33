"""Reference tokenizer fixture that gets expected token IDs directly from the `tokenizers` library."""

import os
from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from wardpost.llm.tokens import DEFAULT_VOCABULARY


@pytest.fixture(scope="session")
def ids_of() -> Callable[[str | None], list[int]]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
