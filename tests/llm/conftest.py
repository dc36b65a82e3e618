import os

import pytest


@pytest.fixture(scope="session")
def bpe_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Texts made up for the tests: empty, missing, repeated, very long, and full of odd characters."""
    return [None, "", " ", "\n\n", "a", "it's  a test.\n\nWe'll see...  ", "it's  a test.\n\nWe'll see...  ",
            "naïve café №5 ½ 日本語 \U0001F600́　x", "x" * 3000, "one two three. " * 1500,
            "<|endoftext|> marks <|im_end|> here", "\x1c\x85  tab\tend"]
