import os
from pathlib import Path

import pytest

from citylens.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
