"""Tokenizer files in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR]) / filename)


def read_tokenizer(path: str) -> str:
    """Read the tokenizer JSON. It is shipped with the job, so only the submitting machine needs the file."""
    return Path(path).read_text(encoding="utf-8")
