"""Vocabulary files of public tokenizers."""

from __future__ import annotations

import os


def default_vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def vocabulary_bytes(path: str) -> bytes:
    """A vocabulary file of fixed size, read once where the job starts and then sent to the tasks."""
    with open(path, "rb") as file:
        return file.read()
