"""Reads vocabulary files of public tokenizers. Files are named by the caller, never bundled."""

from __future__ import annotations

import os

VOCABULARY_FILE = "byte_bpe_50k.json"


def read_vocabulary(path: str | None) -> str:
    """Contents of ``path``; by default, of the byte-level BPE file in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()
