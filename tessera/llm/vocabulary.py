"""Access to the files of public tokenizers.

Functions take the folder of tokenizer files as an argument; None means the folder
that the environment variable TOKENIZER_DIR names. Files are read on the driver and
their content travels with the job, so executors need no copy of the folder.
"""

from __future__ import annotations

import json
import os

WORD_BPE = "word_bpe_49k.json"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def tokenizer_json(name: str = WORD_BPE, folder: str | None = None) -> str:
    """The content of a tokenizer's JSON file."""
    with open(tokenizer_file(name, folder), encoding="utf-8") as f:
        return f.read()


def ranked_words(folder: str | None = None, min_length: int = 3) -> dict[str, int]:
    """Whole words of a public BPE vocabulary and their rank, most frequent first."""
    vocab = json.loads(tokenizer_json(WORD_BPE, folder))["model"]["vocab"]
    whole = (t.removesuffix("</w>") for t in sorted(vocab, key=vocab.get) if t.endswith("</w>"))
    words = [w for w in whole if len(w) >= min_length and w.isascii() and w.isalpha()]
    return {w: rank for rank, w in enumerate(words, start=1)}
