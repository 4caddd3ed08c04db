"""Helpers for loading tokenizer files, which are read once on the driver and shipped to the executors."""

from __future__ import annotations

import os
from pathlib import Path

FOLDER_VARIABLE = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 << 20


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(FOLDER_VARIABLE)
    if not folder:
        raise RuntimeError(f"Set {FOLDER_VARIABLE} to the folder that holds {name}.")
    return os.path.join(folder, name)


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file after checking that it is small enough to broadcast."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} is larger than {MAX_FILE_BYTES} bytes, which no tokenizer file should be."
        )
    return Path(path).read_bytes()
