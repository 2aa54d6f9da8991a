"""Load vocabulary files for public tokenizers. Files are read once and shipped to the tasks."""

import base64
import os
from pathlib import Path

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
ID_BYTES = 4


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return a vocabulary file's path; ``directory`` defaults to the ``TOKENIZER_DIR`` env var."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-id mapping from a rank file with one Base64 token and its id per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}
