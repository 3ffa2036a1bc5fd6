"""Byte-level vocabularies in the rank file format: one base64 token and its rank per line."""

import os
from base64 import b64decode
from pathlib import Path


def default_path(filename: str) -> Path:
    """Return the path of ``filename`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], filename)


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read a local rank file. It must contain all 256 single-byte tokens so that any text can be encoded."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise ValueError(f"{path} lacks {len(missing)} of the 256 single bytes")
    return ranks
