"""Byte-level BPE token ids, encoded in the tasks.

The vocabulary file is read once by the session's driver and travels with the
task (under 1 MB), so workers need no copy of it.
"""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def vocabulary(path: str | None = None) -> bytes:
    """The rank file's bytes; by default ``byte_bpe_50k.tiktoken`` in the folder
    that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})


def encode(coder: tiktoken.Encoding, data: bytes) -> np.ndarray:
    """Token ids of a UTF-8 text, as unsigned 32-bit integers."""
    return coder.encode_to_numpy(data.decode("utf-8", "replace"), allowed_special="all")
