"""Byte-level BPE encoding with a tiktoken vocabulary."""

import base64
import os
import re
from pathlib import Path

import numpy as np
from tiktoken import Encoding

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# GPT-2-style pre-tokenizer regex, which splits text before BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Match up to 16,384 characters, ending at a token boundary before whitespace where possible.
_CHUNK_PATTERN = re.compile(r".{1,16384}(?:\Z|(?<=\S)(?=[ \n]))|.{1,16384}", re.DOTALL)


def load_encoding(path: str | None = None, pattern: str = SPLIT_PATTERN) -> Encoding:
    """Load a tiktoken rank file, defaulting to the multilingual one in ``$TOKENIZER_DIR``.

    The end-of-text token gets the next available id. Operators broadcast the encoding, which is
    about the size of the file, so executors do not need a local copy.
    """
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    entries = map(bytes.split, vocab_path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    special = {"<|endoftext|>": max(ranks.values()) + 1}
    return Encoding(
        vocab_path.stem, pat_str=pattern, mergeable_ranks=ranks, special_tokens=special
    )


def encode(encoding: Encoding, text: str) -> np.ndarray:
    """Encode text as token ids, treating special token literals as ordinary text.

    The tokenizer fails on very long runs of one character class, so text is encoded in chunks. This
    only affects the tokens if a chunk has no word boundary, and the ids always decode to the text.
    """
    chunks = _CHUNK_PATTERN.findall(text) or [""]
    return np.concatenate(
        [encoding.encode_to_numpy(c, disallowed_special=()) for c in chunks]
    )
