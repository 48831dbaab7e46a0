"""A byte-level BPE tokenizer from a public vocabulary file, loaded once per Python worker."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import tiktoken

#: How this family of vocabularies splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files of this kind."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


def byte_vocabulary(path: str | None = None) -> tuple[dict[bytes, int], dict[str, int]]:
    """Pieces and special tokens, each with its id, of a JSON file with a byte-level BPE model.

    Without a path, the file is ``byte_bpe_50k.json`` in the folder that
    TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        model = json.load(file)
    special = {token["content"]: token["id"] for token in model["added_tokens"]}
    names = _byte_names()
    return {bytes(names[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}, special


@lru_cache(maxsize=2)
def byte_bpe(path: str | None = None) -> tiktoken.Encoding:
    """The tokenizer of a vocabulary file whose ids follow its merges; special tokens are found in texts."""
    ranks, special = byte_vocabulary(path)
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


#: White space, as the pattern above has it, in runs that its search can't take in one go.
_LONG_GAP = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{10000,}")


def _gaps(text: str, special: re.Pattern) -> Iterator[tuple[int, int]]:
    """Long stretches of white space that are one word to the tokenizer."""
    for gap in _LONG_GAP.finditer(text):
        # The last character goes with what follows, unless nothing or a special token does.
        alone = gap.end() == len(text) or special.match(text, gap.end())
        yield gap.start(), gap.end() if alone else gap.end() - 1


def token_ids(text: str, path: str | None = None) -> np.ndarray:
    """The ids of a text of any length, special tokens included."""
    encoding = byte_bpe(path)
    special = re.compile("|".join(map(re.escape, sorted(encoding.special_tokens_set))) or "(?!)")
    parts, done = [], 0
    for start, end in _gaps(text, special):
        parts += [encoding.encode_to_numpy(text[done:start], allowed_special="all"), encoding._encode_single_piece(text[start:end])]
        done = end
    parts.append(encoding.encode_to_numpy(text[done:], allowed_special="all"))
    return np.concatenate(parts).astype("<u4")
