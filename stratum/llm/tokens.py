"""Token ids of whole texts by a byte-level tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How such tokenizers part a text before they merge bytes.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: No part reaches over the start of white space, so texts can be encoded in blocks that end there.
_BETWEEN_WORDS = re.compile(r"(?<=\S)(?=[ \t\n\r])")
_BLOCK_CHARACTERS = 1 << 20


def _blocks(text: str) -> Iterator[str]:
    """The text in parts of about a million characters, unless a word or a gap is longer."""
    start = 0
    while start < len(text):
        cut = _BETWEEN_WORDS.search(text, start + _BLOCK_CHARACTERS)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def _byte_signs() -> dict[str, int]:
    """The characters that stand for the 256 bytes: visible ones for themselves, the rest for those from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = count(256)
    return {chr(byte if byte in visible else next(others)): byte for byte in range(256)}


class Encoder:
    """Gives the ids of ``Tokenizer.encode`` without special tokens added, several times faster."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            stored = json.load(file)
        self.exact = Tokenizer.from_file(tokenizer_file)
        signs = _byte_signs()
        special = {token["content"]: token["id"] for token in stored["added_tokens"]}
        ranks = {bytes(map(signs.__getitem__, token)): number for token, number in stored["model"]["vocab"].items()
                 if token not in special}
        self.fast = tiktoken.Encoding("file", pat_str=PARTS, mergeable_ranks=ranks, special_tokens=special)

    def _encode_block(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:      # a million blanks in a row are too much for its pattern search
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate([np.empty(0, np.uint32), *map(self._encode_block, _blocks(text))])


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> Encoder:
    """One encoder for each file and process."""
    return Encoder(tokenizer_file)
