"""Byte-level BPE tokenizers, read from a tokenizer file and run without its overhead."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np

#: How byte-level tokenizers cut a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    letters, spare = {}, 256
    for byte in range(256):
        if 33 <= byte <= 126 or byte >= 161 and byte != 173:
            letters[chr(byte)] = byte
        else:
            letters[chr(spare)] = byte
            spare += 1
    return letters


class ByteTokenizer:
    """Ids of texts by a byte-level BPE file; strings of special tokens are ordinary text.

    ``token_bytes`` holds the bytes of every id.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {token["id"] for token in content["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(map(letters.__getitem__, token)): number
                 for token, number in content["model"]["vocab"].items() if number not in special}
        self.fast = tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.token_bytes[number] = token

    def encode(self, text: str) -> np.ndarray:
        """Ids as unsigned 32-bit numbers."""
        try:
            return self.fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # a very long run of white space is too much for the fast one
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=4)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of a file, loaded once per process."""
    return ByteTokenizer(path)
