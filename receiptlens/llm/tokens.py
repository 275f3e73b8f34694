"""Token ids of whole texts by a public byte-level BPE vocabulary.

A text's pre-tokens never reach across a blank that follows a visible
character, so a text is encoded blank by blank and the ids of each word are
remembered per worker.  Natural text repeats its words, which makes this several
times faster than encoding texts whole, with the same ids.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np

#: Separates documents in training text; also recognised inside a text.
END_OF_TEXT = "<|endoftext|>"
END_OF_TEXT_ID = 50256
#: How the vocabulary splits text before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Ids are kept as bytes: little-endian unsigned 32-bit numbers.
ID_TYPE = "<u4"
#: Words remembered per worker; later words are encoded each time they occur.
MAX_WORDS = 300_000


def vocabulary_file(folder: str | None = None) -> str:
    """The rank file of the 50k byte-level vocabulary in ``folder`` or TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class _WordIds(dict):
    """Ids of a word after ``prefix``; None for a word that a blank may not follow."""

    def __init__(self, encode, prefix: str):
        super().__init__()
        self.encode, self.prefix = encode, prefix

    def __missing__(self, word: str) -> bytes | None:
        if (not word and self.prefix) or word[-1:].isspace():
            ids = None
        else:
            ids = _packed(self.encode(self.prefix + word))
        if len(self) < MAX_WORDS and len(word) < 100:
            self[word] = ids
        return ids


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype=ID_TYPE).tobytes()


class Encoder:
    """Encodes texts with one vocabulary file."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self._first = _WordIds(self._encode, "")
        self._next = _WordIds(self._encode, " ")

    def encode(self, text: str) -> bytes:
        """The text's ids as packed little-endian unsigned 32-bit numbers."""
        if END_OF_TEXT in text:
            return _packed([END_OF_TEXT_ID]).join(map(self._plain, text.split(END_OF_TEXT)))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        try:
            return b"".join([self._first[first], *map(self._next.__getitem__, rest)])
        except TypeError:  # white space before a blank: the two may share a token
            return _packed(self._encode(text))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and vocabulary."""
    return Encoder(path)
