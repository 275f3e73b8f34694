"""Byte-pair encoding with word ends: whole texts to token ids and back, in linear time.

Merging pairs one after the other is slow on long words.  This encoder never merges.
An Aho-Corasick automaton finds the longest token at every place of a word in one
pass.  The encoder takes them from left to right and steps back to a shorter token where
two neighbours could not both result from merging.  Whether two tokens can stand
side by side depends on them alone, so the answers form a table that fills as it is
used.  Every place is given up at most once, hence the linear time, and the ids are
exactly those of the merges.

Decoding gathers the tokens' bytes from one array by a table of offsets.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from unicodedata import category

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptlens.llm.tables import text_or_empty

#: First character beyond Latin letters, whose normal form, case and kind are no matter of versions.
BEYOND_LATIN = "\u0250"
_LATIN = [chr(c) for c in range(33, ord(BEYOND_LATIN)) if chr(c).isprintable()]
_LETTERS = "".join(c for c in _LATIN if category(c)[0] == "L")
_DIGITS = "".join(c for c in _LATIN if category(c)[0] == "N")
#: How the vocabulary splits printable Latin text without blanks, once it is in lower case.
LATIN_WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_DIGITS}]|[^{_LETTERS}{_DIGITS}]+")
#: The vocabulary writes bytes as characters: visible Latin-1 ones as they are, the others from U+0100 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
BYTE_CHARACTERS = {b: 256 + n for n, b in enumerate(_HIDDEN)}
#: Texts between blanks, and words, that a worker remembers at least, the latest ones.
REMEMBERED = 60_000
#: Pairs of neighbours remembered; the table starts anew when it is full.
MAX_PAIRS = 500_000
#: Bytes of output after which a batch is handed on.
BATCH_BYTES = 1 << 25
#: A word's last character is lifted by this much, so that tokens with a word end match only there.
WORD_END = 0x1000
NEVER = 1 << 62


def vocabulary_file(folder: str | None = None) -> str:
    """The 49k vocabulary with word ends in ``folder`` or TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Merges:
    """Which tokens exist, and which can be neighbours after all merges.

    Tokens are numbered as in ``vocab``.  ``merges`` are pairs of tokens, first merged
    first; ``suffix`` marks tokens that end a word.
    """

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str):
        size = max(vocab.values(), default=-1) + 1
        self.rank: dict[tuple[int, int], int] = {}
        #: Number of the merge that makes a token (-1: a single character) and its two parts.
        self.made, self.left, self.right = [-1] * size, [-1] * size, [-1] * size
        for rank, (a, b) in enumerate(merges):
            pair, token = (vocab[a], vocab[b]), vocab[a.removesuffix(suffix) + b]
            self.rank.setdefault(pair, rank)
            if self.made[token] < 0:
                self.made[token], (self.left[token], self.right[token]) = rank, pair
        #: Whether two tokens can be neighbours, by one number for both.
        self.neighbours: dict[int, bool] = {}
        self.length, self.shorter = [0] * size, [-1] * size
        self.automaton = ahocorasick.Automaton()
        spelled = {self._spelling(text, suffix): token for text, token in vocab.items()}
        results: dict[int, bool] = {}
        for token in sorted(vocab.values(), key=self.made.__getitem__):
            results[token] = self.made[token] < 0 or (
                results[self.left[token]]
                and results[self.right[token]]
                and self._stay_apart(self.left[token], self.right[token], self.made[token])
            )
        # Merging a token's own text does not always give the token; such tokens never occur.
        tokens = {text: token for text, token in spelled.items() if results[token]}
        for text, token in tokens.items():
            self.automaton.add_word(text, token)
            self.length[token] = len(text)
            beginnings = (tokens.get(text[:n]) for n in range(len(text) - 1, 0, -1))
            self.shorter[token] = next((t for t in beginnings if t is not None), -1)
        self.automaton.make_automaton()

    @staticmethod
    def _spelling(text: str, suffix: str) -> str:
        """The token's characters, the last one lifted if it ends a word."""
        bare = text.removesuffix(suffix)
        return text if bare == text else bare[:-1] + chr(ord(bare[-1]) + WORD_END)

    def _stay_apart(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether no merge numbered below ``until`` reaches across the seam of two tokens.

        Goes back through the merges that made the two tokens.  At any time, the parts
        next to the seam would merge if their own merge comes before the one
        that took either of them away.  Equal merges happen from left to right.
        """
        left_until = right_until = until
        while True:
            across = self.rank.get((left, right), NEVER)
            if across < left_until and across <= right_until and across < until:
                return False
            if self.made[left] > self.made[right]:
                left_until, left = self.made[left], self.right[left]
            elif self.made[right] >= 0:
                right_until, right = self.made[right], self.left[right]
            else:
                return True

    def encode(self, word: str) -> list[int]:
        """Ids of one word, written in the vocabulary's characters."""
        length, neighbours = self.length, self.neighbours
        spelled = word[:-1] + chr(ord(word[-1]) + WORD_END)
        longest = [-1] * len(spelled)
        for last, token in self.automaton.iter(spelled):
            longest[last + 1 - length[token]] = token
        taken: list[int] = []
        given_up = set()
        at, before, token = 0, -1, longest[0]
        while True:
            if token >= 0 and (after := at + length[token]) not in given_up:
                fits = before < 0 or neighbours.get(before << 32 | token)
                if fits is None:
                    if len(neighbours) >= MAX_PAIRS:
                        neighbours.clear()
                    fits = neighbours[before << 32 | token] = self._stay_apart(before, token)
                if fits:
                    taken.append(token)
                    if after == len(spelled):
                        return taken
                    at, before, token = after, token, longest[after]
                    continue
            if token >= 0 and self.shorter[token] >= 0:
                token = self.shorter[token]
            else:
                given_up.add(at)
                token = taken.pop()
                at -= length[token]
                before = taken[-1] if taken else -1


class _Recent(dict):
    """Answers for the latest keys: twice ``REMEMBERED`` at most, and none for long ones."""

    def __init__(self, answer: Callable[[str], bytes]):
        super().__init__()
        self.answer, self.older = answer, {}

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key)
        if found is None:
            found = self.answer(key)
        if len(key) < 100:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[key] = found
        return found


class Vocabulary:
    """Encodes and decodes whole texts with one vocabulary file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        rules = Tokenizer.from_file(path)
        self._normalize, self._split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        model = stated["model"]
        self.merges = Merges(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self.special = {t["content"]: t["id"] for t in stated["added_tokens"]}
        self._special = re.compile(f"({'|'.join(map(re.escape, self.special)) or '(?!)'})")
        self._words, self._chunks = _Recent(self._encode_word), _Recent(self._encode_chunk)
        named = {i: t.encode() + b" " for t, i in {**model["vocab"], **self.special}.items()}
        tokens = [named.get(i, b"") for i in range(max(named) + 1)]
        self._bytes = np.frombuffer(b"".join(tokens), dtype="u1")
        self._offsets = np.cumsum([0, *map(len, tokens)])

    def encode(self, text: str) -> np.ndarray:
        """The text's ids.  Names of special tokens inside a text count as these tokens."""
        chunks = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        return np.frombuffer(b"".join(map(self._chunks.__getitem__, chunks)), dtype="i4")

    def _encode_chunk(self, chunk: str) -> bytes:
        """Packed ids of a text without blanks."""
        ids = []
        for part in self._special.split(chunk):
            lower = part.lower()
            if part in self.special:
                ids.append(array("i", [self.special[part]]).tobytes())
            elif part.isascii() and part.isprintable():
                ids += map(self._words.__getitem__, LATIN_WORDS.findall(lower))
            elif part.isprintable() and max(part) < BEYOND_LATIN and max(lower) < BEYOND_LATIN:
                for word in LATIN_WORDS.findall(lower):
                    ids.append(self._words[word.encode().decode("latin-1").translate(BYTE_CHARACTERS)])
            else:
                ids += (self._words[word] for word, _ in self._split(self._normalize(part)))
        return b"".join(ids)

    def _encode_word(self, word: str) -> bytes:
        return array("i", self.merges.encode(word)).tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The tokens as the vocabulary writes them, a blank between two."""
        starts, ends = self._offsets[ids], self._offsets[ids + 1]
        lengths = ends - starts
        shift = np.repeat(ends - np.cumsum(lengths), lengths)
        return self._bytes[np.arange(len(shift)) + shift][:-1].tobytes().decode()


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """One vocabulary per worker process and file."""
    return Vocabulary(path)


def _with_column(batch: pa.RecordBatch, name: str, kind: pa.DataType, values: Iterator[tuple[object, int]]):
    """``batch`` with one more column of (value, bytes) pairs, in parts of bounded size."""
    start, held, size = 0, [], 0
    for row, (value, more) in enumerate(values, 1):
        held.append(value)
        size += more
        if size >= BATCH_BYTES or row == batch.num_rows:
            columns = [*batch.slice(start, row - start).columns, pa.array(held, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, name])
            start, held, size = row, [], 0


def encoded(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id`` and token ``ids`` of every document's whole text.

    A null, empty or blank text has no ids; repeated rows give repeated rows.
    """
    path = vocabulary_file(tokenizer_dir)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(path)
        for batch in batches:
            ids = (known.encode(text.as_py()) for text in batch["text"])
            yield from _with_column(batch.select(["doc_id"]), "ids", pa.list_(pa.int32()), ((i, i.nbytes) for i in ids))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids array<int>")


def decoded(tokens: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The rows of ``tokens`` with the ``text`` of their ``ids`` in place of the ids.

    No ids, or null, give an empty text.  Any other column is kept, except ``text``.
    """
    path = vocabulary_file(tokenizer_dir)
    kept = [c for c in tokens.columns if c not in ("ids", "text")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(path)
        for batch in batches:
            texts = (known.decode(np.asarray(ids.values)) if ids.is_valid else "" for ids in batch["ids"])
            yield from _with_column(batch.select(kept), "text", pa.string(), ((t, len(t)) for t in texts))

    schema = tokens.select(*kept).schema.add("text", "string")
    return tokens.select(*kept, "ids").mapInArrow(decode, schema)
