"""Packing places every piece once, without gaps, in about as few sequences as possible."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from receiptlens.llm import packing
from receiptlens.llm.tokens import encoder, vocabulary_file
from tests.llm.rows import documents, odd_documents

TEXTS = [
    "",
    " ",
    "two  spaces   and four    more \n\n and lines \n",
    "tabs\t and\r\nreturns   odd blanks  ",
    " leading, it's we'll they'D 123 4567,, ...!? é ñ ß 漢字 🙂 🙂",
    "a<|endoftext|>b <|endoftext|>",
    "x" * 3000 + " " + "é" * 500,
    "\x1c \x85 \x00 end ",
]


@pytest.mark.parametrize("text", TEXTS)
def test_ids_are_those_of_the_tokenizers_library(text):
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = np.frombuffer(encoder(vocabulary_file()).encode(text), "<u4").tolist()
    assert ids == known.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(4))
def test_plan_fills_sequences_without_overlap(seed):
    rng = random.Random(seed)
    counts = {n: rng.randint(1, 60) for n in rng.sample(range(1, 65), 25)}
    plan = packing.plan_packing(counts, 64)
    ends = Counter()
    placed = []
    for length, base in plan.base.items():
        for number in range(base, base + counts[length]):
            run = np.searchsorted(plan.first, number, side="right") - 1
            placed.append((plan.sequence[run] + number - plan.first[run], plan.offset[run], length))
    for sequence, offset, length in sorted(placed):
        assert offset == ends[sequence]
        ends[sequence] += length
    assert set(ends) == set(range(plan.n_sequences)) and max(ends.values()) <= 64
    rooms = []  # best fit, piece by piece
    for length in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 64) - length)
    assert plan.n_sequences == len(rooms)


def test_cut_fills_all_pieces_but_the_first():
    assert packing.cut(10, 4) == [(0, 2), (2, 4), (6, 4)]
    assert packing.cut(8, 4) == [(0, 4), (4, 4)]
    assert packing.cut(1, 4) == [(0, 1)]


def test_sequences_hold_whole_documents(spark):
    docs = odd_documents(spark)
    pieces = packing.token_pieces(docs, 256, with_ids=True).cache()
    placed = packing.pack(pieces, 256).cache()
    rows = placed.collect()
    assert len(rows) == pieces.count()
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]] and zlib.crc32(r["ids"]) == r["ids_crc32"]
        ends[r["sequence_id"]] += r["length"]
    whole = b"".join(r["ids"] for r in sorted(rows, key=lambda r: r["piece"]) if r["doc_id"] == 3)
    text = docs.where("doc_id = 3").first()["text"]
    assert whole == encoder(vocabulary_file()).encode(text) + bytes(4)
    for s in packing.sequences(placed).collect():
        assert len(s["ids"]) == 4 * ends[s["sequence_id"]]


def test_empty_table(spark):
    docs = documents(spark, [(1, "a")]).where("doc_id > 1")
    assert packing.pack_documents(docs).count() == 0
