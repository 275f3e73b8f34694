"""Token ids and decoded texts equal those of the tokenizers library."""

from __future__ import annotations

import hashlib
import random

import pytest
from tokenizers import Tokenizer

from receiptlens.llm import jobs, word_bpe
from tests.llm.rows import documents, odd_documents


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(word_bpe.vocabulary_file())


@pytest.fixture(scope="module")
def vocabulary():
    return word_bpe.Vocabulary(word_bpe.vocabulary_file())


def _merged(word: list[str], merges: list[tuple[str, str]]) -> list[str]:
    """Plain merging: the earliest pair of the list first, from left to right."""
    for a, b in merges:
        out = []
        for part in word:
            if out and (out[-1], part) == (a, b):
                out[-1] = a + b
            else:
                out.append(part)
        word = out
    return word


def test_small_vocabularies_match_plain_merging():
    """Random merge lists over two letters, where almost every pair of tokens interacts."""
    rng = random.Random(5)
    for _ in range(40):
        symbols, merges = ["a", "b"], []
        for _ in range(12):
            pair = (rng.choice(symbols), rng.choice(symbols))
            if "".join(pair) not in symbols:
                merges.append(pair)
                symbols.append("".join(pair))
        ends = [s + "</w>" for s in "ab"]
        vocab = {s: i for i, s in enumerate([*symbols, *ends])}
        known = word_bpe.Merges(vocab, merges, "</w>")
        for _ in range(40):
            word = "".join(rng.choice("ab") for _ in range(rng.randint(1, 18)))
            plain = _merged([*word[:-1], word[-1] + "</w>"], merges)
            assert known.encode(word) == [vocab[s] for s in plain], (merges, word)


def test_odd_strings_match_the_library(library, vocabulary):
    pieces = ["a", "th", "in", "'s", "'LL", " ", "\n", "\x85", " ", "7", "ß", "İ", "Σ", "é", "中文", "🙂"]
    pieces += ["<|endoftext|>", "<|", "ﬁ", "\x00", "�", "‍", "!", "...", "A", "한"]
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert vocabulary.encode(text).tolist() == ids, text
        assert vocabulary.decode(vocabulary.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_long_words_take_linear_time(library, vocabulary):
    for word in ("a" * 300_000, "th" * 100_000 + "x"):
        assert vocabulary.encode(word).tolist() == library.encode(word, add_special_tokens=False).ids


def test_every_document_of_a_table(spark, data_root, library):
    folder = str(data_root / "sf0.001")
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    rows = jobs.token_round_trip(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_odd_and_empty_tables(spark):
    rows = word_bpe.decoded(word_bpe.encoded(odd_documents(spark))).collect()
    texts = sorted(((r["doc_id"] is not None, r["doc_id"], r["text"][:12]) for r in rows), key=str)
    assert len(rows) == 7
    assert [t for _, i, t in texts if i in (1, 2, 5)] == ["", "", ""]
    assert [t for _, i, t in texts if i == 4] == ["same</w> row"] * 2
    assert word_bpe.decoded(word_bpe.encoded(documents(spark, []))).count() == 0


def test_null_and_no_ids_decode_to_empty_text(spark):
    ids = spark.createDataFrame([(1, [320], "x"), (2, None, "y"), (3, [], "z")], "doc_id long, ids array<int>, text string")
    assert {r["doc_id"]: r["text"] for r in word_bpe.decoded(ids).collect()} == {1: "a</w>", 2: "", 3: ""}
