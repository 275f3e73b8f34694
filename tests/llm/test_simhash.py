"""Near-duplicate components against all pairs of fingerprints."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from receiptlens.llm import simhash
from receiptlens.llm.components import connected_components
from tests.llm.rows import documents, odd_documents


def roots_of(nodes: list[int], linked) -> dict[int, int]:
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("pairwise", [256, 1])
@pytest.mark.parametrize("segments", [4, 8])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, pairwise, segments):
    monkeypatch.setattr(simhash, "PAIRWISE", pairwise)
    rng = random.Random(3)
    values = {0, 3, -1}
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(9):
            flips = sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
            values.add(centre ^ flips)
    signed = sorted({v - (1 << 64) if v >= 1 << 63 else v for v in values})
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2
    expected = roots_of(signed, near)
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = simhash.near_links(table, segments=segments)
    assert all(near(r["a"], r["b"]) for r in links.collect())
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in signed} == expected


def test_long_chain_is_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert connected_components(links).select("root").distinct().collect() == [(0,)]


@pytest.mark.parametrize("text", ["", "One", "one two", "A b c", "a b c d e f a b c", "é È z   x y"])
def test_fingerprint(text):
    assert simhash.fingerprint(text.encode()) % (1 << 64) == plain_fingerprint(text)


def test_one_document_of_each_group_stays(spark):
    copies = [(i, "the very same words in every copy of this text") for i in (9, 8, 7)]
    docs = documents(spark, [*copies, (1, "something else entirely, said once"), (2, ""), (3, None)])
    kept = simhash.without_near_duplicates(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 7]
    assert kept.columns == docs.columns


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = simhash.near_duplicates(docs)
    by_id = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found.collect()}
    assert found.count() == docs.count()
    assert by_id[1] == by_id[2] == by_id[5] == ("0" * 16, 1)
    assert by_id[None][1] is None
    assert sorted(r["doc_id"] or 0 for r in simhash.without_near_duplicates(docs).collect()) == [0, 1, 3, 4]
    assert simhash.near_duplicates(docs.where("doc_id > 9")).count() == 0


def test_long_texts_are_added_up_in_parts(monkeypatch):
    text = " ".join(f"w{i * i % 997}" for i in range(3000))
    whole = simhash.fingerprint(text.encode())
    assert whole % 2**64 == plain_fingerprint(text)
    for at_once in (1, 7, 2998, 2999):
        monkeypatch.setattr(simhash, "AT_ONCE", at_once)
        assert simhash.fingerprint(text.encode()) == whole
