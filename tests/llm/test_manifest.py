"""Roots and proofs against plain hashing, and what a check says about changed copies."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from receiptlens.llm import manifest
from tests.llm.rows import documents, odd_documents


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row) -> str:
    return _hash("".join("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in manifest.FIELDS))


def _top(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_hash("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


def _root(rows) -> str:
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    own = {lang: [r for r in rows if r["lang"] == lang] for lang in langs}
    order = lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, _leaf(r))
    return _top([_top([_leaf(r) for r in sorted(own[lang], key=order)]) for lang in langs])


def _many(spark):
    """600 documents in ten languages of 0 to 300 documents, one of them null and one empty."""
    langs = [None, "", "ä", "en", "de", "fr", "it", "es", "pl"]
    docs = documents(spark, [(i, f"Text {i}\nof a document") for i in range(600)])
    lang = F.when(F.col("doc_id") < 300, "zz")
    for at, name in enumerate(langs):
        lang = lang.when(F.col("doc_id") < 300 + 2 ** (at + 1), F.lit(name))
    return docs.withColumn("lang", lang.otherwise("pl"))


def test_root_and_proofs(spark):
    docs = _many(spark)
    built = manifest.build(docs)
    rows = docs.collect()
    assert built.root() == _root(rows)
    checked = built.check(docs).collect()
    assert len(checked) == 600 and all(r["verified"] for r in checked)
    assert {r["doc_id"]: r["leaf"] for r in checked} == {r["doc_id"]: _leaf(r) for r in rows}


def test_a_few_copies_can_be_checked_alone(spark):
    docs = _many(spark)
    changed = F.when(F.col("doc_id") == 7, "text 7\nof a document").otherwise(F.col("text"))
    copies = docs.where("doc_id in (7, 8, 301)").withColumn("text", changed)
    checked = {r["doc_id"]: r for r in manifest.build(docs).check(copies).collect()}
    assert {i: r["verified"] for i, r in checked.items()} == {7: False, 8: True, 301: True}
    # Ninth of 300 leaves, and ninth of ten languages.
    assert [len(s["before"]) // 64 for s in checked[8]["proof"]] == [0, 1, 0, 0, 1]


def test_odd_single_and_empty_tables(spark):
    odd = odd_documents(spark)
    built = manifest.build(odd)
    assert built.root() == _root(odd.collect())
    checked = built.check(odd).collect()
    assert len(checked) == 7 and all(r["verified"] for r in checked)
    alone = documents(spark, [(1, "one")])
    (row,) = manifest.build(alone).check(alone).collect()
    assert row["root"] == row["subroot"] == row["leaf"] == _leaf(alone.first()) and row["proof"] == []
    empty = documents(spark, [])
    assert manifest.build(empty).root() is None
    assert manifest.build(empty).check(empty).collect() == []
