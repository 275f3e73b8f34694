"""The best matches against scoring every document for every query."""

from __future__ import annotations

import re
from collections import Counter
from math import floor, log

from receiptlens.llm import jobs, ranked_search
from tests.llm.rows import documents, odd_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _expected(docs: list, queries: list, size: int = 10) -> set:
    counted = [(doc_id, Counter(_terms(text))) for doc_id, text in docs if doc_id is not None]
    counted = [(doc_id, c) for doc_id, c in counted if c]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in queries:
        scored = []
        for doc_id, c in counted:
            m = 25 + 75 * c.total() * n_docs // n_terms
            score = sum(
                floor(1000 * log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in _terms(text)
                if c[t]
            )
            scored.append((-score, doc_id))
        best = [(s, d) for s, d in sorted(scored) if s < 0][:size]
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(best, 1)]
    return sorted(out, key=str)


def _rows(frame) -> list:
    return sorted(map(tuple, frame.collect()), key=str)


def test_every_item_of_a_table(spark, data_root):
    folder = str(data_root / "sf0.001")
    docs, items = (
        [tuple(r) for r in spark.read.parquet(f"{folder}/{t}.parquet").select(*c).collect()]
        for t, c in (("documents", ["doc_id", "text"]), ("benchmark", ["item_id", "text"]))
    )
    assert _rows(jobs.ranked_documents(spark, folder)) == _expected(docs, items)


def test_many_blocks_ties_and_repeated_terms(spark, monkeypatch):
    texts = [f"Common w{i % 7} x{i % 11} " + "tie " * (i % 3) + "ÄÖ" * (i % 5 == 0) for i in range(400)]
    docs = [(1000 - i, t) for i, t in enumerate(texts)]
    queries = [(1, "common tie tie w3"), (2, "x5-x6_x7 äö ÄÖ"), (3, "unknown"), (4, None), (5, "COMMON"), (5, "w1")]
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 4)
    found = ranked_search.search(
        ranked_search.index(documents(spark, docs)), spark.createDataFrame(queries, "item_id long, text string")
    )
    assert _rows(found) == _expected(docs, queries)


def test_blocks_closed_early_and_long_texts_in_slices(monkeypatch):
    monkeypatch.setattr(ranked_search, "SLICE", 40)
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", 60)
    text = " ".join(f"w{i % 13}" for i in range(500))
    block = ranked_search._OpenBlock()
    block.add(7, text.encode())
    block.add(3, b"w1 W1 other")
    n_docs, n_terms, *_, counts = block.row()
    assert (n_docs, n_terms) == (2, 503)
    assert sum(ranked_search.np.frombuffer(counts, "i4")) == 503


def test_odd_and_empty_tables(spark):
    odd = odd_documents(spark)
    queries = [(None, "same row"), (2, "word5 id")]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    rows = [(r["doc_id"], r["text"]) for r in odd.collect()]
    assert _rows(ranked_search.search(ranked_search.index(odd), asked)) == _expected(rows, queries)
    empty = ranked_search.index(documents(spark, []))
    assert ranked_search.search(empty, asked).collect() == []
    assert ranked_search.search(empty, asked.limit(0)).collect() == []
