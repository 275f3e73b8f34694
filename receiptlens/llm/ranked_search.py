"""Ranked lexical search over whole documents: the best matches of every query, exactly.

The index holds documents in blocks, each with one posting list per term.  A search
gives every posting its impact (what the term adds to the document's score) and
every list a sparse table of range maxima.  The sum of a query's maxima over an interval
of documents is then a bound for all of them, in constant time a term.  The
search opens the interval with the highest bound at the document of highest impact,
scores that one and puts the intervals on both sides back, until no bound reaches the last
place of the best found so far.

Blocks are searched where they lie, one after the other, so every task holds one
block and hands on only its best matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receiptlens.llm.tables import stored, text_bytes

#: Postings after which a block is closed.
BLOCK_POSTINGS = 1_000_000
#: Words taken in at a time.
SLICE = 1 << 22
#: Documents of a block are numbered with so many bits.
DOC_BITS = 20
#: Queries that one pass over the index answers.
QUERIES_AT_ONCE = 5_000
#: Intervals opened together at most.
OPENED_AT_ONCE = 256
#: How fast a term's repeats lose weight, and how much a document's length counts, in per cent.
SATURATION, LENGTH_SHARE = 8, 75

#: Every byte outside terms becomes a blank, capitals A-Z become small.
FOLDED = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)

BLOCK_SCHEMA = (
    "n_docs long, n_terms long, doc_ids binary, lengths binary, terms binary, starts binary, docs binary, counts binary"
)


def _slices(text: bytes) -> Iterator[list[bytes]]:
    """A text's terms, in parts of bounded size."""
    text = text.translate(FOLDED)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + SLICE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


class _Numbers(dict):
    """Numbers terms from 0 as they come."""

    def __missing__(self, term: bytes) -> int:
        self[term] = number = len(self)
        return number


class _OpenBlock:
    """Collects documents until they make a block."""

    def __init__(self):
        self.numbers = _Numbers()
        self.doc_ids: list[int] = []
        self.lengths: list[int] = []
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0
        self.keys, self.counts = np.empty(0, "i8"), np.empty(0, "i8")

    def add(self, doc_id: int, text: bytes) -> None:
        length, doc = 0, len(self.doc_ids)
        for terms in _slices(text):
            numbers = np.fromiter(map(self.numbers.__getitem__, terms), "i8", len(terms))
            self.waiting.append(numbers << DOC_BITS | doc)
            self.n_waiting += len(terms)
            length += len(terms)
            if self.n_waiting >= SLICE:
                self._count()
        if length:
            self.doc_ids.append(doc_id)
            self.lengths.append(length)

    def _count(self) -> None:
        """Turn the waiting terms into postings with counts."""
        if self.waiting:
            keys, counts = np.unique(np.concatenate(self.waiting), return_counts=True)
            keys, counts = np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts])
            self.keys, inverse = np.unique(keys, return_inverse=True)
            self.counts = np.bincount(inverse, counts).astype("i8")
            self.waiting, self.n_waiting = [], 0

    def full(self) -> bool:
        return self.n_waiting + len(self.keys) >= BLOCK_POSTINGS or len(self.doc_ids) + 1 >= 1 << DOC_BITS

    def row(self) -> list:
        """The block with its documents in order of their ids."""
        self._count()
        doc_ids = np.array(self.doc_ids, "i8")
        order = np.argsort(doc_ids, kind="stable")
        place = np.empty(len(order), "i8")
        place[order] = np.arange(len(order))
        terms, docs = self.keys >> DOC_BITS, place[self.keys & (1 << DOC_BITS) - 1]
        sorted_ = np.lexsort((docs, terms))
        starts = np.searchsorted(terms, np.arange(len(self.numbers) + 1))
        lengths = np.array(self.lengths, "i8")[order]
        packed = [starts.astype("i4"), docs[sorted_].astype("i4"), self.counts[sorted_].astype("i4")]
        return [len(order), int(lengths.sum()), doc_ids[order].tobytes(), lengths.tobytes(), b" ".join(self.numbers)] + [
            p.tobytes() for p in packed
        ]


def _block_batch(block: _OpenBlock) -> pa.RecordBatch:
    names = [c.split()[0] for c in BLOCK_SCHEMA.split(", ")]
    types = [pa.int64()] * 2 + [pa.binary()] * 6
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(block.row(), types)], names=names)


def index(docs: DataFrame) -> DataFrame:
    """The documents' terms as a stored table of blocks.

    Terms are runs of letters and digits, all characters beyond ASCII counting as letters.
    Texts without a term and documents without an id take no part; repeated rows are
    documents of their own.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _OpenBlock()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                block.add(doc_id.as_py(), text.as_py())
                if block.full():
                    yield _block_batch(block)
                    block = _OpenBlock()
        if block.doc_ids:
            yield _block_batch(block)

    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    return stored(known.where("doc_id is not null").mapInArrow(blocks, BLOCK_SCHEMA), "lexical_index")


def _numbers(packed, kind: str) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), kind)


def _places(block: pa.RecordBatch, row: int, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``terms`` a block has, and their numbers there."""
    own = pa.array(block["terms"][row].as_py().split(b" "), pa.binary())
    found = pc.index_in(terms, own)
    here = np.flatnonzero(found.is_valid())
    return here, found.drop_null().to_numpy(zero_copy_only=False).astype("i8")


@dataclass
class Best:
    """The ``size`` best matches so far: highest score first, then smallest id."""

    size: int
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, "i8"))
    doc_ids: np.ndarray = field(default_factory=lambda: np.empty(0, "i8"))

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        scores, doc_ids = np.concatenate([self.scores, scores]), np.concatenate([self.doc_ids, doc_ids])
        order = np.lexsort((doc_ids, -scores))[: self.size]
        self.scores, self.doc_ids = scores[order], doc_ids[order]

    def open_to(self, bounds: np.ndarray, first_ids: np.ndarray) -> np.ndarray:
        """Whether matches of at most these scores and at least these ids can still get in."""
        if len(self.scores) < self.size:
            return bounds > 0
        last = self.scores[-1]
        return (bounds > last) | ((bounds == last) & (first_ids < self.doc_ids[-1]))


class Postings:
    """A block's posting lists of the asked terms, with impacts and their range maxima."""

    def __init__(self, lists: np.ndarray, docs: np.ndarray, impacts: np.ndarray, doc_ids: np.ndarray):
        """Postings sorted by list, then document; ``docs`` are places in ``doc_ids``, which is sorted."""
        self.doc_ids, self.impacts = doc_ids, impacts
        self.keys = lists << DOC_BITS | docs
        # Equal impacts: the first document counts as the highest.
        level = impacts << DOC_BITS | ((1 << DOC_BITS) - 1 - docs)
        longest = int(np.bincount(lists).max()) if len(lists) else 1
        self.maxima = np.empty((longest.bit_length(), len(level)), "i8")
        self.maxima[0] = level
        for n in range(1, len(self.maxima)):
            half = 1 << n - 1
            # Ranges stay inside one list, so those that reach into the next are never asked for.
            self.maxima[n] = self.maxima[n - 1]
            np.maximum(self.maxima[n - 1, :-half], self.maxima[n - 1, half:], out=self.maxima[n, :-half])

    def bounds(self, start: np.ndarray, end: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For rows of posting ranges, one a term: the summed maxima and the document of the highest one."""
        length = end - start
        level = np.frexp(np.maximum(length, 1))[1] - 1
        last = len(self.keys) - 1
        highest = np.maximum(self.maxima[level, np.minimum(start, last)], self.maxima[level, end - (1 << level)])
        highest = np.where(length > 0, highest, 0)
        parts = (highest >> DOC_BITS) * times
        lead = highest[np.arange(len(parts)), parts.argmax(1)]
        return parts.sum(1), (1 << DOC_BITS) - 1 - (lead & (1 << DOC_BITS) - 1)

    def search(self, lists: np.ndarray, times: np.ndarray, best: Best) -> None:
        """Add the block's best documents for a query: its ``lists``, each counted ``times``."""
        base = lists << DOC_BITS
        start = np.searchsorted(self.keys, base)[None]
        end = np.searchsorted(self.keys, base + (1 << DOC_BITS))[None]
        first = np.zeros(1, "i8")
        bound, split = self.bounds(start, end, times)
        at_once = 4
        while True:
            alive = np.flatnonzero(best.open_to(bound, self.doc_ids[first]))
            if not len(alive):
                return
            order = alive[np.argsort(-bound[alive], kind="stable")]
            now, later = order[:at_once], order[at_once:]
            docs = split[now]
            wanted = base + docs[:, None]
            place = np.searchsorted(self.keys, wanted)
            there = np.minimum(place, len(self.keys) - 1)
            has = self.keys[there] == wanted
            best.add((self.impacts[there] * has * times).sum(1), self.doc_ids[docs])
            start_now, end_now = np.concatenate([start[now], place + has]), np.concatenate([place, end[now]])
            first_now = np.concatenate([first[now], np.minimum(docs + 1, len(self.doc_ids) - 1)])
            bound_now, split_now = self.bounds(start_now, end_now, times)
            start, end = np.concatenate([start[later], start_now]), np.concatenate([end[later], end_now])
            first = np.concatenate([first[later], first_now])
            bound, split = np.concatenate([bound[later], bound_now]), np.concatenate([split[later], split_now])
            at_once = min(2 * at_once, OPENED_AT_ONCE)


def _frequencies(blocks: DataFrame, terms: pa.Array) -> np.ndarray:
    """How many documents hold each of the asked terms."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), "i8")
        for batch in batches:
            for row in range(batch.num_rows):
                asked, own = _places(batch, row, terms)
                starts = _numbers(batch["starts"][row], "i4")
                total[asked] += starts[own + 1] - starts[own]
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["term", "n"])

    found = blocks.select("terms", "starts").mapInArrow(counted, "term long, n long")
    frequencies = np.zeros(len(terms), "i8")
    for row in found.groupBy("term").agg(F.sum("n").alias("n")).collect():
        frequencies[row["term"]] = row["n"]
    return frequencies


def _answers(blocks: DataFrame, queries: list[tuple[int, str]], size: int, n_docs: int, n_terms: int) -> DataFrame:
    """The best matches of a bounded number of queries."""
    numbers = _Numbers()
    asked = []
    for _, text in queries:
        terms = [numbers[t] for part in _slices((text or "").encode()) for t in part]
        asked.append(np.unique(np.array(terms, "i8"), return_counts=True))
    terms = pa.array(numbers, pa.binary())
    weights = np.array(
        [floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for n in _frequencies(blocks, terms).tolist()], "i8"
    )
    items = [item for item, _ in queries]

    def postings(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, Postings]:
        here, own = _places(batch, row, terms)
        starts = _numbers(batch["starts"][row], "i4").astype("i8")
        lengths = starts[own + 1] - starts[own]
        lists = np.repeat(np.arange(len(own)), lengths)
        places = np.arange(len(lists)) + np.repeat(starts[own] - np.cumsum(lengths) + lengths, lengths)
        docs = _numbers(batch["docs"][row], "i4")[places].astype("i8")
        counts = _numbers(batch["counts"][row], "i4")[places].astype("i8")
        share = [LENGTH_SHARE * n * n_docs // n_terms for n in _numbers(batch["lengths"][row], "i8").tolist()]
        damping = SATURATION * (100 - LENGTH_SHARE + np.array(share, "i8"))[docs]
        impacts = np.repeat(weights[here], lengths) * (1_000_000_000 * counts // (1000 * counts + damping))
        number = np.full(len(terms), -1)
        number[here] = np.arange(len(here))
        return number, Postings(lists, docs, impacts, _numbers(batch["doc_ids"][row], "i8"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(size) for _ in asked]
        for batch in batches:
            for row in range(batch.num_rows):
                number, block = postings(batch, row)
                for (own, times), found in zip(asked, best):
                    lists = number[own]
                    if (lists >= 0).any():
                        block.search(lists[lists >= 0], times[lists >= 0], found)
        places = np.repeat(np.arange(len(best)), [len(b.scores) for b in best])
        columns = [places, np.array(items, object)[places]]
        columns += [np.concatenate([getattr(b, name) for b in best]) for name in ("doc_ids", "scores")]
        names = ["query", "item_id", "doc_id", "score"]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    matches = blocks.mapInArrow(searched, "query long, item_id long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    return ranked.select("item_id", "rank", "doc_id", "score")


def search(blocks: DataFrame, queries: DataFrame, size: int = 10) -> DataFrame:
    """The ``size`` best documents of every query (``item_id``, ``text``), from an ``index``.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` (above 0), equal scores
    by ascending ``doc_id``.  A query without a known term has no rows; repeated queries are
    answered each.  Queries are taken in bounded groups, each with its own pass.
    """
    total = blocks.agg(F.sum("n_docs").alias("docs"), F.sum("n_terms").alias("terms")).first()
    rows = queries.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator()
    answers = None
    while group := [(row[0], row[1]) for row in islice(rows, QUERIES_AT_ONCE)]:
        found = _answers(blocks, group, size, total["docs"] or 0, total["terms"] or 0)
        answers = found if answers is None else answers.unionByName(found)
    if answers is None:
        return blocks.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return answers
