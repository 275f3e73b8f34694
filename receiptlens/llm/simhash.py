"""Near-duplicate documents by SimHash, with pigeonring candidate filtering.

A fingerprint's 64 bits form a ring of segments.  If two fingerprints differ in
at most ``d`` bits, some segment starts a chain in which the first ``l`` segments
together differ in at most ``l * d / segments`` bits, for every ``l``.  The part of
the chain whose budget is below one bit must agree exactly and serves as join
key; the later budgets discard most remaining pairs before the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receiptlens.llm.components import connected_components
from receiptlens.llm.tables import stored, text_bytes

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Seed of the 64-bit hash of a shingle.
SEED = 42
#: Shingles whose bits are added up together, which bounds the memory for long texts.
AT_ONCE = 1 << 16
#: Segments of the ring.
SEGMENTS = 8
#: Chain-key groups up to this size are compared pair by pair.
PAIRWISE = 256


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """Majority of the shingles' hash bits, as a signed 64-bit number; 0 without words."""
    from xxhash import xxh64_intdigest

    found = text.lower().split()
    if not found:
        return 0
    n_shingles = max(1, len(found) - words + 1)
    ones = np.zeros(64, dtype="i8")
    for start in range(0, n_shingles, AT_ONCE):
        part = found[start : start + AT_ONCE + words - 1]
        if len(part) <= words:
            shingles = [b" ".join(part)]
        else:
            shingles = map(b" ".join, zip(*(part[k:] for k in range(words))))
        hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
        bits = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little")
        ones += (np.ones(len(hashes), dtype="f4") @ bits.astype("f4")).astype("i8")
    return int(np.packbits(2 * ones > n_shingles, bitorder="little").view("<i8")[0])


def _identity() -> list[Column]:
    return [F.xxhash64("doc_id", "text").alias("own"), F.xxhash64("text").alias("text_hash")]


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``own``, ``text_hash`` and ``fingerprint`` (long) per row.

    ``own`` and ``text_hash`` are shared by rows that agree in id and text.
    """

    def of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(t.as_py(), words) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["own"], batch["text_hash"], pa.array(marks, pa.int64())],
                names=["doc_id", "own", "text_hash", "fingerprint"],
            )

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *_identity(),
        text_bytes().alias("text"),
    ).mapInArrow(of_batch, "doc_id long, own long, text_hash long, fingerprint long")


def chain_budgets(max_bits: int, segments: int) -> list[int]:
    """Bits that the first 1, 2, ... segments of a chain may differ in together."""
    return [length * max_bits // segments for length in range(1, segments + 1)]


def _turned(value: Column, bits: int) -> Column:
    """``value`` rotated left, so that the ring starts ``bits`` later."""
    if not bits:
        return value
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def near_links(marks: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint``s within ``max_bits`` of each other.

    Every link joins fingerprints within ``max_bits``, and fingerprints within
    ``max_bits`` are joined directly or through others.  Groups of one chain key
    with more than ``PAIRWISE`` members are not compared pair by pair when
    ``max_bits`` is 2: each member names the values one flipped bit away, and
    those that name the same value, at most one per bit, are linked.
    """
    if 64 % segments or segments <= max_bits:
        raise ValueError("segments must divide 64 and be more than max_bits")
    width = 64 // segments
    budgets = chain_budgets(max_bits, segments)
    exact = budgets.count(0)
    turns = [
        F.struct(F.lit(i).alias("turn"), _turned(F.col("fingerprint"), i * width).alias("ring"))
        for i in range(segments)
    ]
    keyed = (
        marks.select(F.explode(F.array(*turns)).alias("t"))
        .select("t.turn", "t.ring")
        .withColumn("chain", F.shiftrightunsigned("ring", 64 - exact * width))
    )
    sizes = keyed.groupBy("turn", "chain").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    keyed = keyed.join(sizes, ["turn", "chain"])
    small = keyed.where(F.col("n") <= PAIRWISE) if max_bits == 2 else keyed

    a, b = small.alias("a"), small.alias("b")
    differ = F.col("a.ring").bitwiseXOR(F.col("b.ring"))
    within = F.col("a.ring") < F.col("b.ring")
    for length in range(exact + 1, segments + 1):
        if length == segments or budgets[length] > budgets[length - 1]:
            head = F.shiftrightunsigned(differ, 64 - length * width)
            within &= F.bit_count(head) <= budgets[length - 1]
    same_chain = (F.col("a.turn") == F.col("b.turn")) & (F.col("a.chain") == F.col("b.chain"))
    pairs = a.join(b, same_chain & within).select("a.turn", F.col("a.ring").alias("a"), F.col("b.ring").alias("b"))
    if max_bits == 2:
        pairs = pairs.union(_links_of_large_groups(keyed.where(F.col("n") > PAIRWISE), 64 - exact * width))
    back = lambda c: F.coalesce(
        *[F.when(F.col("turn") == i, _turned(F.col(c), (64 - i * width) % 64)) for i in range(segments)]
    ).alias(c)
    return pairs.select(back("a"), back("b")).distinct()


def _links_of_large_groups(keyed: DataFrame, free_bits: int) -> DataFrame:
    """Links inside large groups whose members agree but in their last ``free_bits``."""
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << k).cast("long") for k in range(free_bits)])
    named = keyed.select("turn", "ring", F.explode(flips).alias("flip")).withColumn(
        "centre", F.col("ring").bitwiseXOR(F.col("flip"))
    )
    around = Window.partitionBy("turn", "centre")
    return (
        named.withColumn("least", F.min("ring").over(around))
        .where("ring <> least")
        .select("turn", F.col("least").alias("a"), F.col("ring").alias("b"))
    )


def near_duplicates(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Fingerprint and component of every document.

    One row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` that a chain of links reaches; besides
    ``root``, the component's smallest fingerprint, and the row's hashes.  Documents without words share
    fingerprint 0 and link to each other.  Rows without a ``doc_id`` take part, but
    never name a component; it is null if all its rows lack one.  Exact copies
    meet in one fingerprint before any comparison.
    """
    marks = stored(fingerprints(docs, words), "fingerprints")
    least = stored(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct")
    roots = stored(
        connected_components(near_links(least, max_bits, segments)).withColumnRenamed("node", "fingerprint"),
        "roots",
    )
    rooted = least.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    components = rooted.join(names, "root").select("fingerprint", "root", "component_id")
    return marks.join(components, "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "root",
        "own",
        "text_hash",
    )


def without_near_duplicates(docs: DataFrame, **limits) -> DataFrame:
    """One document of each component, all columns kept: the one that names it.

    Of rows that share the smallest ``doc_id``, the one with the smallest text hash
    stays, and one of those that agree in both.  ``limits`` go to ``near_duplicates``.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "own")).alias("first")
    named = near_duplicates(docs, **limits).groupBy("root").agg(first).select("first.own", "first.text_hash")
    identity = ["own", "text_hash"]
    rows = docs.select(F.struct(*docs.columns).alias("row"), *_identity())
    return rows.join(named, identity, "left_semi").dropDuplicates(identity).select("row.*")
