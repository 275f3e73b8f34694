"""Best-fit packing of documents into training sequences of a fixed length.

The plan is made from the length histogram, which has at most one entry per
possible piece length however many documents there are: best-fit decreasing
places all pieces of a length at once, as runs of sequences with equal room.
Documents then take planned places by their rank among pieces of their length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptlens.llm.ranks import rank_within
from receiptlens.llm.tables import stored, text_bytes
from receiptlens.llm.tokens import encoder, vocabulary_file

#: Tokens in a training sequence.
SEQUENCE_TOKENS = 2048
#: Closes every document.
DOCUMENT_END = (0).to_bytes(4, "little")

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full but, if needed, the first."""
    first = n_tokens % capacity or capacity
    starts = [0, *range(first, n_tokens, capacity)]
    return [(a, b - a) for a, b in zip(starts, [*starts[1:], n_tokens])]


def token_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_dir: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens of every document.

    A document's tokens are its whole text's ids and a closing 0, so an empty or
    null text has one token.  ``with_ids`` adds the ids themselves (``ids``,
    packed little-endian unsigned 32-bit numbers).
    """
    path = vocabulary_file(tokenizer_dir)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py().decode("utf-8", "replace")) + DOCUMENT_END
                for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    own = ids[4 * start : 4 * (start + length)]
                    rows.append((doc_id, piece, start, length, zlib.crc32(own), own if with_ids else None))
            columns = [*zip(*rows)] or [()] * 6
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            keep = 6 if with_ids else 5
            yield pa.RecordBatch.from_arrays(arrays[:keep], names=names[:keep])

    schema = PIECE_SCHEMA + (", ids binary" if with_ids else "")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")
    ).mapInArrow(pieces, schema)


@dataclass(frozen=True)
class Plan:
    """Planned places: run i holds places ``first[i]`` up to ``first[i + 1]``.

    Pieces are numbered by length, longest first, then by rank within length
    (``base`` has each length's first number).  The k-th piece of a run lies in
    sequence ``sequence[i] + k`` at ``offset[i]``.
    """

    base: dict[int, int]
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    n_sequences: int


def plan_packing(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> Plan:
    """Best-fit decreasing over a histogram of piece lengths.

    Equal pieces are placed together: the runs of sequences with the least
    room that still fits the length are filled first, each sequence with as many
    pieces as it takes, and new sequences are opened for the rest.
    """
    rooms: list[int] = []
    runs: dict[int, list[tuple[int, int]]] = {}
    opened = number = 0
    base: dict[int, int] = {}
    places: list[tuple[int, int, int]] = []

    def give_back(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in runs:
                insort(rooms, room)
            runs.setdefault(room, []).append((first, n))

    for length in sorted(counts, reverse=True):
        base[length], left = number, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = runs[room].pop()
                if not runs[room]:
                    del runs[room], rooms[at]
            else:
                room, first = capacity, opened
                n = -(-left // (capacity // length))
                opened += n
            each = min(room // length, left)
            filled = min(n, left // each)
            for k in range(each):
                places.append((number, first, capacity - room + k * length))
                number += filled
            left -= each * filled
            give_back(room - each * length, first, filled)
            give_back(room, first + filled, n - filled)
    first, sequence, offset = (np.array(x, dtype="i8") for x in (zip(*places) if places else [[]] * 3))
    return Plan(base, first, sequence, offset, opened)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` needs the columns of ``token_pieces`` and should be a stored table,
    as it is read twice.  Sequences are filled from offset 0 without gaps.  An
    empty table gives an empty result; repeated rows get places of their own.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_packing(counts, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        number = length.map(plan.base).to_numpy("i8") + rank.to_numpy("i8")
        run = np.searchsorted(plan.first, number, side="right") - 1
        return pd.DataFrame(
            {"sequence_id": plan.sequence[run] + number - plan.first[run], "offset": plan.offset[run]}
        )

    order = ["doc_id", "piece", "ids_crc32"]
    ranked = rank_within(pieces, "length", order, "_rank")
    return (
        ranked.withColumn("_place", place("length", "_rank"))
        .select(*pieces.columns, "_place.sequence_id", "_place.offset")
    )


def pack_documents(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise and pack every document; one row per piece with its place."""
    return pack(stored(token_pieces(docs, capacity, tokenizer_dir), "pieces"), capacity)


def sequences(placed: DataFrame) -> DataFrame:
    """Packed sequences: ``sequence_id``, ``doc_ids`` and ``ids`` in order of offset.

    ``placed`` is the result of ``pack`` over pieces with their ids.  A group
    holds one sequence, so its size is bounded by the sequence length.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        placed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.aggregate("parts.ids", F.lit(b""), lambda done, ids: F.concat(done, ids)).alias("ids"),
        )
    )
