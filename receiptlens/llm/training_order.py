"""Token sequences written to disk in the order in which training reads them.

Documents are tokenised and cut into sequences of one length.  A keyed Feistel
permutation of the sequences' numbers gives each a global slot, so the order looks
random, needs no sort by random keys and is known for any slot without a table.
Shards hold equal numbers of slots: slot ``s`` is row ``s % per_shard`` of shard
``s // per_shard``, and a stopped training run resumes at any slot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.llm.tables import new_folder, stored, text_bytes
from receiptlens.llm.tokens import END_OF_TEXT_ID, encoder, vocabulary_file

SEQUENCE_TOKENS = 2048
#: Sequences of a shard.
PER_SHARD = 4096
ROUNDS = 6
#: Stored ids take two bytes: the vocabulary has fewer than 65,536.
STORED_TYPE = "<u2"
#: Columns of the shards, which readers get in this order.
SHARD_COLUMNS = {
    "slot": "long",
    "shard": "long",
    "row": "long",
    "n_tokens": "int",
    "doc_ids": "array<long>",
    "starts": "array<int>",
    "ids": "binary",
}


def slots(numbers: np.ndarray, total: int, key: str) -> np.ndarray:
    """A keyed permutation of the numbers from 0 up to ``total``.

    A balanced Feistel network permutes the next power of four; numbers that land
    outside the range walk on along their cycle until they are back inside.
    """
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    shift = np.uint64(half)
    keys = [
        np.uint64(int.from_bytes(hashlib.sha256(f"{key}|{i}".encode()).digest()[:8], "little") | 1)
        for i in range(2 * ROUNDS)
    ]

    def permute(x: np.ndarray) -> np.ndarray:
        left, right = x >> shift, x & mask
        for add, times in zip(keys[::2], keys[1::2]):
            mixed = (right + add) * times
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        return left << shift | right

    out = permute(numbers.astype("u8"))
    outside = out >= total
    while outside.any():
        out[outside] = permute(out[outside])
        outside = out >= total
    return out.astype("i8")


def token_sequences(docs: DataFrame, length: int = SEQUENCE_TOKENS, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens, each document closed by an end-of-text id, in sequences.

    The documents of an input partition form one stream that is cut every ``length``
    tokens; its last sequence is filled up with end-of-text ids.  Returns ``part`` and
    ``place`` (the sequence's number there), ``ids`` (packed two-byte numbers),
    ``n_tokens`` without filling, and ``doc_ids`` with the ``starts`` of their parts.
    """
    path = vocabulary_file(tokenizer_dir)
    width = 2 * length
    names = ["place", "ids", "n_tokens", "doc_ids", "starts"]
    types = [pa.int64(), pa.binary(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        end = np.array([END_OF_TEXT_ID], STORED_TYPE).tobytes()
        place, stream, doc_ids, starts = 0, b"", [], []
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.frombuffer(encode(text.as_py().decode("utf-8", "replace")), "<u4")
                doc_ids.append(doc_id)
                starts.append(len(stream) // 2)
                stream += ids.astype(STORED_TYPE).tobytes() + end
                at = 0
                while len(stream) - at >= width:
                    rows.append((place, stream[at : at + width], length, doc_ids, starts))
                    place, at = place + 1, at + width
                    open_ = len(stream) > at
                    doc_ids, starts = ([doc_id], [0]) if open_ else ([], [])
                stream = stream[at:]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        if stream:
            row = (place, stream + end * (length - len(stream) // 2), len(stream) // 2, doc_ids, starts)
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(row, types)], names=names)

    schema = "place long, ids binary, n_tokens int, doc_ids array<long>, starts array<int>"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    return rows.mapInArrow(cut, schema).select(F.spark_partition_id().alias("part"), "*")


def in_training_order(sequences: DataFrame, key: str, per_shard: int = PER_SHARD) -> DataFrame:
    """Give every stored sequence its global ``slot``, its ``shard`` and its ``row`` there."""
    counts = sequences.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    starts, total = {}, 0
    for part, n in sorted(counts.collect()):
        starts[part], total = total, total + n

    @F.pandas_udf("long")
    def slot(part: pd.Series, place: pd.Series) -> pd.Series:
        return pd.Series(slots(part.map(starts).to_numpy("i8") + place.to_numpy("i8"), total, key))

    shard = F.call_function("div", F.col("slot"), F.lit(per_shard))
    return (
        sequences.withColumn("slot", slot("part", "place"))
        .select(
            "slot",
            shard.alias("shard"),
            F.pmod("slot", F.lit(per_shard)).alias("row"),
            "n_tokens",
            "doc_ids",
            "starts",
            "ids",
        )
        .repartitionById(max(1, -(-total // per_shard)), F.col("shard").cast("int"))
        .sortWithinPartitions("slot")
    )


def write_shards(ordered: DataFrame, path: str) -> None:
    """Write each shard as a folder ``shard=N`` of rows in order of slot.

    Spark sorts by shard before it writes, and drops any other order, unless the rows
    are sorted by shard first.
    """
    ordered.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path, compression="zstd")


def read_from(spark: SparkSession, path: str, slot: int = 0, per_shard: int = PER_SHARD) -> DataFrame:
    """The sequences from ``slot`` on, in order within each partition; earlier shards are not opened."""
    shards = spark.read.schema(", ".join(f"{c} {kind}" for c, kind in SHARD_COLUMNS.items())).parquet(path)
    later = shards.where((F.col("shard") >= slot // per_shard) & (F.col("slot") >= slot))
    return later.select(*SHARD_COLUMNS).sortWithinPartitions("slot")


def materialise(
    docs: DataFrame,
    key: str,
    length: int = SEQUENCE_TOKENS,
    per_shard: int = PER_SHARD,
    tokenizer_dir: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Write all documents as shards of sequences in training order, and read them back.

    The shards go to ``path``, or else to a new folder of the cluster's shared storage.
    Null and empty texts give a single end-of-text id.  The order depends on ``key``
    and on how the input is split into partitions, which a stored table keeps.
    """
    path = path or new_folder(docs.sparkSession, "shards")
    sequences = stored(token_sequences(docs, length, tokenizer_dir), "sequences")
    write_shards(in_training_order(sequences, key, per_shard), path)
    return read_from(docs.sparkSession, path, per_shard=per_shard)
