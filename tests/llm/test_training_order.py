"""Every document comes back from the shards, and any slot can be the first read."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from receiptlens.llm import training_order
from receiptlens.llm.tokens import END_OF_TEXT_ID, encoder, vocabulary_file
from tests.llm.rows import documents, odd_documents


@pytest.mark.parametrize("total", [1, 2, 3, 64, 65, 5000])
def test_slots_are_a_permutation(total):
    slots = training_order.slots(np.arange(total), total, "key")
    assert sorted(slots) == list(range(total))
    assert total < 64 or (slots != np.arange(total)).mean() > 0.9


def test_round_trip_and_resuming(spark, scratch):
    docs = odd_documents(spark)
    sequences = training_order.token_sequences(docs, length=64).cache()
    streams = {}
    for r in sequences.orderBy("part", "place").collect():
        ids = np.frombuffer(r["ids"], "<u2")
        assert len(ids) == 64
        streams.setdefault(r["part"], []).extend(ids[: r["n_tokens"]].tolist())
    encode = encoder(vocabulary_file()).encode
    got = sorted(x for s in streams.values() for x in " ".join(map(str, s)).split(str(END_OF_TEXT_ID))[:-1])
    want = [" ".join(map(str, np.frombuffer(encode(r["text"] or ""), "<u4"))) for r in docs.collect()]
    assert sorted(x.strip() for x in got) == sorted(want)

    path = f"{scratch}/shards"
    training_order.write_shards(training_order.in_training_order(sequences, "key", per_shard=10), path)
    rows = training_order.read_from(spark, path, 25, per_shard=10).orderBy("slot").collect()
    assert [r["slot"] for r in rows] == list(range(25, sequences.count()))
    assert all(r["row"] == r["slot"] % 10 and r["shard"] == r["slot"] // 10 for r in rows)


def test_shard_files_are_in_training_order(spark, scratch):
    docs = documents(spark, [(i, f"text {i} " * 40) for i in range(60)])
    path = f"{scratch}/shards"
    rows = training_order.materialise(docs, "key", length=16, per_shard=50, path=path)
    assert rows.columns == list(training_order.SHARD_COLUMNS)
    files = {int(f.parent.name.removeprefix("shard=")): f for f in Path(path).glob("shard=*/*.parquet")}
    found = [pq.ParquetFile(files[shard]).read(["slot"])["slot"].to_pylist() for shard in sorted(files)]
    assert len(found) > 3 and sum(found, []) == list(range(rows.count()))


def test_empty_table(spark):
    docs = documents(spark, [(1, "a")]).where("doc_id > 1")
    assert training_order.materialise(docs, "key").count() == 0


def test_shards_are_single_small_files(spark, scratch):
    path = f"{scratch}/shards"
    training_order.materialise(documents(spark, [(i, "some words") for i in range(60)]), "key", length=8, per_shard=4, path=path)
    for shard in Path(path).glob("shard=*"):
        (file,) = shard.glob("*.parquet")
        assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"
