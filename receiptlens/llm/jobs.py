"""Corpus jobs over a folder of tables: each takes (spark, tables_dir).

``tables_dir`` holds ``documents`` (doc_id, text, source, ...), ``labels`` and
``embeddings`` as Parquet.  Every job reads its whole table and returns one row
per document, piece or match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.llm import (
    line_dedup,
    mixing,
    neighbours,
    packing,
    prefix_forest,
    pseudonyms,
    quality_rules,
    ranked_search,
    simhash,
    toxicity,
    training_order,
    word_bpe,
)
from receiptlens.llm.labels import held_out
from receiptlens.llm.tables import read_table


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "fingerprint", "component_id")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's token pieces in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def common_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines each document loses because ten documents or more have them."""
    docs = read_table(spark, tables_dir, "documents")
    return line_dedup.line_report(docs, line_dedup.common_lines(docs))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of every document when its source is mixed to its target."""
    return mixing.mix_report(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibrated toxicity of every document."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.learn(docs, read_table(spark, tables_dir, "labels"))
    return model.score(docs.select("doc_id", "text")).select(
        "row.doc_id",
        held_out("row.doc_id").alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document's text and whether the quality rules keep it."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return quality_rules.judge(docs, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by the votes of similar labelled ones."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return neighbours.learn(docs, labels).score(docs).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= neighbours.GOOD_FROM).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return prefix_forest.nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def pseudonymised_documents(spark: SparkSession, tables_dir: str, key: str = "corpus") -> DataFrame:
    """Every document's text with personal values replaced by linked pseudonyms.

    Anyone with the ``key`` can test guesses; production runs pass a secret one.
    """
    docs = read_table(spark, tables_dir, "documents")
    return pseudonyms.pseudonymised(docs, key).select("row.doc_id", "text", "n_replaced")


def training_sequences(spark: SparkSession, tables_dir: str, key: str = "epoch-1") -> DataFrame:
    """All documents as token sequences, written as shards in the order of training."""
    return training_order.materialise(read_table(spark, tables_dir, "documents"), key)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    ids = word_bpe.encoded(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        "ids",
    )
    return word_bpe.decoded(ids).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs, items = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return ranked_search.search(ranked_search.index(docs), items)
