"""Quality scores by votes of the most similar labelled documents.

Texts are described by hashed byte trigrams and a few facts on repetition, weighted
by rarity and projected to the main directions of the labelled documents (latent
semantic analysis).  Every worker holds the labelled vectors, a number bounded by
``PER_CLASS``, and compares each document with all of them, a block at a time.  The
nearest vote with their labels, weighted by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptlens.llm.labels import labelled_sample
from receiptlens.llm.tables import text_bytes

#: Labelled documents of either class to compare with, at most.
PER_CLASS = 2000
#: Hash buckets of byte trigrams.
BUCKETS = 2048
#: Levels of repetition: shares of distinct words in tenths, and texts without words.
LEVELS = 12
#: Weight of the repetition level beside the trigrams' unit length.
LEVEL_WEIGHT = 0.5
DIMENSIONS = 64
NEIGHBOURS = 25
#: Documents are called good from this score on.
GOOD_FROM = 0.3
#: Documents compared at a time.
BLOCK = 1000


def describe(texts: list[bytes]) -> np.ndarray:
    """Term counts, damped: one row per text, trigram buckets and then levels."""
    out = np.zeros((len(texts), BUCKETS + LEVELS), dtype="f4")
    for row, text in zip(out, texts):
        a = np.frombuffer(text, dtype="u1").astype("u4")
        if len(a) > 2:
            codes = (a[:-2] * 0x9E3779B1 + a[1:-1] * 0x85EBCA6B + a[2:] * 0xC2B2AE35) >> 21
            row[:BUCKETS] = np.bincount(codes, minlength=BUCKETS)
        words = text.split()
        row[BUCKETS + (1 + 10 * len(set(words)) // len(words) if words else 0)] = 1
    np.log1p(out[:, :BUCKETS], out=out[:, :BUCKETS])
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class QualityModel:
    """Labelled documents in latent space; ``projection`` maps weighted terms there.

    Without labelled documents every text scores ``base``.
    """

    rarity: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    base: float

    def place(self, terms: np.ndarray) -> np.ndarray:
        """Unit vectors in latent space for rows of damped term counts."""
        weighted = terms[:, :BUCKETS] * self.rarity
        both = np.hstack([_unit(weighted), LEVEL_WEIGHT * terms[:, BUCKETS:]])
        return _unit(both @ self.projection)

    def vote(self, terms: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled documents, weighted by cosine."""
        if not len(self.labels):
            return np.full(len(terms), self.base)
        cosines = self.place(terms) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-6).astype("f8") ** 4
        return np.clip((weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1), 0.0, 1.0)

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``quality`` from 0 to 1 of every document's whole text."""
        model = docs.sparkSession.sparkContext.broadcast(self)

        def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), BLOCK):
                    part = batch.slice(start, BLOCK)
                    scores = model.value.vote(describe(part["text"].to_pylist()))
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"], pa.array(scores, pa.float64())], names=["doc_id", "quality"]
                    )

        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")).mapInArrow(
            votes, "doc_id long, quality double"
        )


def learn(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> QualityModel:
    """Place at most ``per_class`` labelled documents of either class in latent space.

    Only their term counts reach Spark's driver, which finds the main directions.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                terms = [row.tobytes() for row in describe(part["text"].to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["label"], pa.array(terms, pa.binary())], names=["doc_id", "label", "terms"]
                )

    sample = labelled_sample(docs, labels, "quality", per_class)
    rows = (
        sample.select("doc_id", "label", text_bytes().alias("text"))
        .mapInArrow(described, "doc_id long, label int, terms binary")
        .collect()
    )
    rows.sort(key=lambda r: (r["doc_id"], r["terms"]))
    known = np.array([r["label"] for r in rows], dtype="f8")
    if not rows:
        empty = np.zeros((0, DIMENSIONS), "f4")
        return QualityModel(np.ones(BUCKETS, "f4"), empty, empty, known, 0.5)
    terms = np.stack([np.frombuffer(r["terms"], dtype="f4") for r in rows])
    rarity = np.log((1 + len(terms)) / (1 + (terms[:, :BUCKETS] > 0).sum(axis=0))).astype("f4") + 0.1
    weighted = np.hstack([_unit(terms[:, :BUCKETS] * rarity), LEVEL_WEIGHT * terms[:, BUCKETS:]])
    _, directions = np.linalg.eigh((weighted.T @ weighted).astype("f8"))
    projection = np.ascontiguousarray(directions[:, ::-1][:, :DIMENSIONS], dtype="f4")
    model = QualityModel(rarity, projection, projection[:0], known, float(known.mean()))
    model.vectors = model.place(terms)
    return model
