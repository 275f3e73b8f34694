"""Labelled documents to learn from, and those held out to judge a model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One in so many documents is held out.
FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """True for documents no model may learn from; a row without an id is one of them."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Up to ``per_class`` documents of either class that may be learnt from.

    Returns ``doc_id``, ``text`` and ``label`` (0 or 1), the documents with the
    smallest hashes of their ids.  The labels taken are at most twice
    ``per_class`` rows, so they are broadcast and no text is shuffled.
    """
    known = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
        .where(~held_out())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("label") == c).orderBy(order, "doc_id").limit(per_class) for c in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
