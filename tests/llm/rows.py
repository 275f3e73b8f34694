"""Small document tables with the rows that break careless code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Extra columns use names that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, row string, own long"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents from (doc_id, text) or (doc_id, text, source) rows."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or ""), 7, "x", None) for r in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null ids and texts, an empty and a very long text, and a repeated row."""
    long_text = " ".join(f"word{i % 977}" for i in range(20_000))
    rows = [(None, "no id here"), (1, None), (2, ""), (3, long_text), (4, "same row"), (4, "same row"), (5, " \n\t ")]
    return documents(spark, [(*r, None if i % 2 else "web") for i, r in enumerate(rows)])
