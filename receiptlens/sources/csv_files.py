"""Loose feed files: a family of headered CSV files read as one string table.

The files ``<folder>/<family>_*.csv`` are read with their header, every column
as an untyped string, plus the source file name.  The column names come from
the header; every file's header is checked against them by Spark itself
(``enforceSchema=false``), so files whose headers differ in names or order make
the read fail instead of being silently misaligned.  An empty field, quoted or
not, is NULL.  The dialect is the feeds': comma separated, double quotes, a
backslash escaping a quote inside a quoted field, spaces kept.

Files may be compressed: an ``ending`` of ``.csv.gz`` reads those instead of plain ones.
Spark reads a file compressed with gzip in one task, so feeds should come in many of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.sources.feeds import FILE_COLUMN, FeedSpec

#: Reader options matching the feed dialect; callers may override any.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "escape": "\\",
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def feed_glob(folder: str, family: str, ending: str = ".csv") -> str:
    return f"{folder.rstrip('/')}/{family}_*{ending}"


def has_feed_files(spark: SparkSession, folder: str, family: str) -> bool:
    """Whether any loose file of the family is present (a metadata lookup)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(feed_glob(folder, family))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path)
    return found is not None and len(found) > 0


def header_columns(spark: SparkSession, folder: str, family: str, ending: str = ".csv") -> list[str]:
    """Column names from the header of the family's first file."""
    first = spark.read.text(feed_glob(folder, family, ending)).limit(1).first()
    if first is None:
        raise FileNotFoundError(feed_glob(folder, family, ending))
    return [c.strip().strip('"') for c in first.value.lstrip("﻿").split(",")]


def read_csv_feed(
    spark: SparkSession,
    folder: str,
    spec: FeedSpec | None = None,
    family: str | None = None,
    columns: list[str] | None = None,
    ending: str = ".csv",
    **options: str,
) -> DataFrame:
    """All lines of ``<folder>/<family>_*<ending>`` as strings, plus ``file_name``.

    Column names are the feed's declared columns when ``spec`` is given,
    else those of the first file's header.  Any file whose header differs
    makes the read fail.
    """
    family = family or spec.family
    if columns is None:
        columns = list(spec.columns) if spec is not None else header_columns(spark, folder, family, ending)
    schema = ", ".join(f"`{c}` string" for c in columns)
    reader = spark.read.schema(schema).options(**{**CSV_OPTIONS, **options})
    df = reader.csv(feed_glob(folder, family, ending))
    return df.select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) for c in columns],
        F.col("_metadata.file_name").alias(FILE_COLUMN),
    )
