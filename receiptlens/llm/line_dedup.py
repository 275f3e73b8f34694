"""Removal of lines that recur across documents, against levelled sorted runs.

A store keeps the lines seen so far as runs: tables of line hashes with the
number of documents each was found in, bucketed and sorted by hash.  A new batch
counts its own lines, merge-anti-joins the runs to leave out lines already known
to be common, and adds the rest as a run of its own.  When a level holds
``FAN_IN`` runs they are compacted into one run of the next level, so a store of n
batches has at most ``FAN_IN`` times log(n) runs and rewrites each row log(n)
times.  The runs' side of a join is never shuffled again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.llm.tables import stored, text_or_empty
from receiptlens.llm.words import WHITE_SPACE
from receiptlens.sources.storage import shared_dir

#: Documents a line must be found in to be dropped everywhere.
COMMON_IN = 10
#: Runs of one level that are compacted into one of the next.
FAN_IN = 4

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _hash(key: Column) -> Column:
    return F.unhex(F.md5(key))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _keys(text: Column) -> Column:
    """Hashes of a text's distinct line keys, blank lines left out."""
    keys = F.array_distinct(F.transform(_lines(text), line_key))
    return F.transform(F.filter(keys, lambda k: k != ""), _hash)


class LineRuns:
    """Runs of line hashes with their document counts, on the cluster's shared storage.

    ``common_in`` is the number of documents that makes a line common.  ``buckets``
    defaults to the session's number of shuffle partitions.  Runs are catalog tables
    while the store is open, so that joins know how they are bucketed.
    """

    def __init__(self, spark: SparkSession, common_in: int = COMMON_IN, buckets: int | None = None):
        self.spark, self.common_in = spark, common_in
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.folder = f"{shared_dir(spark)}/lines-{uuid.uuid4().hex}"
        self.levels: list[list[str]] = []

    def add(self, docs: DataFrame) -> None:
        """Count the lines of a batch of documents that are not yet known as common."""
        lines = docs.select(F.explode(_keys(text_or_empty())).alias("line"))
        counts = lines.groupBy("line").agg(F.count(F.lit(1)).alias("docs"))
        counts = counts.repartition(self.buckets, "line")
        for run in sum(self.levels, []):
            known = self.spark.table(run).where(F.col("docs") >= self.common_in)
            counts = counts.join(known, "line", "left_anti")
        self._write(counts, 0)

    def common(self) -> DataFrame:
        """Hashes (``line``) of all lines found in at least ``common_in`` documents."""
        return self._merged(sum(self.levels, [])).where(F.col("docs") >= self.common_in).select("line")

    def close(self) -> None:
        """Take the runs out of the catalog."""
        for table in sum(self.levels, []):
            self.spark.sql(f"DROP TABLE {table}")
        self.levels = []

    def _merged(self, runs: list[str]) -> DataFrame:
        """The runs' files as one table, counts added up.

        They are read as files, not as tables: Spark 4.1 takes a union of bucketed tables
        for partitioned by bucket when it is not, and would not add up their counts.
        """
        files = self.spark.read.schema("line binary, docs long").parquet(*[f"{self.folder}/{run}" for run in runs])
        return files.groupBy("line").agg(F.sum("docs").alias("docs"))

    def _write(self, counts: DataFrame, level: int) -> None:
        table = f"line_run_{uuid.uuid4().hex}"
        sorted_run = counts.write.bucketBy(self.buckets, "line").sortBy("line")
        sorted_run.option("path", f"{self.folder}/{table}").saveAsTable(table)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(table)
        if len(self.levels[level]) == FAN_IN:
            full, self.levels[level] = self.levels[level], []
            merged = self._merged(full)
            self._write(merged.repartition(self.buckets, "line"), level + 1)
            for old in full:
                self.spark.sql(f"DROP TABLE {old}")


def common_lines(docs: DataFrame, common_in: int = COMMON_IN, batches: int = FAN_IN) -> DataFrame:
    """Hashes of the lines found in at least ``common_in`` documents of ``docs``.

    The documents are added to a store in ``batches`` batches.  Every row counts as a
    document; a line repeated within one counts once.
    """
    runs = LineRuns(docs.sparkSession, common_in)
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    for i in range(batches):
        runs.add(docs.where(batch == i))
    common = stored(runs.common(), "common_lines")
    runs.close()
    return common


def _kept(docs: DataFrame, common: DataFrame) -> DataFrame:
    """``row`` (the document), ``lines`` and ``kept`` (its lines before and after)."""
    identity = F.xxhash64("doc_id", "text")
    found = (
        docs.select(identity.alias("identity"), F.explode(_keys(text_or_empty())).alias("line"))
        .join(common, "line", "left_semi")
        .groupBy("identity")
        .agg(F.collect_set("line").alias("dropped"))
    )
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), text_or_empty().alias("text"), identity.alias("identity")
    )
    lines = _lines(F.col("text"))
    stays = lambda line: ~F.array_contains("dropped", _hash(line_key(line)))
    kept = F.when(F.col("dropped").isNull(), lines).otherwise(F.filter(lines, stays))
    return rows.join(found, "identity", "left").select("row", lines.alias("lines"), kept.alias("kept"))


def line_report(docs: DataFrame, common: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_sha256`` of the rest.

    A null or empty text has one empty line, which is never dropped.
    """
    text = F.array_join("kept", "\n")
    return _kept(docs.select("doc_id", "text"), common).select(
        "row.doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.sha2(text.cast("binary"), 256).alias("kept_sha256"),
    )


def without_common_lines(docs: DataFrame, common: DataFrame) -> DataFrame:
    """The documents, all columns kept, with common lines gone from their texts.

    A text made of common lines alone becomes empty; a null text stays null.
    """
    text = F.when(F.col("row.text").isNotNull(), F.array_join("kept", "\n")).alias("text")
    return _kept(docs, common).select(*[text if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
