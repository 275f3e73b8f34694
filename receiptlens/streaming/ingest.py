"""Streaming ingestion: feed files arriving in a folder, processed as a stream.

Each job reads ``<folder>/<family>_*.csv`` with Spark's file stream source,
whose checkpoint records which files every micro-batch holds, so a restart
neither loses nor repeats a file.  Micro-batches are applied with
``foreachBatch``.  One replayed after a failure changes nothing: feed tables skip
files they hold, whichever run or stream brought them, and result tables remember
the stream and micro-batch they come from.

Jobs run with an ``availableNow`` trigger by default: they process every file
present and stop, which suits scheduled runs; pass ``continuous=True`` to keep
the query running on a processing-time trigger.  A micro-batch takes
``files_per_trigger`` files, or more when a long backlog waits at the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from receiptlens.plans.analytics import utc_hour_start
from receiptlens.plans.brand_counts import BrandCounts
from receiptlens.plans.merging import MergedTables, ReplacedTables, batch_size, file_name, list_files
from receiptlens.sources.commits import file_system
from receiptlens.sources.csv_files import CSV_OPTIONS, feed_glob
from receiptlens.sources.feeds import FILE_COLUMN, OPENS, RECEIPTS, FeedSpec, clean
from receiptlens.functions import normalize_timestamp


def _listed_at_once(spark: SparkSession, folder: str) -> bool:
    """Whether a stream may name the folder instead of its files, which Spark lists with a task for each.

    The folder must exist, and Spark would also read subfolders that look like partitions.
    """
    fs, path = file_system(spark, folder)
    _, partitions = file_system(spark, f"{folder.rstrip('/')}/*=*")
    return fs.exists(path) and not any(s.isDirectory() for s in fs.globStatus(partitions) or [])


def feed_stream(
    spark: SparkSession, folder: str, spec: FeedSpec, files_per_trigger: int | None = None
) -> DataFrame:
    """Raw feed lines of files arriving in ``folder``, with file names."""
    schema = ", ".join(f"`{c}` string" for c in spec.columns)
    files = feed_glob(folder, spec.family)
    reader = spark.readStream.schema(schema).options(**CSV_OPTIONS).option("pathGlobFilter", file_name(files))
    if files_per_trigger:
        waiting = len(list_files(spark, files))
        reader = reader.option("maxFilesPerTrigger", str(batch_size(waiting, files_per_trigger)))
    df = reader.csv(folder if _listed_at_once(spark, folder) else files)
    return df.select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) for c in spec.columns],
        F.col("_metadata.file_name").alias(FILE_COLUMN),
    )


def _start(df: DataFrame, checkpoint: str, handler, continuous: bool, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode).foreachBatch(handler)
    writer = writer.trigger(processingTime="30 seconds") if continuous else writer.trigger(availableNow=True)
    return writer.start()


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gives a stream when it first starts from a checkpoint folder."""
    return spark.read.json(f"{checkpoint}/metadata").first()["id"]


def ingest_feed(
    spark: SparkSession,
    folder: str,
    tables: MergedTables,
    checkpoint: str,
    files_per_trigger: int | None = None,
    continuous: bool = False,
) -> StreamingQuery:
    """Keep a feed's current and history tables up to date as files arrive."""

    def apply(batch: DataFrame, epoch: int) -> None:
        tables.merge(batch)

    return _start(feed_stream(spark, folder, tables.spec, files_per_trigger), checkpoint, apply, continuous)


def _common(df: DataFrame, spec: FeedSpec) -> DataFrame:
    return df.select(
        F.lit(spec.family).alias("family"),
        F.array(*[F.col(c) for c in spec.columns]).alias("fields"),
        FILE_COLUMN,
    )


def _split(batch: DataFrame, spec: FeedSpec) -> DataFrame:
    rows = batch.where(F.col("family") == spec.family)
    return rows.select(
        *[F.col("fields")[i].alias(c) for i, c in enumerate(spec.columns)], FILE_COLUMN
    )


def brand_ranking_stream(
    spark: SparkSession,
    folder: str,
    receipts: MergedTables,
    opens: MergedTables,
    ranking: ReplacedTables,
    checkpoint: str,
    files_per_trigger: int | None = None,
    continuous: bool = False,
) -> StreamingQuery:
    """Maintain both feeds' tables and the brand ranking as files arrive.

    Both feeds arrive on one query, so each micro-batch is a consistent
    step: merge the receipt and open files it holds, then correct the counts by
    the ids that it names.  Newer versions that move an open to another receipt,
    or a receipt to another brand, move the counts.
    """
    counts = BrandCounts(ranking.root, receipts, opens)
    rec = _common(feed_stream(spark, folder, RECEIPTS, files_per_trigger), RECEIPTS)
    opn = _common(feed_stream(spark, folder, OPENS, files_per_trigger), OPENS)

    def apply(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            for tables in (receipts, opens):
                tables.merge(_split(batch, tables.spec))
            counts.update(spark, *[_split(batch, t.spec).select(t.spec.key) for t in (receipts, opens)])
        finally:
            batch.unpersist()

    return _start(rec.unionByName(opn), checkpoint, apply, continuous)


def hourly_opens_stream(
    spark: SparkSession,
    folder: str,
    counts: ReplacedTables,
    checkpoint: str,
    files_per_trigger: int | None = None,
    continuous: bool = False,
) -> StreamingQuery:
    """Distinct open ids per UTC hour, each counted once however often re-sent.

    The stream keeps (id, hour) pairs it has seen in its state store
    (``dropDuplicates``, no watermark, so no line is dropped for lateness);
    each micro-batch's new pairs are counted per hour and added to the hourly
    table.
    """
    lines = clean(feed_stream(spark, folder, OPENS, files_per_trigger), OPENS)
    pairs = (
        lines.where(F.col("id").isNotNull())
        .select("id", utc_hour_start("date").alias("hour_start"))
        .dropDuplicates(["id", "hour_start"])
    )

    def apply(batch: DataFrame, epoch: int) -> None:
        stream = _stream_id(spark, checkpoint)
        last = counts.last_epoch(spark, stream)
        if epoch <= last:
            return
        # Lines without a date leave here: a filter before the pairs would parse every date twice.
        hours = batch.where(F.col("hour_start").isNotNull()).groupBy("hour_start").agg(F.count(F.lit(1)).alias("opens"))
        if last >= 0:
            hours = counts.read(spark, "hourly_opens").unionByName(hours)
            hours = hours.groupBy("hour_start").agg(F.sum("opens").alias("opens"))
        counts.replace({"hourly_opens": hours}, stream, epoch)

    return _start(pairs, checkpoint, apply, continuous)


def first_seen_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    continuous: bool = False,
) -> StreamingQuery:
    """Per open id: earliest cleaned date and number of lines, kept in state.

    A streaming aggregation in update mode emits the ids a micro-batch changed with
    their running totals, which are appended to the folder ``table``; ``first_seen``
    reads it.  A micro-batch thus writes as many rows as it changes ids.
    """
    lines = feed_stream(spark, folder, OPENS, files_per_trigger).select(
        "id", normalize_timestamp("date").alias("date")
    )
    per_id = lines.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min("date").alias("first_date"), F.count(F.lit(1)).alias("lines")
    )

    def apply(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("append").parquet(table)

    return _start(per_id, checkpoint, apply, continuous, mode="update")


def first_seen(spark: SparkSession, table: str) -> DataFrame:
    """Latest totals of every open id.

    Totals only move one way, dates back and lines up, so the extremes are the latest
    ones, also if a replayed micro-batch wrote its rows twice.
    """
    return spark.read.parquet(table).groupBy("id").agg(
        F.min("first_date").alias("first_date"), F.max("lines").alias("lines")
    )
