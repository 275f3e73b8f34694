"""Version ranking: current rows and superseded history per key.

Rows sharing a key are versions of one record.  They are ordered newest
``date`` first, NULL dates last, with ties broken by the remaining columns in
table order, each descending with NULLs last; rows equal in every column are
interchangeable.  ``row_num`` is the 0-based position in that order, so
``row_num = 0`` is the current row and everything else is history.  All NULL
keys form one group.  Because the order is total, the split is the same under
any file order, partitioning or task retry.

Scale: the top-1 query is ``row_number() = 1``, which Spark evaluates with a
partial ``WindowGroupLimit`` before the shuffle, so even a key with billions of
rows sends one row per map task.  Full ranking (for history) moves every row once.  Only
hot keys need more: their versions are numbered within each hour of their dates, and the
versions of later hours are added.  Where one hour of a hot key, or its versions without
a date, still hold very many rows, sampled versions split them into parts that are
numbered in the same way.  So the versions of one hot key spread over many tasks,
whatever their dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receiptlens.sources.feeds import RANK_COLUMN, FeedSpec


#: One in so many distinct versions may become a split point.
SAMPLED = 10_000
#: Split points that an hour needs to be split, and those it keeps at most.
LEAST_POINTS, MOST_POINTS = 4, 256
#: Keys ranked in parts, and hours split, the largest ones: one left out holds a thousandth of all rows at most.
HOT_KEYS = SPLIT_HOURS = 1_000


def _window(spec: FeedSpec):
    return Window.partitionBy(spec.key).orderBy(*spec.version_order())


def rank_versions(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every row of a cleaned feed with ``row_num``, its 0-based version rank."""
    rows = df.select(*spec.columns)
    # Counting moves hashes of keys only: a key that shares a hot one's hash is ranked in parts as well.
    key_hash = F.xxhash64(spec.key)
    hot = (
        rows.groupBy(key_hash.alias("_hash"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") >= LEAST_POINTS * SAMPLED)
        .orderBy(F.desc("_rows"), "_hash")
        .limit(HOT_KEYS)
    )
    is_hot, hot = key_hash == F.col("_hash"), F.broadcast(hot.select("_hash"))
    whole = rows.join(hot, is_hot, "left_anti").withColumn(
        RANK_COLUMN, (F.row_number().over(_window(spec)) - 1).cast("int")
    )
    return whole.unionByName(_ranked_in_parts(rows.join(hot, is_hot, "left_semi"), spec))


def _ranked_in_parts(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """The versions of hot keys with ``row_num``, numbered in parts of their hours."""
    # Keys without NULLs let the counts join on the window's own partitioning.
    key = F.coalesce(F.concat(F.lit("="), F.col(spec.key)), F.lit(""))
    hour = F.coalesce(F.floor(F.unix_micros("date") / 3_600_000_000), F.lit(-(1 << 62)))
    rows = df.select(*spec.columns, key.alias("_key"), hour.alias("_hour"))
    rows = _in_parts(rows, (spec.version, *spec.tie_break[:-1]))
    upto = Window.partitionBy("_key").orderBy(F.desc("_hour"), "_part")
    newer = (
        rows.groupBy("_key", "_hour", "_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_key", "_hour", "_part", (F.sum("_rows").over(upto) - F.col("_rows")).alias("_newer"))
    )
    within = Window.partitionBy("_key", "_hour", "_part").orderBy(*spec.version_order())
    return (
        rows.withColumn("_place", F.row_number().over(within))
        .join(newer, ["_key", "_hour", "_part"])
        .select(*spec.columns, (F.col("_newer") + F.col("_place") - 1).cast("int").alias(RANK_COLUMN))
    )


def _in_parts(rows: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """``rows`` with ``_part``: 0 for the newest part of a key's hour, and for hours not split.

    ``order`` is the version order without its last column, whose values can be long;
    versions that differ in it alone stay together.  The points are broadcast: at most
    ``SPLIT_HOURS`` times ``MOST_POINTS`` of them.
    """
    version = F.struct(*order)
    sampled = F.pmod(F.xxhash64("_key", *order), F.lit(SAMPLED)) == 0
    step = F.ceil(F.size("_points") / MOST_POINTS)
    split = (
        rows.groupBy("_key", "_hour")
        .agg(F.array_sort(F.collect_set(F.when(sampled, version))).alias("_points"))
        .where(F.size("_points") >= LEAST_POINTS)
        .orderBy(F.desc(F.size("_points")), "_key", "_hour")
        .limit(SPLIT_HOURS)
        .withColumn("_points", F.filter("_points", lambda _, i: F.pmod(i, step) == 0))
    )
    # Structs compare column by column with NULL least, so newer versions are greater.
    part = F.size(F.filter("_points", lambda point: point > version))
    joined = rows.join(F.broadcast(split), ["_key", "_hour"], "left")
    return joined.withColumn("_part", F.when(F.col("_points").isNull(), 0).otherwise(part)).drop("_points")


def latest_per_key(df: DataFrame, spec: FeedSpec, columns: list[str] | None = None) -> DataFrame:
    """The current row of every key (row_num 0), without the rank column.

    ``columns`` keeps only some columns.  Dropping a trailing part of the
    tie-break order never changes what the kept columns of the winning row
    hold (rows tied on every kept column differ only in dropped ones), so the
    ranking then orders by the kept columns alone; Catalyst prunes the
    cleaning and the scan of everything dropped.
    """
    kept = spec.keep(columns)
    base = df.select(*kept.columns)
    first = F.row_number().over(_window(kept))
    return base.withColumn("_first", first).where(F.col("_first") == 1).drop("_first")


def superseded_rows(ranked: DataFrame) -> DataFrame:
    """History: ranked rows that are not the newest version of their key."""
    return ranked.where(F.col(RANK_COLUMN) >= 1)


def current_rows(ranked: DataFrame) -> DataFrame:
    """Current table from a ranked feed: row_num 0, rank column dropped."""
    return ranked.where(F.col(RANK_COLUMN) == 0).drop(RANK_COLUMN)


def change_set(before: DataFrame, after: DataFrame, spec: FeedSpec) -> DataFrame:
    """What a copy of ranked table ``before`` must insert or update to equal ``after``.

    Rows are named by key and ``row_num``, NULL keys counting as one.  Versions are only
    ever added, so nothing is deleted.
    """
    values = [c for c in spec.columns if c != spec.key]
    old = before.select(F.col(spec.key).alias("_key"), F.col(RANK_COLUMN).alias("_rank"), F.struct(*values).alias("_old"))
    same = after[spec.key].eqNullSafe(old["_key"]) & (after[RANK_COLUMN] == old["_rank"])
    change = F.when(F.col("_rank").isNull(), "insert").when(~F.struct(*values).eqNullSafe(F.col("_old")), "update")
    changed = after.join(old, same, "left").withColumn("change", change)
    return changed.where(F.col("change").isNotNull()).select(spec.key, RANK_COLUMN, "change", *values)
