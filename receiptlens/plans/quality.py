"""Feed quality: how raw feeds clean, repeat, version and arrive.

These reports read the raw feed lines (strings as delivered, with their file
names) and are grouped aggregations, so partial aggregation keeps every
shuffle small however skewed the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receiptlens.functions import (
    email_domain,
    extract_address,
    normalize_amount,
    normalize_timestamp,
)
from receiptlens.functions.amounts import written_amount
from receiptlens.operators.versions import latest_per_key
from receiptlens.operators.quantiles import exact_percentile
from receiptlens.sources.feeds import FILE_COLUMN, OPENS, RANK_COLUMN, RECEIPTS, FeedSpec


# ---------------------------------------------------------------- column jobs


def distinct_values(raw: DataFrame, column: str, alias: str) -> DataFrame:
    """Distinct raw values of a column (NULL once), before any cleaning."""
    return raw.select(F.col(column).alias(alias)).distinct()


def normalized_timestamps(receipt_raw: DataFrame, open_raw: DataFrame) -> DataFrame:
    """Each distinct raw date of both feeds with its UTC instant."""
    raw = receipt_raw.select(F.col("date").alias("raw_date")).unionByName(
        open_raw.select(F.col("date").alias("raw_date"))
    )
    return raw.distinct().select("raw_date", normalize_timestamp("raw_date").alias("date"))


def normalized_amounts(receipt_raw: DataFrame) -> DataFrame:
    vals = distinct_values(receipt_raw, "trans_amt", "raw_amount")
    return vals.select("raw_amount", normalize_amount("raw_amount").alias("amount"))


def extracted_addresses(receipt_raw: DataFrame) -> DataFrame:
    vals = distinct_values(receipt_raw, "email_address", "raw_address")
    return vals.select("raw_address", extract_address("raw_address").alias("address"))


def address_domains(receipt_raw: DataFrame) -> DataFrame:
    """Each distinct cleaned address with its e-mail domain."""
    addrs = receipt_raw.select(extract_address("email_address").alias("address")).distinct()
    return addrs.select("address", email_domain("address").alias("email_domain"))


# ---------------------------------------------------------------- outcomes


def _outcome(raw: str, cleaned, lost_when) -> F.Column:
    outcome = (
        F.when(F.col(raw).isNull(), F.lit("null"))
        .when(lost_when(cleaned), F.lit("lost"))
        .otherwise(F.lit("kept"))
    )
    return F.struct(F.lit(raw).alias("column_name"), outcome.alias("outcome"))


def parse_outcomes(receipt_raw: DataFrame, open_raw: DataFrame) -> DataFrame:
    """Rows per (feed, cleaned column, outcome): null, lost to cleaning, kept."""
    def null(c):
        return c.isNull()

    def empty(c):
        return c == ""

    rec = receipt_raw.select(
        F.lit(RECEIPTS.label).alias("feed"),
        F.array(
            _outcome("date", normalize_timestamp("date"), null),
            _outcome("trans_amt", normalize_amount("trans_amt"), null),
            _outcome("email_address", extract_address("email_address"), empty),
        ).alias("_o"),
    )
    opn = open_raw.select(
        F.lit(OPENS.label).alias("feed"),
        F.array(_outcome("date", normalize_timestamp("date"), null)).alias("_o"),
    )
    both = rec.unionByName(opn).select("feed", F.explode("_o").alias("_o"))
    return both.groupBy("feed", "_o.column_name", "_o.outcome").agg(
        F.count(F.lit(1)).alias("rows")
    )


# ---------------------------------------------------------------- per file


def _file_quality(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    # Lines are told apart by a hash, so long payloads never cross a shuffle.  Lengths
    # keep values from running into each other, and NULL from looking empty.
    fields = [F.coalesce(F.concat(F.length(c), F.lit(":"), c), F.lit("-")) for c in spec.columns]
    lines = (
        raw.select(FILE_COLUMN, "id", "date", F.sha2(F.concat(*fields), 256).alias("_line"))
        .groupBy(FILE_COLUMN, "id", "date", "_line")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    bad = F.col("date").isNotNull() & normalize_timestamp("date").isNull()
    per_id = lines.groupBy(FILE_COLUMN, "id").agg(
        F.sum("_c").alias("_rows"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.when(bad, F.col("_c")).otherwise(0)).alias("_bad"),
        F.sum(F.when(F.col("date").isNull(), F.col("_c")).otherwise(0)).alias("_nulld"),
    )
    return per_id.groupBy(FILE_COLUMN).agg(
        F.lit(spec.label).alias("feed"),
        F.sum("_rows").cast("long").alias("rows"),
        (F.sum("_rows") - F.sum("_lines")).cast("long").alias("repeated_lines"),
        F.sum(F.when(F.col("id").isNull(), F.col("_rows")).otherwise(0)).cast("long").alias("null_ids"),
        F.count("id").cast("long").alias("distinct_ids"),
        F.sum("_bad").cast("long").alias("bad_dates"),
        F.sum("_nulld").cast("long").alias("null_dates"),
    )


def feed_quality_by_file(receipt_raw: DataFrame, open_raw: DataFrame) -> DataFrame:
    """Per delivered file: rows, repeated lines, missing ids, bad and NULL dates."""
    return _file_quality(receipt_raw, RECEIPTS).unionByName(_file_quality(open_raw, OPENS))


def repeated_lines(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Lines delivered more than once verbatim (file name included), with copies."""
    cols = [*spec.columns, FILE_COLUMN]
    return (
        raw.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


# ---------------------------------------------------------------- versions


def _id_counts(raw: DataFrame) -> DataFrame:
    return raw.groupBy("id").agg(F.count(F.lit(1)).alias("versions"))


def version_depth(receipt_raw: DataFrame, open_raw: DataFrame) -> DataFrame:
    """How many ids arrive with 1, 2, ... rows, per feed (NULL ids left out)."""
    parts = []
    for spec, raw in ((RECEIPTS, receipt_raw), (OPENS, open_raw)):
        per = _id_counts(raw.where(F.col("id").isNotNull()))
        parts.append(
            per.groupBy("versions").agg(F.count(F.lit(1)).alias("ids")).select(
                F.lit(spec.label).alias("feed"), F.col("versions").cast("long"), "ids"
            )
        )
    return parts[0].unionByName(parts[1])


def duplicate_count(receipt_raw: DataFrame, open_raw: DataFrame) -> DataFrame:
    """Per feed: input rows, current rows (distinct ids), history rows."""
    parts = []
    for spec, raw in ((RECEIPTS, receipt_raw), (OPENS, open_raw)):
        per = _id_counts(raw)
        parts.append(
            per.agg(
                F.sum("versions").alias("input_rows"),
                F.count(F.lit(1)).alias("current_rows"),
                F.count_if(F.col("versions") > 1).alias("ids_with_history"),
            ).select(
                F.lit(spec.label).alias("feed"),
                F.coalesce(F.col("input_rows"), F.lit(0)).cast("long").alias("input_rows"),
                F.col("current_rows").cast("long"),
                (F.coalesce(F.col("input_rows"), F.lit(0)) - F.col("current_rows")).cast("long").alias("history_rows"),
                F.col("ids_with_history").cast("long"),
            )
        )
    return parts[0].unionByName(parts[1])


def amount_corrections(ranked: DataFrame) -> DataFrame:
    """Ids whose versions carry two or more distinct non-NULL amounts."""
    per = ranked.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("trans_amt").alias("distinct_amounts"),
        F.max(F.when(F.col(RANK_COLUMN) == 0, F.col("trans_amt"))).alias("current_amount"),
        F.min("trans_amt").alias("min_amount"),
        F.max("trans_amt").alias("max_amount"),
    )
    return per.where(F.col("distinct_amounts") >= 2).select(
        "id",
        F.col("versions").cast("long"),
        F.col("distinct_amounts").cast("long"),
        "current_amount",
        "min_amount",
        "max_amount",
    )


def snapshot_as_of(cleaned: DataFrame, instant: Column | str) -> DataFrame:
    """Receipts as they stood at ``instant``: newest version dated at or before it.

    A text is read as feed dates are: UTC unless it names another zone.
    """
    t = instant if isinstance(instant, Column) else normalize_timestamp(F.lit(instant))
    dated = cleaned.where(F.col("date").isNotNull() & (F.col("date") <= t))
    return latest_per_key(dated, RECEIPTS)


def late_versions(cleaned_with_files: DataFrame) -> DataFrame:
    """Lines that arrived after a newer version of the same id was delivered.

    For each line the first file (by name) that holds a later date of its id is found
    among the id's lines of the same hour, and among those of its later hours by one
    row per hour.  An id with most of the lines spreads over as many tasks as hours.
    """
    lines = cleaned_with_files.where(F.col("id").isNotNull() & F.col("date").isNotNull()).select(
        "id", "date", FILE_COLUMN, F.floor(F.unix_micros("date") / 3_600_000_000).alias("_hour")
    )
    later_hours = Window.partitionBy("id").orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = (
        lines.groupBy("id", "_hour")
        .agg(F.min(FILE_COLUMN).alias("_file"))
        .select("id", "_hour", F.min("_file").over(later_hours).alias("_later"))
    )
    later_dates = (
        Window.partitionBy("id", "_hour").orderBy(-F.unix_micros("date")).rangeBetween(Window.unboundedPreceding, -1)
    )
    found = (
        lines.withColumn("_within", F.min(FILE_COLUMN).over(later_dates))
        .join(hours, ["id", "_hour"])
        .select("id", "date", FILE_COLUMN, F.least("_within", "_later").alias("superseded_in"))
    )
    return found.where(F.col("superseded_in") < F.col(FILE_COLUMN))


def resend_delay(ranked: DataFrame) -> DataFrame:
    """Per brand: re-issued receipts, how long after their first version, and how the amount moved.

    A receipt is re-issued once at each later date of its versions.  It belongs to the brand
    of its current version.  Rows without an id or a date count nowhere.
    """
    version = F.struct("brand_id", "trans_amt")
    # One row per receipt and date: repeated lines are no further re-issues.
    dates = (
        ranked.where("id is not null and date is not null")
        .groupBy("id", "date")
        .agg(F.min_by(version, RANK_COLUMN).alias("newest"), F.max_by(version, RANK_COLUMN).alias("oldest"))
    )
    receipts = dates.groupBy("id").agg(
        F.min("date").alias("first_date"),
        F.min_by("oldest", "date").alias("first"),
        F.max_by("newest", "date").alias("current"),
    )
    seconds = (F.unix_micros("date") - F.unix_micros("first_date")).cast("decimal(20,0)") / F.lit(1_000_000)
    reissues = (
        dates.join(receipts, "id")
        .where("date > first_date")
        .select(
            "id",
            F.col("current.brand_id").alias("brand_id"),
            seconds.cast("decimal(20,6)").alias("delay"),
            (F.col("newest.trans_amt") - F.col("first.trans_amt")).alias("change"),
        )
    )
    per_brand = (
        reissues.groupBy("brand_id", "id")
        .agg(
            F.count(F.lit(1)).alias("reissues"),
            F.max("delay").alias("delay_max"),
            F.count_if(F.col("change") > 0).alias("raised"),
            F.count_if(F.col("change") < 0).alias("lowered"),
        )
        .groupBy("brand_id")
        .agg(
            F.count(F.lit(1)).alias("reissued_receipts"),
            F.sum("reissues").alias("reissues"),
            F.max("delay_max").cast("double").alias("delay_max"),
            F.sum("raised").alias("raised"),
            F.sum("lowered").alias("lowered"),
        )
    )
    # Buckets of a bit more than an hour hold the delays, which are counted in microseconds.
    delays = exact_percentile(reissues, "delay", group_by=["brand_id"], scale=6, bucket_bits=32)
    changes = exact_percentile(reissues, "change", group_by=["brand_id"])
    for name, medians in (("delay_median", delays), ("amount_change_median", changes)):
        named = medians.select(F.col("brand_id").alias("_brand"), F.col("percentile").alias(name))
        per_brand = per_brand.join(named, F.col("brand_id").eqNullSafe(F.col("_brand")), "left").drop("_brand")
    return per_brand.select(
        "brand_id", "reissued_receipts", "reissues", "delay_median", "delay_max", "raised", "lowered", "amount_change_median"
    )


def misread_amounts(receipt_raw: DataFrame) -> DataFrame:
    """Feed lines whose amount, as written, is not the one that the lossy rule loads."""
    read = receipt_raw.select(
        "id",
        FILE_COLUMN,
        F.col("trans_amt").alias("raw_amount"),
        normalize_amount("trans_amt").alias("loaded_amount"),
        written_amount("trans_amt").alias("written_amount"),
    )
    return read.where(F.col("written_amount").isNotNull() & ~F.col("written_amount").eqNullSafe(F.col("loaded_amount")))
