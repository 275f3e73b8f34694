"""Engagement questions over the current receipts (R) and opens (O) tables.

Every answer is a lazy DataFrame.  Answers that count opens never join raw
opens: opens are tallied per ``receipt_id`` first (see ``open_tally``), so a
receipt opened millions of times reaches the join as one row per map task.
Calendar buckets are computed from epoch microseconds and are UTC whatever the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receiptlens.functions import email_domain, fold_domain
from receiptlens.operators.matching import (
    OPEN_KEY,
    named_receipt_ids,
    open_tally,
    opened_receipts,
    opens_with_receipt,
    receipts_with_tally,
    unopened_receipts,
)
from receiptlens.operators.quantiles import approx_percentiles, exact_percentile, mean

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_MINUTE = 60_000_000


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_week_start(ts: Column | str) -> Column:
    """Monday of the ISO week (UTC) containing a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    day = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY))
    # 1970-01-01 was a Thursday, three days after a Monday.
    monday = day - F.pmod(day + 3, F.lit(7))
    return F.date_from_unix_date(monday.cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour containing a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    hour = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR))
    return F.timestamp_micros(hour * F.lit(_MICROS_PER_HOUR))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, fractions kept; NULL if either is NULL."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 1e6


# ---------------------------------------------------------------- per receipt


def open_count_per_receipt(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Every current receipt with the number of distinct opens naming it."""
    return receipts_with_tally(receipts, opens).select("id", F.col("open_ids").alias("open_count"))


def open_count_histogram(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """How many receipts were opened 0, 1, 2, ... times."""
    return (
        open_count_per_receipt(receipts, opens)
        .groupBy("open_count")
        .agg(F.count(F.lit(1)).alias("receipts"))
    )


def avg_opens_per_receipt(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Mean opens per current receipt, unopened receipts counting as 0."""
    per = open_count_per_receipt(receipts, opens)
    return per.agg(F.avg(F.col("open_count").cast("double")).alias("avg_opens"))


def avg_opens_per_opened_receipt(opens: DataFrame) -> DataFrame:
    """Mean distinct opens per receipt_id named in the opens (NULL id a group)."""
    groups = opens.groupBy(OPEN_KEY).agg(F.count("id").alias("open_count"))
    return groups.agg(F.avg(F.col("open_count").cast("double")).alias("avg_opens"))


def distinct_opened_ids(opens: DataFrame) -> DataFrame:
    """Each distinct receipt_id named by the opens, once."""
    return named_receipt_ids(opens)


# ---------------------------------------------------------------- amounts


def amount_stats(qualifying: DataFrame) -> DataFrame:
    """One row: mean and exact median of ``trans_amt`` (NULLs skipped).

    Both come from one two-pass percentile plan, read as a single scalar
    subquery (NULLs when there is no amount).
    """
    stats = exact_percentile(qualifying, "trans_amt", 0.5)
    both = stats.select(F.struct("mean", "percentile")).scalar()
    return qualifying.sparkSession.range(1).select(
        both["mean"].alias("trans_amt_avg"), both["percentile"].alias("trans_amt_median")
    )


def opened_amount_stats(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    return amount_stats(opened_receipts(receipts, opens))


def unopened_amount_stats(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    return amount_stats(unopened_receipts(receipts, opens))


def amount_stats_by_brand(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Per brand and opened flag: receipts, mean and exact median amount."""
    flagged = receipts_with_tally(receipts, opens).withColumn("opened", F.col("opens") > 0)
    keys = ["brand_id", "opened"]
    stats = flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("receipts"), mean("trans_amt").alias("trans_amt_avg")
    )
    med = exact_percentile(flagged, "trans_amt", 0.5, group_by=keys).select(
        *keys, F.col("percentile").alias("trans_amt_median")
    )
    cond = [stats[k].eqNullSafe(med[k]) for k in keys]
    return stats.join(med, cond, "left").select(
        stats["brand_id"], stats["opened"], "receipts", "trans_amt_avg", "trans_amt_median"
    )


def approx_amount_median(receipts: DataFrame, opens: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per opened flag: exact n and a median within rank error n/accuracy."""
    flagged = receipts_with_tally(receipts, opens).withColumn("opened", F.col("opens") > 0)
    p = approx_percentiles(flagged, "trans_amt", [0.5], group_by=["opened"], accuracy=accuracy)
    return p.select("opened", "n", F.col("p0").alias("trans_amt_median"))


def approx_amount_quantiles_by_brand(receipts: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Per brand: exact n and p25, p50, p75, p99 within rank error n/accuracy."""
    qs = [0.25, 0.5, 0.75, 0.99]
    p = approx_percentiles(receipts, "trans_amt", qs, group_by=["brand_id"], accuracy=accuracy)
    return p.select(
        "brand_id",
        "n",
        F.col("p0").alias("p25"),
        F.col("p1").alias("p50"),
        F.col("p2").alias("p75"),
        F.col("p3").alias("p99"),
    )


# ---------------------------------------------------------------- rankings


def _tallied_receipts(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Receipts matched by opens, with their open row counts (inner join)."""
    tally = open_tally(opens)
    return receipts.join(tally, receipts["id"] == tally[OPEN_KEY], "inner")


def _ranked(df: DataFrame, key: str) -> DataFrame:
    return df.orderBy(F.col("interactions").desc(), F.col(key).asc_nulls_first())


def brand_interactions(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Opens of current receipts per brand, most first."""
    agg = _tallied_receipts(receipts, opens).groupBy("brand_id").agg(
        F.sum("opens").cast("long").alias("interactions")
    )
    return _ranked(agg, "brand_id")


def domain_interactions(receipts: DataFrame, opens: DataFrame, folded: bool = False) -> DataFrame:
    """Opens of current receipts per recipient domain, most first."""
    domain = email_domain("email_address")
    if folded:
        domain = fold_domain(domain)
    agg = (
        _tallied_receipts(receipts, opens)
        .groupBy(domain.alias("email_domain"))
        .agg(F.sum("opens").cast("long").alias("interactions"))
    )
    return _ranked(agg, "email_domain")


def brand_domain_interactions(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Opens per (brand, recipient domain) pair."""
    return (
        _tallied_receipts(receipts, opens)
        .groupBy("brand_id", email_domain("email_address").alias("email_domain"))
        .agg(F.sum("opens").cast("long").alias("interactions"))
    )


def weekly_brand_interactions(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Opens per brand per ISO week (Monday, UTC) of the open's date."""
    weekly = (
        opens.where(F.col(OPEN_KEY).isNotNull() & F.col("date").isNotNull())
        .groupBy(OPEN_KEY, utc_week_start("date").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("opens"))
    )
    joined = receipts.join(weekly, receipts["id"] == weekly[OPEN_KEY], "inner")
    return joined.groupBy("brand_id", "week_start").agg(
        F.sum("opens").cast("long").alias("interactions")
    )


def _engagement(receipts: DataFrame, opens: DataFrame, key: Column, name: str) -> DataFrame:
    per = receipts_with_tally(receipts, opens)
    agg = per.groupBy(key.alias(name)).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count_if(F.col("opens") > 0).alias("opened_receipts"),
        F.sum("opens").cast("long").alias("opens"),
    )
    return agg.withColumn("open_rate", F.col("opened_receipts") / F.col("receipts"))


def brand_engagement(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Per brand: receipts, opened receipts, opens and open rate."""
    return _engagement(receipts, opens, F.col("brand_id"), "brand_id")


def domain_engagement(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Per recipient domain: receipts, opened receipts, opens and open rate."""
    return _engagement(receipts, opens, email_domain("email_address"), "email_domain")


def approx_top_domains(receipts: DataFrame, opens: DataFrame, share: float = 0.01) -> DataFrame:
    """Domains taking at least ``share`` of matched opens, with their counts.

    Counts come from a partially aggregated group-by, so they are exact (well
    within any stated accuracy) and cost one shuffle of one row per domain
    per map task.  NULL domains are never reported.
    """
    per = domain_interactions(receipts, opens)
    total = per.select(F.sum("interactions")).scalar()
    return per.where(
        F.col("email_domain").isNotNull() & (F.col("interactions") >= F.lit(share) * total)
    ).select("email_domain", F.col("interactions").alias("interactions_est"))


def approx_distinct_opened(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Opened receipts, and distinct receipt ids named by opens, estimated.

    The named ids come from a HyperLogLog sketch merged across tasks (1%
    standard error), with no shuffle of keys; opened receipts come from the
    semi-join of receipts with the per-receipt tally, already distinct.
    """
    named = opens.select(F.approx_count_distinct(OPEN_KEY, 0.01)).scalar()
    return opened_receipts(receipts, opens).agg(
        F.count(F.lit(1)).cast("long").alias("opened_receipts_est"),
        named.cast("long").alias("named_ids_est"),
    )


# ---------------------------------------------------------------- timing


def time_to_first_open(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Per opened receipt: earliest open date and seconds after the receipt."""
    first = (
        opens.where(F.col(OPEN_KEY).isNotNull())
        .groupBy(OPEN_KEY)
        .agg(F.min("date").alias("first_open_date"))
    )
    joined = receipts.join(first, receipts["id"] == first[OPEN_KEY], "inner")
    return joined.select(
        "id", "first_open_date", seconds_between("first_open_date", "date").alias("seconds_to_first_open")
    )


def opens_before_receipt(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Opens dated strictly before the receipt they open."""
    pairs = opens_with_receipt(opens, receipts)
    return pairs.where(F.col("open_date") < F.col("receipt_date")).select(
        "open_id",
        "receipt_id",
        "open_date",
        "receipt_date",
        seconds_between("receipt_date", "open_date").alias("seconds_early"),
    )


def daily_receipts_and_opens(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Current receipts and current opens per UTC calendar day."""
    r = receipts.where(F.col("date").isNotNull()).groupBy(utc_day("date").alias("day")).agg(
        F.count(F.lit(1)).alias("receipts")
    )
    o = opens.where(F.col("date").isNotNull()).groupBy(utc_day("date").alias("day")).agg(
        F.count(F.lit(1)).alias("opens")
    )
    return r.join(o, "day", "full_outer").select(
        "day",
        F.coalesce("receipts", F.lit(0)).cast("long").alias("receipts"),
        F.coalesce("opens", F.lit(0)).cast("long").alias("opens"),
    )


# ---------------------------------------------------------------- report


def engagement_metrics(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """The analysts' questions as one (metric, value) table, in one plan.

    Each answer is a one-row aggregate; their union shares the scans and
    shuffles that compute the current tables.
    """
    opened = opened_amount_stats(receipts, opens)
    unopened = unopened_amount_stats(receipts, opens)
    parts = [
        ("avg_opens_per_receipt", avg_opens_per_receipt(receipts, opens), "avg_opens"),
        ("avg_opens_per_opened_receipt", avg_opens_per_opened_receipt(opens), "avg_opens"),
        ("opened_trans_amt_avg", opened, "trans_amt_avg"),
        ("opened_trans_amt_median", opened, "trans_amt_median"),
        ("unopened_trans_amt_avg", unopened, "trans_amt_avg"),
        ("unopened_trans_amt_median", unopened, "trans_amt_median"),
    ]
    out = None
    for metric, df, col in parts:
        row = df.select(F.lit(metric).alias("metric"), F.col(col).cast("double").alias("value"))
        out = row if out is None else out.unionByName(row)
    return out


def open_funnel_by_day(receipts: DataFrame, opens: DataFrame, within_days=(1, 7, 30)) -> DataFrame:
    """Per UTC day of the receipt: receipts, and how many were first opened
    within 1, 7 and 30 days of their date (earlier-dated opens count as within).

    Built from each receipt's first open date (a per-receipt minimum, partially
    aggregated), so a heavily opened receipt weighs like any other.
    """
    first = (
        opens.where(F.col(OPEN_KEY).isNotNull())
        .groupBy(OPEN_KEY)
        .agg(F.min("date").alias("_first"))
    )
    dated = receipts.where(F.col("date").isNotNull())
    joined = dated.join(first, dated["id"] == first[OPEN_KEY], "left")
    delay = seconds_between("_first", "date")
    counts = [
        F.count_if(delay < F.lit(float(d * 86400))).cast("long").alias(f"opened_within_{d}d")
        for d in within_days
    ]
    return joined.groupBy(utc_day("date").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("receipts"), *counts
    )


def duplicate_open_rate(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Per opened receipt: opens at most 60 seconds apart from another one.

    Opens of one receipt are first counted per minute.  Two in the same minute are
    always close; a lone one is compared with the nearest opens of the minutes before
    and after.  A receipt with most of the opens thus costs one row per minute.
    """
    minute = F.floor(F.unix_micros("date") / F.lit(_MICROS_PER_MINUTE))
    minutes = (
        opens.where(F.col(OPEN_KEY).isNotNull())
        .groupBy(OPEN_KEY, minute.alias("minute"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("date").alias("first"), F.max("date").alias("last"))
    )
    in_order = Window.partitionBy(OPEN_KEY).orderBy("minute")
    before = seconds_between(F.col("first"), F.lag("last").over(in_order))
    after = seconds_between(F.lead("first").over(in_order), F.col("last"))
    close = (
        F.when(F.col("minute").isNull(), 0)
        .when((F.col("n") > 1) | (before <= 60) | (after <= 60), F.col("n"))
        .otherwise(0)
    )
    per = (
        minutes.withColumn("close", close)
        .groupBy(OPEN_KEY)
        .agg(F.sum("n").alias("opens"), F.sum("close").alias("duplicate_opens"))
    )
    return per.join(receipts, per[OPEN_KEY] == receipts["id"], "left_semi").select(
        OPEN_KEY, "opens", "duplicate_opens", (F.col("duplicate_opens") / F.col("opens")).alias("duplicate_rate")
    )


def brand_engagement_trend(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Open rate of each brand's receipts by the ISO week (UTC) they were sent in."""
    dated = receipts_with_tally(receipts, opens).where(F.col("date").isNotNull())
    opened = F.count_if(F.col("opens") > 0)
    return dated.groupBy("brand_id", utc_week_start("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("receipts"),
        opened.alias("opened_receipts"),
        (opened / F.count(F.lit(1))).alias("open_rate"),
    )
