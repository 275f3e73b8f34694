"""Readers over time: who keeps reading, who saw an outdated amount, which brands share customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receiptlens.functions.addresses import address_spec
from receiptlens.operators.matching import OPEN_KEY, RECEIPT_KEY
from receiptlens.plans.analytics import utc_day


def unseen_corrections(versions: DataFrame, opens: DataFrame) -> DataFrame:
    """Receipts whose amount changed after they were last opened, with both amounts.

    ``versions`` are all cleaned receipt lines, ``opens`` the current opens.  The version
    seen is the newest one dated by the last open.  Both it and the current version are
    maxima in version order, so an id with very many versions or opens is reduced before
    the shuffle.
    """
    last = opens.where(F.col(OPEN_KEY).isNotNull()).groupBy(OPEN_KEY).agg(F.max("date").alias("last_open_date"))
    version = F.struct("date", "brand_id", "trans_amt")
    known = versions.join(last.where("last_open_date is not null"), F.col(RECEIPT_KEY) == F.col(OPEN_KEY))
    both = known.groupBy(RECEIPT_KEY, "last_open_date").agg(
        F.max(F.when(F.col("date") <= F.col("last_open_date"), version)).alias("seen"),
        F.max(version).alias("newest"),
    )
    return both.select(
        "id",
        "last_open_date",
        F.col("seen.trans_amt").alias("amount_seen"),
        F.col("newest.trans_amt").alias("current_amount"),
        F.col("newest.date").alias("newest_date"),
    ).where("amount_seen <> current_amount")


def reader_retention(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Per month of recipients' first opens: how many opened a receipt in each later month.

    Opens are reduced to the months in which each receipt was opened, then to each
    recipient's months, before cohorts are counted.
    """
    month = F.trunc(utc_day("date"), "month")
    opened = opens.where(F.col(OPEN_KEY).isNotNull() & F.col("date").isNotNull()).select(OPEN_KEY, month.alias("month"))
    people = receipts.select(RECEIPT_KEY, address_spec("email_address").alias("recipient")).where("recipient <> ''")
    active = (
        opened.distinct()
        .join(people, F.col(OPEN_KEY) == F.col(RECEIPT_KEY))
        .groupBy("recipient")
        .agg(F.collect_set("month").alias("months"))
    )
    counted = (
        active.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
        .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_later"))
        .agg(F.count(F.lit(1)).alias("readers"))
    )
    # Everyone reads in their first month, and no month has more readers.
    size = F.max("readers").over(Window.partitionBy("cohort_month"))
    return counted.select(
        "cohort_month", "months_later", size.alias("cohort_size"), "readers", (F.col("readers") / size).alias("retention")
    )


def brand_affinity(receipts: DataFrame) -> DataFrame:
    """Pairs of brands with common customers, and how far chance is exceeded (``lift``).

    Recipients with the same set of brands are counted first, so pairs are formed once per
    set and not once per recipient.  Every pair formed is a row of the result, which bounds
    a set's size: a recipient of n brands alone gives n (n - 1) / 2 rows.
    """
    sets = (
        receipts.where(F.col("brand_id").isNotNull())
        .select(address_spec("email_address").alias("recipient"), "brand_id")
        .where("recipient <> ''")
        .groupBy("recipient")
        .agg(F.array_sort(F.collect_set("brand_id")).alias("brands"))
        .groupBy("brands")
        .agg(F.count(F.lit(1)).alias("people"))
    )
    customers = sets.select(F.explode("brands").alias("brand"), "people").groupBy("brand").agg(F.sum("people").alias("n"))
    later = F.slice("brands", F.col("place") + 2, F.size("brands"))
    common = (
        sets.select("brands", "people", F.posexplode("brands").alias("place", "brand_a"))
        .select("people", "brand_a", F.explode(later).alias("brand_b"))
        .groupBy("brand_a", "brand_b")
        .agg(F.sum("people").alias("common"))
    )
    everyone = sets.agg(F.sum("people")).scalar().cast("double")
    return (
        common.join(customers.toDF("brand_a", "customers_a"), "brand_a")
        .join(customers.toDF("brand_b", "customers_b"), "brand_b")
        .select(
            "brand_a",
            "brand_b",
            "customers_a",
            "customers_b",
            "common",
            (F.col("common") * everyone / (F.col("customers_a").cast("double") * F.col("customers_b"))).alias("lift"),
        )
    )
