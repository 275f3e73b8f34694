"""Opens matched to receipts: inner, semi, anti and null-aware anti joins.

An open matches a receipt when ``receipt_id`` equals ``id`` exactly; NULL never
matches.  Receipt ids are unique in the current table, so no join fans out.

Scale: opens are skewed (one receipt can carry a third of them).  Wherever the
answer only needs counts or the set of opened receipts, opens are first
aggregated per ``receipt_id`` (partial aggregation collapses a hot key to one
row per map task) and only that tally is joined, so the hot key never crosses
a shuffle as rows.  Row-level joins are ordinary shuffled joins, whose hot
receipt ids adaptive execution splits over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN_KEY = "receipt_id"
RECEIPT_KEY = "id"


def open_tally(opens: DataFrame) -> DataFrame:
    """Per non-NULL receipt_id: ``opens`` (rows) and ``open_ids`` (non-NULL ids).

    On the current opens table ids are unique, so ``open_ids`` is the number of
    distinct open ids.
    """
    return (
        opens.where(F.col(OPEN_KEY).isNotNull())
        .groupBy(OPEN_KEY)
        .agg(F.count(F.lit(1)).alias("opens"), F.count("id").alias("open_ids"))
    )


def named_receipt_ids(opens: DataFrame) -> DataFrame:
    """Each distinct receipt_id named by the opens, NULL included when present."""
    return opens.select(OPEN_KEY).distinct()


def opens_with_receipt(opens: DataFrame, receipts: DataFrame) -> DataFrame:
    """Every open paired with the receipt it names; unmatched opens drop."""
    o = opens.select(
        F.col("id").alias("open_id"), F.col("date").alias("open_date"), OPEN_KEY
    )
    carried = [c for c in ("brand_id", "trans_amt", "email_address") if c in receipts.columns]
    r = receipts.select(
        F.col(RECEIPT_KEY).alias("_rid"), F.col("date").alias("receipt_date"), *carried
    )
    return o.join(r, o[OPEN_KEY] == r["_rid"]).drop("_rid")


def receipts_with_tally(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Receipts with their ``opens`` and ``open_ids`` counts (0 when unopened)."""
    tally = open_tally(opens)
    joined = receipts.join(tally, receipts[RECEIPT_KEY] == tally[OPEN_KEY], "left")
    return joined.select(
        *[receipts[c] for c in receipts.columns],
        F.coalesce(tally["opens"], F.lit(0)).alias("opens"),
        F.coalesce(tally["open_ids"], F.lit(0)).alias("open_ids"),
    )


def opened_receipts(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Receipts matched by at least one open, each once."""
    keys = open_tally(opens).select(OPEN_KEY)
    return receipts.join(keys, receipts[RECEIPT_KEY] == keys[OPEN_KEY], "left_semi")


def unopened_receipts_plain(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Receipts no open matches; NULL receipt ids in the opens are disregarded."""
    keys = open_tally(opens).select(OPEN_KEY)
    return receipts.join(keys, receipts[RECEIPT_KEY] == keys[OPEN_KEY], "left_anti")


def unopened_receipts(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Receipts whose id is ``NOT IN`` the opens' receipt ids (three-valued logic).

    With no opens every receipt qualifies; a single open with a NULL
    receipt_id disqualifies every receipt; otherwise receipts with a non-NULL
    id that no open names.  Both guards come from one scalar subquery, a
    single pass over the opens, so the anti-join stays a shuffled join of
    distinct keys instead of Spark's null-aware broadcast of all opens.
    """
    guard = opens.select(
        F.struct(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col(OPEN_KEY).isNull()).alias("nulls")
        )
    ).scalar()
    plain = unopened_receipts_plain(receipts, opens)
    return plain.where(
        (guard["n"] == 0) | ((guard["nulls"] == 0) & F.col(RECEIPT_KEY).isNotNull())
    )


def orphan_opens(opens: DataFrame, receipts: DataFrame) -> DataFrame:
    """Opens naming no receipt, NULL receipt ids included."""
    r = receipts.select(F.col(RECEIPT_KEY).alias("_rid"))
    o = opens.select("id", "date", OPEN_KEY)
    return o.join(r, o[OPEN_KEY] == r["_rid"], "left_anti")
