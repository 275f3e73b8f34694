"""Daily engagement summaries: any range of days answered without reading the events again.

A day's row has exact counts and three sketches of bounded size: which receipts were
opened that day (HyperLogLog), and the amounts of the receipts dated that day, opened or
not (quantile sketches).  Sketches of several days merge into the sketch of the whole
period, so a year costs 365 small rows, however many receipts and opens it had.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptlens.operators.matching import OPEN_KEY, RECEIPT_KEY, receipts_with_tally
from receiptlens.plans.analytics import utc_day

#: 2**14 registers: distinct counts are within 1 % in two cases of three, and 5 % practically always.
DISTINCT_BITS = 14
#: Accuracy of the amount sketches: ranks are within 0.2 % of all amounts.
AMOUNT_K = 2000

Period = tuple[dt.date, dt.date]


def calendar_periods(year: int) -> list[Period]:
    """First and last days of a year's months, its quarters and the year itself."""
    first = [dt.date(year, month, 1) for month in range(1, 13)] + [dt.date(year + 1, 1, 1)]
    spans = [(m, m + 1) for m in range(12)] + [(m, m + 3) for m in range(0, 12, 3)] + [(0, 12)]
    return [(first[a], first[b] - dt.timedelta(days=1)) for a, b in spans]


def daily_summaries(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """One row per UTC day with a dated receipt or open.

    ``opened_ids`` sketches the known receipts opened that day; ``opened_n`` and
    ``unopened_n`` count the day's receipts with an amount by whether they were ever opened, and
    ``opened_amounts`` and ``unopened_amounts`` sketch these amounts.
    """
    # One row per receipt and day keeps a receipt opened millions of times small before the join.
    opened = opens.where("date is not null").select(OPEN_KEY, utc_day("date").alias("day")).distinct()
    known = receipts.select(F.col(RECEIPT_KEY).alias(OPEN_KEY))
    by_open = (
        opened.join(known, OPEN_KEY, "left_semi")
        .groupBy("day")
        .agg(F.hll_sketch_agg(OPEN_KEY, DISTINCT_BITS).alias("opened_ids"))
    )
    dated = receipts_with_tally(receipts, opens).where("date is not null and trans_amt is not null")
    amount = F.col("trans_amt").cast("double")
    columns = []
    for name, chosen in (("opened", F.col("opens") > 0), ("unopened", F.col("opens") == 0)):
        columns.append(F.count_if(chosen).alias(f"{name}_n"))
        columns.append(F.kll_sketch_agg_double(F.when(chosen, amount), AMOUNT_K).alias(f"{name}_amounts"))
    by_receipt = dated.groupBy(utc_day("date").alias("day")).agg(*columns)
    return by_receipt.join(by_open, "day", "full")


def engagement_by_period(summaries: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Opened receipts (estimated) and median amounts per period, from daily summaries alone.

    Periods have their first and last day and may overlap; each has one row, even without data.
    Medians are amounts that occur, NULL if there are none.
    """
    asked = summaries.sparkSession.createDataFrame(sorted(set(periods)), "first_day date, last_day date")
    days = asked.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    merged = (
        days.join(summaries, "day", "left")
        .groupBy("first_day", "last_day")
        .agg(
            F.hll_union_agg("opened_ids").alias("opened_ids"),
            *[F.coalesce(F.sum(f"{name}_n"), F.lit(0)).alias(f"{name}_n") for name in ("opened", "unopened")],
            *[F.kll_merge_agg_double(f"{name}_amounts").alias(f"{name}_amounts") for name in ("opened", "unopened")],
        )
    )

    def median(name: str):
        middle = F.kll_sketch_get_quantile_double(f"{name}_amounts", F.lit(0.5))
        return F.when(F.col(f"{name}_n") > 0, middle).alias(f"{name}_median")

    return merged.select(
        "first_day",
        "last_day",
        F.coalesce(F.hll_sketch_estimate("opened_ids"), F.lit(0)).alias("opened_receipts_est"),
        "opened_n",
        "unopened_n",
        median("opened"),
        median("unopened"),
    )
