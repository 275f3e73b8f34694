"""Periods answered from daily summaries against counting the events themselves."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right
from math import ceil

from golden import opens_raw, receipts_raw
from receiptlens.operators.versions import latest_per_key
from receiptlens.plans import jobs, summaries
from receiptlens.sources.feeds import OPENS, RECEIPTS, clean


def _check(rows, receipts, opens, periods):
    """Every answer against plain Python over the collected tables."""
    amounts = {r["id"]: r["trans_amt"] for r in receipts}
    named = {o["receipt_id"] for o in opens}
    assert [(r["first_day"], r["last_day"]) for r in rows] == sorted(periods)
    for row in rows:
        inside = lambda x: x["date"] is not None and row["first_day"] <= x["date"].date() <= row["last_day"]
        distinct = len({o["receipt_id"] for o in opens if inside(o) and o["receipt_id"] in amounts} - {None})
        assert abs(row["opened_receipts_est"] - distinct) <= 0.05 * distinct
        for name, opened in (("opened", True), ("unopened", False)):
            chosen = [r for r in receipts if inside(r) and r["trans_amt"] is not None]
            values = sorted(
                float(r["trans_amt"]) for r in chosen if (r["id"] is not None and r["id"] in named) == opened
            )
            n, median = len(values), row[f"{name}_median"]
            assert row[f"{name}_n"] == n and (median is None) == (n == 0)
            if n:
                first, last = bisect_left(values, median) + 1, bisect_right(values, median)
                assert first <= last and first - 0.01 * n <= ceil(0.5 * n) <= last + 0.01 * n


def test_a_year_of_a_table(spark, data_root):
    folder = str(data_root / "sf0.01")
    rows = jobs.engagement_by_period(spark, folder).orderBy("first_day", "last_day").collect()
    receipts = jobs.current_receipts(spark, folder, jobs.NO_ADDRESS).collect()
    _check(rows, receipts, jobs.current_opens(spark, folder).collect(), summaries.calendar_periods(2021))
    year = next(r for r in rows if (r["last_day"] - r["first_day"]).days == 364)
    months = [r for r in rows if (r["last_day"] - r["first_day"]).days < 31]
    assert len(months) == 12 and sum(r["opened_n"] for r in months) == year["opened_n"]


def test_small_and_empty_periods(spark):
    r = latest_per_key(clean(receipts_raw(spark), RECEIPTS, keep_file=False), RECEIPTS)
    o = latest_per_key(clean(opens_raw(spark), OPENS, keep_file=False), OPENS)
    day = dt.date(2021, 3, 1)
    periods = [(day + dt.timedelta(a), day + dt.timedelta(b)) for a in range(5) for b in range(a, 5)]
    found = summaries.engagement_by_period(summaries.daily_summaries(r, o), periods)
    _check(found.orderBy("first_day", "last_day").collect(), r.collect(), o.collect(), periods)
    nothing = summaries.engagement_by_period(summaries.daily_summaries(r.limit(0), o), periods[:1]).first()
    assert tuple(nothing)[2:] == (0, 0, 0, None, None)
