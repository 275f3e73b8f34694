"""Engagement answers on the golden feed, with the NULL-link and no-open variants."""

from __future__ import annotations

import pytest

from golden import OPEN_LINES, opens_raw, receipts_raw
from receiptlens.operators import matching
from receiptlens.operators.versions import latest_per_key
from receiptlens.plans import analytics
from receiptlens.sources.feeds import OPENS, RECEIPTS, clean


def _tables(spark, open_lines=OPEN_LINES):
    r = latest_per_key(clean(receipts_raw(spark), RECEIPTS, keep_file=False), RECEIPTS)
    o = latest_per_key(clean(opens_raw(spark, open_lines), OPENS, keep_file=False), OPENS)
    return r, o


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_golden_answers(spark):
    r, o = _tables(spark)
    assert _one(analytics.avg_opens_per_receipt(r, o)).avg_opens == pytest.approx(1.0)
    assert _one(analytics.avg_opens_per_opened_receipt(o)).avg_opens == pytest.approx(1.6)
    q2 = _one(analytics.opened_amount_stats(r, o))
    assert q2.trans_amt_avg == pytest.approx(314.375) and q2.trans_amt_median == pytest.approx(25.0)
    q3 = _one(analytics.unopened_amount_stats(r, o))
    assert q3.trans_amt_avg == pytest.approx(50.005) and q3.trans_amt_median == pytest.approx(50.005)
    brands = [tuple(x) for x in analytics.brand_interactions(r, o).collect()]
    assert brands == [("b1", 5), ("b2", 1), ("b3", 1)]
    domains = dict(tuple(x) for x in analytics.domain_interactions(r, o).collect())
    assert domains == {"example.com": 3, "example.org": 2, "": 1, None: 1}


def test_null_receipt_id_variant(spark):
    # One made-up open whose receipt link is missing.
    lines = OPEN_LINES + [("o9", "2021-03-04 19:00:00", None, "{}", "open_events_1.csv")]
    r, o = _tables(spark, lines)
    assert _one(analytics.avg_opens_per_opened_receipt(o)).avg_opens == pytest.approx(1.5)
    q3 = _one(analytics.unopened_amount_stats(r, o))
    assert q3.trans_amt_avg is None and q3.trans_amt_median is None
    assert matching.unopened_receipts(r, o).count() == 0
    assert matching.unopened_receipts_plain(r, o).count() == 3
    assert _one(analytics.avg_opens_per_receipt(r, o)).avg_opens == pytest.approx(1.0)


def test_no_opens_variant(spark):
    r, o = _tables(spark, [])
    assert _one(analytics.avg_opens_per_receipt(r, o)).avg_opens == pytest.approx(0.0)
    assert _one(analytics.avg_opens_per_opened_receipt(o)).avg_opens is None
    q2 = _one(analytics.opened_amount_stats(r, o))
    assert q2.trans_amt_avg is None and q2.trans_amt_median is None
    q3 = _one(analytics.unopened_amount_stats(r, o))
    assert q3.trans_amt_avg == pytest.approx(226.251667, abs=1e-6)
    assert q3.trans_amt_median == pytest.approx(35.0)
    assert analytics.brand_interactions(r, o).count() == 0
    assert matching.unopened_receipts(r, o).count() == r.count()


def test_laws_between_answers(spark):
    r, o = _tables(spark)
    pairs = matching.opens_with_receipt(o, r).count()
    assert sum(x.interactions for x in analytics.brand_interactions(r, o).collect()) == pairs
    assert sum(x.interactions for x in analytics.domain_interactions(r, o).collect()) == pairs
    assert matching.orphan_opens(o, r).count() + pairs == o.count()
    opened = matching.opened_receipts(r, o).count()
    assert opened + matching.unopened_receipts_plain(r, o).count() == r.count()
    eng = analytics.brand_engagement(r, o).collect()
    assert sum(x.opens for x in eng) == pairs and sum(x.opened_receipts for x in eng) == opened
    hist = analytics.open_count_histogram(r, o).collect()
    assert sum(x.receipts for x in hist) == r.count()


def test_time_and_calendar(spark):
    r, o = _tables(spark)
    first = {x.id: x for x in analytics.time_to_first_open(r, o).collect()}
    assert first["r1"].seconds_to_first_open == pytest.approx(2 * 86400 + 7200)
    early = analytics.opens_before_receipt(r, o).collect()
    assert early == []
    days = {str(x.day): (x.receipts, x.opens) for x in analytics.daily_receipts_and_opens(r, o).collect()}
    assert days["2021-03-04"] == (0, 8)
    weeks = {(x.brand_id, str(x.week_start)): x.interactions for x in analytics.weekly_brand_interactions(r, o).collect()}
    assert weeks[("b1", "2021-03-01")] == 5


def test_joins_on_a_receipt_with_most_opens(spark):
    # Made-up feed: one receipt carries 900 of 1,000 opens.
    lines = [(f"o{i}", "2021-03-04 12:00:00", "r1" if i % 10 else f"x{i}", "{}", "f") for i in range(1000)]
    r, o = _tables(spark, lines)
    assert matching.opens_with_receipt(o, r).count() == 900
    assert matching.orphan_opens(o, r).count() == 100


def test_domains_and_brands_by_hand(spark):
    r, o = _tables(spark)
    r = r.replace("Bo Li <bo@example.org>", "BO@Example.COM ", "email_address")
    folded = dict(map(tuple, analytics.domain_interactions(r, o, folded=True).collect()))
    assert folded == {"example.com": 5, "": 1, None: 1}
    pairs = {(x.brand_id, x.email_domain): x.interactions for x in analytics.brand_domain_interactions(r, o).collect()}
    assert pairs == {("b1", "example.com"): 3, ("b1", "Example.COM "): 2, ("b2", ""): 1, ("b3", None): 1}
    by_domain = {x.email_domain: (x.receipts, x.opened_receipts, x.opens) for x in analytics.domain_engagement(r, o).collect()}
    assert by_domain["example.com"] == (2, 1, 3)
    assert by_domain[None] == (2, 1, 1)


def test_opens_within_a_minute_of_another(spark):
    # Made-up opens: a pair across a minute's edge, exactly 60 s and 60.5 s apart, alone, undated.
    times = {
        "r1": ["10:00:59", "10:01:01", "10:02:01", "10:03:01.5", "garbage"],
        "r2": ["11:00:00", "11:05:00"],
        "r3": ["12:00:00", "12:00:00"],
        "r99": ["12:00:00", "12:00:00"],
    }
    lines = [(f"{r}-{i}", f"2021-03-04 {t}", r, None, "f") for r, ts in times.items() for i, t in enumerate(ts)]
    receipts, opens = _tables(spark, lines)
    got = {x.receipt_id: tuple(x)[1:] for x in analytics.duplicate_open_rate(receipts, opens).collect()}
    assert got == {"r1": (5, 3, 0.6), "r2": (2, 0, 0.0), "r3": (2, 2, 1.0)}


def test_engagement_trend_by_week_sent(spark):
    r, o = _tables(spark)
    got = {(x.brand_id, str(x.week_start)): tuple(x)[2:] for x in analytics.brand_engagement_trend(r, o).collect()}
    assert got == {
        ("b1", "2021-03-01"): (2, 2, 1.0),
        ("b2", "2021-03-01"): (2, 1, 0.5),
        ("b3", "2021-03-01"): (3, 1, pytest.approx(1 / 3)),
    }
