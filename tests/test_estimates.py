"""Estimates on the sf0.01 feeds stay within their stated error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from receiptlens.operators import matching
from receiptlens.plans import analytics, jobs


@pytest.fixture(scope="module")
def tables(spark, data_root):
    sf = str(data_root / "sf0.01")
    return jobs.current_receipts(spark, sf), jobs.current_opens(spark, sf)


def _within(values: list[float], est: float, q: float, err: float) -> bool:
    """``est`` is one of the values and a rank it spans is within err*n of the target.

    Ranks are whole numbers, so the target is the rank ceil(q*n) (at least 1):
    for small n, q*n itself can lie further than err*n from every rank.
    """
    n = len(values)
    lo, hi = bisect_left(values, est) + 1, bisect_right(values, est)
    target = max(1, math.ceil(q * n))
    return lo <= hi and lo - err * n <= target <= hi + err * n


def test_approx_median_rank_error(tables):
    r, o = tables
    opened = {x.id for x in matching.opened_receipts(r, o).select("id").collect()}
    amounts = defaultdict(list)
    for x in r.select("id", "trans_amt").collect():
        if x.trans_amt is not None:
            amounts[x.id in opened].append(float(x.trans_amt))
    for row in analytics.approx_amount_median(r, o).collect():
        vals = sorted(amounts[row.opened])
        assert row.n == len(vals)
        assert _within(vals, row.trans_amt_median, 0.5, 0.001)


def test_approx_quantiles_by_brand_rank_error(tables):
    r, _ = tables
    amounts = defaultdict(list)
    for x in r.select("brand_id", "trans_amt").collect():
        if x.trans_amt is not None:
            amounts[x.brand_id].append(float(x.trans_amt))
    rows = analytics.approx_amount_quantiles_by_brand(r).collect()
    assert len(rows) == len(amounts)
    for row in rows:
        vals = sorted(amounts[row.brand_id])
        assert row.n == len(vals)
        ests = [row.p25, row.p50, row.p75, row.p99]
        assert ests == sorted(ests)
        for q, est in zip([0.25, 0.5, 0.75, 0.99], ests):
            assert _within(vals, est, q, 0.01)


def test_distinct_estimates_within_five_percent(tables):
    r, o = tables
    (row,) = analytics.approx_distinct_opened(r, o).collect()
    exact_opened = matching.opened_receipts(r, o).count()
    exact_named = o.where("receipt_id is not null").select("receipt_id").distinct().count()
    assert abs(row.opened_receipts_est - exact_opened) <= 0.05 * exact_opened
    assert abs(row.named_ids_est - exact_named) <= 0.05 * exact_named


def test_top_domains_cover_the_heavy_ones(tables):
    r, o = tables
    exact = {x.email_domain: x.interactions for x in analytics.domain_interactions(r, o).collect()}
    total = sum(exact.values())
    got = {x.email_domain: x.interactions_est for x in analytics.approx_top_domains(r, o).collect()}
    for d, c in exact.items():
        if d is not None and c >= 0.01 * total:
            assert d in got
    for d, est in got.items():
        assert d is not None and exact[d] >= 0.005 * total
        assert abs(est - exact[d]) <= 0.001 * total
