"""Exact percentiles against a brute-force computation; approximate ones within rank error."""

from __future__ import annotations

import random
from decimal import Decimal

import numpy as np
import pytest

from receiptlens.operators.quantiles import approx_percentiles, exact_percentile


def _data(spark, seed=5):
    rnd = random.Random(seed)
    rows = []
    for _ in range(3000):
        g = rnd.choice(["hot"] * 10 + ["a", "b", None])
        v = None if rnd.random() < 0.05 else Decimal(rnd.choice([rnd.randint(0, 10**9), rnd.randint(0, 500), 70000])) / 100
        rows.append((g, v))
    rows.append(("single", Decimal("3.21")))
    rows.append(("nulls", None))
    return rows, spark.createDataFrame(rows, "g string, v decimal(10,2)")


@pytest.mark.parametrize("q", [0.5, 0.25, 0.99])
def test_exact_percentile_matches_numpy(spark, q):
    rows, df = _data(spark)
    got = {r.g: (r.n, r.percentile) for r in exact_percentile(df, "v", q, group_by=["g"], bucket_bits=8).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(float(v))
    assert set(got) == set(groups)
    for g, vals in groups.items():
        n, p = got[g]
        assert n == len(vals)
        assert p == pytest.approx(float(np.percentile(vals, q * 100, method="linear")), abs=1e-6)


def test_global_median(spark):
    rows, df = _data(spark)
    vals = [float(v) for _, v in rows if v is not None]
    (r,) = exact_percentile(df, "v", 0.5).collect()
    assert r.n == len(vals) and r.percentile == pytest.approx(float(np.median(vals)))


def test_approx_within_rank_error(spark):
    rows, df = _data(spark)
    out = approx_percentiles(df, "v", [0.25, 0.5, 0.99], group_by=["g"], accuracy=1000).collect()
    for r in out:
        vals = sorted(float(v) for g, v in rows if g == r.g and v is not None)
        n = len(vals)
        assert r.n == n
        for q, est in zip([0.25, 0.5, 0.99], [r.p0, r.p1, r.p2]):
            lo = sum(1 for x in vals if x < est) + 1
            hi = sum(1 for x in vals if x <= est)
            assert est in vals
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
