"""Re-issue delays and amount changes per brand against plain Python."""

from __future__ import annotations

from collections import defaultdict
from statistics import median

from pytest import approx

from receiptlens.plans import jobs


def test_every_brand_of_a_table(spark, data_root):
    folder = str(data_root / "sf0.01")
    versions = defaultdict(list)
    for r in jobs.rank_versions(spark, folder).where("id is not null and date is not null").collect():
        versions[r["id"]].append(r)
    brands = defaultdict(lambda: (set(), [], []))
    for id_, rows in versions.items():
        rows.sort(key=lambda r: r["row_num"])
        first, newest = rows[-1], {}
        for r in rows:
            newest.setdefault(r["date"], r)
        ids, delays, changes = brands[rows[0]["brand_id"]]
        for date, r in newest.items():
            if date > first["date"]:
                ids.add(id_)
                delays.append((date - first["date"]).total_seconds())
                if r["trans_amt"] is not None and first["trans_amt"] is not None:
                    changes.append(float(r["trans_amt"] - first["trans_amt"]))
    expected = {
        brand: (len(ids), len(d), median(d), max(d), sum(x > 0 for x in c), sum(x < 0 for x in c), median(c) if c else None)
        for brand, (ids, d, c) in brands.items()
        if ids
    }
    got = {r["brand_id"]: tuple(r)[1:] for r in jobs.resend_delay(spark, folder).collect()}
    assert got.keys() == expected.keys() and len(got) > 20
    for brand, row in expected.items():
        assert got[brand] == tuple(None if x is None else approx(x, abs=1e-6) for x in row), brand
