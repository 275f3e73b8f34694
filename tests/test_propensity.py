"""The propensity model learns a planted signal and scores every receipt."""

from __future__ import annotations

import random

from receiptlens.operators.versions import latest_per_key
from receiptlens.plans.propensity import train_propensity
from receiptlens.sources.feeds import OPENS, RECEIPTS, clean


def test_learns_planted_signal(spark):
    # Made-up receipts: brand "hi" and small amounts are opened far more often.
    rnd = random.Random(11)
    receipts, opens = [], []
    for i in range(3000):
        brand = rnd.choice(["hi", "lo", "mid"])
        amount = rnd.choice([5, 10, 500, 900])
        p = {"hi": 0.8, "mid": 0.4, "lo": 0.1}[brand] * (1.0 if amount < 100 else 0.5)
        receipts.append((f"r{i}", f"2021-03-0{1 + i % 9} 1{i % 10}:00:00", brand, str(amount), f"u{i}@d{i % 5}.test", "f"))
        if rnd.random() < p:
            opens.append((f"o{i}", "2021-03-10 10:00:00", f"r{i}", "{}", "f"))
    r = latest_per_key(clean(spark.createDataFrame(receipts, RECEIPTS.raw_schema()), RECEIPTS, keep_file=False), RECEIPTS)
    o = latest_per_key(clean(spark.createDataFrame(opens, OPENS.raw_schema()), OPENS, keep_file=False), OPENS)
    fitted = train_propensity(r, o)
    assert fitted.held_out_auc() > 0.7
    scored = fitted.scored
    assert scored.count() == 3000
    assert scored.where("open_probability < 0 or open_probability > 1").count() == 0
