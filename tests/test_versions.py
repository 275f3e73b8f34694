"""Version ranking: golden rows, multiset laws and the hot-key path."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from golden import opens_raw, receipts_raw
from receiptlens.operators import versions
from receiptlens.operators.versions import (
    current_rows,
    latest_per_key,
    rank_versions,
    superseded_rows,
)
from receiptlens.sources.feeds import OPENS, RECEIPTS, clean


def _ranked(spark, **kw):
    return rank_versions(clean(receipts_raw(spark), RECEIPTS, keep_file=False), RECEIPTS, **kw)


def test_current_and_history_golden(spark):
    ranked = _ranked(spark)
    current = {r.id: r for r in current_rows(ranked).collect()}
    assert len(current) == 7
    assert current["r1"].trans_amt == Decimal("20.00")
    assert current["r1"].date == dt.datetime(2021, 3, 2, 9)
    hist = sorted((r.id, str(r.trans_amt), r.row_num) for r in superseded_rows(ranked).collect())
    assert hist == [("r1", "10.00", 1), ("r1", "5.00", 2)]


def test_latest_per_key_matches_rank_zero(spark):
    cleaned = clean(receipts_raw(spark), RECEIPTS, keep_file=False)
    a = sorted(map(tuple, latest_per_key(cleaned, RECEIPTS).collect()))
    b = sorted(map(tuple, current_rows(rank_versions(cleaned, RECEIPTS)).collect()))
    assert a == b


def test_open_history_golden(spark):
    ranked = rank_versions(clean(opens_raw(spark), OPENS, keep_file=False), OPENS)
    current = {r.id: r.receipt_id for r in current_rows(ranked).collect()}
    assert len(current) == 8 and current["o1"] == "r1"
    hist = [(r.id, r.receipt_id, r.row_num) for r in superseded_rows(ranked).collect()]
    assert hist == [("o1", "r4", 1)]


def _random_feed(spark, n=400, seed=3):
    """Made-up versions: a hot id, NULL ids and dates, exact repeats and ties."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice(["hot"] * 6 + [None] + [f"k{j}" for j in range(30)])
        day = rnd.choice([None, 1, 2, 2, 3])
        date = None if day is None else f"2021-03-0{day} 10:00:00"
        brand = rnd.choice([None, "a", "b", "B"])
        amt = rnd.choice([None, "1.00", "2.00", "2.001"])
        rows.append((key, date, brand, amt, rnd.choice([None, "x@y.test"]), "f.csv"))
        if rnd.random() < 0.1:
            rows.append(rows[-1])
    return spark.createDataFrame(rows, RECEIPTS.raw_schema())


def _check_laws(ranked, cleaned):
    rows = ranked.collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r.id, []).append(r)
    for key, group in by_key.items():
        assert sorted(r.row_num for r in group) == list(range(len(group)))
        ordered = sorted(group, key=lambda r: r.row_num)
        for a, b in zip(ordered, ordered[1:]):
            ka = (a.date is not None, a.date, a.brand_id is not None, a.brand_id, a.trans_amt is not None, a.trans_amt)
            kb = (b.date is not None, b.date, b.brand_id is not None, b.brand_id, b.trans_amt is not None, b.trans_amt)
            assert ka >= kb
    without_rank = Counter(tuple(r)[:-1] for r in rows)
    assert without_rank == Counter(tuple(r) for r in cleaned.collect())


def test_laws(spark):
    cleaned = clean(_random_feed(spark), RECEIPTS, keep_file=False)
    _check_laws(rank_versions(cleaned, RECEIPTS), cleaned)


def test_every_row_is_ranked_whatever_the_row_order(spark):
    cleaned = clean(_random_feed(spark, n=3000), RECEIPTS, keep_file=False)
    want = Counter(map(tuple, rank_versions(cleaned, RECEIPTS).collect()))
    for _ in range(3):
        shuffled = cleaned.repartition(6, F.rand())  # another order every time it is read
        ranked = rank_versions(shuffled, RECEIPTS)
        _check_laws(ranked, cleaned)
        assert Counter(map(tuple, ranked.collect())) == want


def test_ranking_ignores_partitioning(spark):
    cleaned = clean(_random_feed(spark, seed=9), RECEIPTS, keep_file=False)
    a = Counter(map(tuple, rank_versions(cleaned.repartition(1), RECEIPTS).collect()))
    b = Counter(map(tuple, rank_versions(cleaned.repartition(7, "brand_id"), RECEIPTS).collect()))
    assert a == b


def test_a_hot_id_without_dates_is_ranked_in_parts(spark):
    """300,000 versions of one id: exact ranks, and no part holds more than a share of them."""
    lines = spark.range(300_000).select(
        F.when(F.col("id") % 1000 == 0, F.col("id").cast("string")).otherwise("hot").alias("id"),
        F.when(F.col("id") % 3 == 0, F.timestamp_micros(F.col("id") % 700)).alias("date"),
        F.when(F.col("id") % 7 > 0, F.concat(F.lit("b"), F.col("id") % 11)).alias("brand_id"),
        (F.xxhash64("id") % 9_999_999 / 100).cast("decimal(10,2)").alias("trans_amt"),
        F.when(F.col("id") % 2 == 0, "a@x.test").alias("email_address"),
    )
    keyed = lines.withColumn("_key", F.col("id")).withColumn("_hour", F.col("date").isNull())
    parts = versions._in_parts(keyed, ("date", "brand_id", "trans_amt")).groupBy("_key", "_hour", "_part").count()
    sizes = [r["count"] for r in parts.where("_key = 'hot'").collect()]
    assert len(sizes) > 10 and max(sizes) < 100_000 and parts.where("_key <> 'hot' and _part > 0").count() == 0
    order = Window.partitionBy("id").orderBy(*RECEIPTS.version_order())
    plain = lines.withColumn("row_num", F.row_number().over(order) - 1)
    ranked = rank_versions(lines, RECEIPTS)
    assert ranked.count() == 300_000
    assert ranked.exceptAll(plain).isEmpty()


def test_rows_of_ordinary_ids_move_once(spark):
    """Without a hot id, one shuffle of the rows is left once ids are counted."""
    ranked = rank_versions(clean(_random_feed(spark), RECEIPTS, keep_file=False), RECEIPTS)
    ranked.collect()
    final = ranked._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("Exchange hashpartitioning") == 1
