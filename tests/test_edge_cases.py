"""Values and files that look right at a glance and are not, and the reverse."""

from __future__ import annotations

import datetime as dt
import io
import random
import zipfile

import pytest

from golden import OPEN_LINES, opens_raw, receipts_raw
from receiptlens.functions.addresses import extract_address
from receiptlens.functions.timestamps import normalize_timestamp
from receiptlens.operators.versions import rank_versions, superseded_rows
from receiptlens.plans import jobs, quality
from receiptlens.sources.feeds import FILE_COLUMN, RECEIPTS, clean


def _each(spark, values, column):
    return [r[0] for r in spark.createDataFrame([(v,) for v in values], "v string").select(column("v")).collect()]


def test_address_before_a_control_code(spark):
    values = ["a@b.com\x01", "a@b.com\n", "x <a@b.com>\x02y", "a@b.com\x01c@d.com"]
    assert _each(spark, values, extract_address) == ["a@b.com", "a@b.com", "x <a@b.com>", "a@b.com"]


def test_dates_end_where_they_end(spark):
    good = "2021-03-01 10:00:00"
    values = [good, good + "\n", good + " ", "Mon Mar 1 10:00:00 2021\n", "2021-03-01T10:00:00+02:00\n"]
    assert [v is not None for v in _each(spark, values, normalize_timestamp)] == [True, False, False, False, False]


def test_snapshot_instant_is_utc(spark):
    lines = [("r", "2021-07-01 00:00:00", "b", "1", None, "f"), ("r", "2021-07-01 00:00:01", "b", "2", None, "f")]
    cleaned = clean(receipts_raw(spark, lines), RECEIPTS, keep_file=False)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = quality.snapshot_as_of(cleaned, "2021-07-01 00:00:00").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [float(r.trans_amt) for r in rows] == [1.0]


def _archive(spark, member):
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        z.writestr("receipt_events_1.csv", member)
    return spark.createDataFrame([("a.zip", packed.getvalue())], "archive_name string, content binary")


def test_late_lines_by_comparing_all_pairs(spark):
    rng = random.Random(5)
    lines = []
    for i in range(300):
        day, hour = rng.choice(["01", "02"]), rng.choice(["10", "11"])
        date = rng.choice([None, f"2021-03-{day} {hour}:{rng.randint(0, 3):02}:00"])
        lines.append((rng.choice(["hot", "hot", "a", None]), date, "b", "1", None, f"f{rng.randint(0, 5)}"))
    rows = clean(receipts_raw(spark, lines), RECEIPTS)
    known = [r for r in rows.collect() if r.id and r.date]
    want = []
    for r in known:
        newer = [x[FILE_COLUMN] for x in known if x.id == r.id and x.date > r.date and x[FILE_COLUMN] < r[FILE_COLUMN]]
        if newer:
            want.append((r.id, r.date, r[FILE_COLUMN], min(newer)))
    assert want and sorted(map(tuple, quality.late_versions(rows).collect())) == sorted(want)


def test_file_quality_tells_null_from_empty(spark):
    lines = [("1", None, "b", "", None, "f"), ("1", None, "b", None, "", "f"), ("1", None, "b", None, "", "f")]
    got = quality.feed_quality_by_file(receipts_raw(spark, lines), opens_raw(spark)).where("feed = 'receipt'").first()
    assert (got.rows, got.repeated_lines, got.distinct_ids, got.null_dates) == (3, 1, 1, 3)


def test_outcomes_of_cleaning(spark):
    got = {tuple(r)[:3]: r.rows for r in quality.parse_outcomes(receipts_raw(spark), opens_raw(spark)).collect()}
    assert got[("receipt", "date", "lost")] == 1 and got[("receipt", "date", "kept")] == 8
    assert got[("receipt", "trans_amt", "lost")] == 1
    assert got[("receipt", "email_address", "null")] == 2 and got[("receipt", "email_address", "lost")] == 1
    assert got[("open", "date", "kept")] == len(OPEN_LINES)


@pytest.fixture()
def golden_tables(spark, scratch):
    receipts_raw(spark).write.parquet(f"{scratch}/receipt_feed.parquet")
    opens_raw(spark).write.parquet(f"{scratch}/open_feed.parquet")
    return scratch


def test_jobs_over_stored_feeds(spark, golden_tables):
    current = {r.id: (r.date, r.trans_amt) for r in jobs.table_roundtrip(spark, golden_tables).collect()}
    assert len(current) == 7 and current["r1"][0] == dt.datetime(2021, 3, 2, 9)
    typed = {r.id: (r.date, r.trans_amt) for r in jobs.typed_table_write(spark, golden_tables).collect()}
    assert typed == current
    report = jobs.engagement_report(spark, golden_tables)
    values = {r[0]: r[-1] for r in report.collect()}
    assert any(v == pytest.approx(1.6) for v in values.values()) and any(v == pytest.approx(314.375) for v in values.values())
