"""Job entry points over a folder of feed tables.

Each job takes a SparkSession and the folder holding the feed tables
(``receipt_feed``, ``open_feed``, ``feed_archives`` as Parquet: one row per
delivered CSV line, with its file name) and returns a lazy DataFrame.  Jobs
that store tables write them under the session's shared folder.

``R`` and ``O`` below are the current receipts and opens tables, computed as
the loads compute them (clean, then keep each id's newest version).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.operators import matching
from receiptlens.operators.constraints import (
    all_violations,
    check_json as _check_json,
    check_length as _check_length,
    check_required as _check_required,
    constraint_counts,
    tables_of,
)
from receiptlens.operators.versions import (
    current_rows,
    latest_per_key as _latest,
    rank_versions as _rank,
    superseded_rows as _superseded,
)
from receiptlens.plans import analytics, audience, erasure, quality, recipients, summaries
from receiptlens.plans.loading import quarantine_receipts, typed_receipt_tables, write_ranked
from receiptlens.plans.propensity import score_receipts
from receiptlens.sources.archives import archived_feed, scan_archives
from receiptlens.sources.feeds import OPENS, RECEIPTS, clean, read_feed_table
from receiptlens.sources.storage import TableStore, shared_dir

#: Year whose months, quarters and whole are reported unless periods are given.
REPORT_YEAR = 2021
#: Receipts in a row that a recipient left unread when their data are erased by default.
UNREAD_LIMIT = 5
#: Instant used by the snapshot job unless another is given.
SNAPSHOT_INSTANT = "2021-07-01 00:00:00"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def receipt_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed_table(spark, table_path(tables_dir, "receipt_feed"), RECEIPTS)


def open_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed_table(spark, table_path(tables_dir, "open_feed"), OPENS)


def feed_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "feed_archives"))


#: Receipt columns for answers that never read the recipient address.
NO_ADDRESS = ["id", "date", "brand_id", "trans_amt"]
#: Open columns for every answer: the payload is only loaded and checked.
NO_PAYLOAD = ["id", "date", "receipt_id"]


def current_receipts(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """R: newest version of every receipt id (optionally only some columns)."""
    cleaned = clean(receipt_feed(spark, tables_dir), RECEIPTS, keep_file=False)
    return _latest(cleaned, RECEIPTS, columns)


def current_opens(spark: SparkSession, tables_dir: str, columns: list[str] | None = NO_PAYLOAD) -> DataFrame:
    """O: newest version of every open id, by default without the payload."""
    cleaned = clean(open_feed(spark, tables_dir), OPENS, keep_file=False)
    return _latest(cleaned, OPENS, columns)


def run_store(spark: SparkSession, job: str) -> TableStore:
    """A fresh table folder for one run of a job, under the shared folder."""
    return TableStore(f"{shared_dir(spark)}/receiptlens/{job}-{uuid.uuid4().hex[:12]}")


def _both(spark, tables_dir, addresses: bool = True):
    columns = None if addresses else NO_ADDRESS
    return current_receipts(spark, tables_dir, columns), current_opens(spark, tables_dir)


# ---------------------------------------------------------------- cleaning


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.normalized_timestamps(receipt_feed(spark, tables_dir), open_feed(spark, tables_dir))


def normalize_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.normalized_amounts(receipt_feed(spark, tables_dir))


def extract_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.extracted_addresses(receipt_feed(spark, tables_dir))


def email_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.address_domains(receipt_feed(spark, tables_dir))


def clean_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean(receipt_feed(spark, tables_dir), RECEIPTS)


def clean_opens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean(open_feed(spark, tables_dir), OPENS)


def parse_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.parse_outcomes(receipt_feed(spark, tables_dir), open_feed(spark, tables_dir))


def feed_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.feed_quality_by_file(receipt_feed(spark, tables_dir), open_feed(spark, tables_dir))


def zip_feed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_archives(feed_archives(spark, tables_dir))


# ---------------------------------------------------------------- versions


def rank_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rank(clean(receipt_feed(spark, tables_dir), RECEIPTS, keep_file=False), RECEIPTS)


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_receipts(spark, tables_dir)


def superseded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _superseded(rank_versions(spark, tables_dir))


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_count(receipt_feed(spark, tables_dir), open_feed(spark, tables_dir))


def version_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.version_depth(receipt_feed(spark, tables_dir), open_feed(spark, tables_dir))


def repeated_receipt_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_lines(receipt_feed(spark, tables_dir), RECEIPTS)


def amount_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.amount_corrections(rank_versions(spark, tables_dir))


def snapshot_as_of(spark: SparkSession, tables_dir: str, instant: str = SNAPSHOT_INSTANT) -> DataFrame:
    return quality.snapshot_as_of(clean(receipt_feed(spark, tables_dir), RECEIPTS), instant)


def late_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_versions(clean(receipt_feed(spark, tables_dir), RECEIPTS))


# ---------------------------------------------------------------- constraints


def _checked_tables(spark, tables_dir):
    tables = []
    for spec, feed in ((RECEIPTS, receipt_feed), (OPENS, open_feed)):
        ranked = _rank(clean(feed(spark, tables_dir), spec, keep_file=False), spec)
        tables += tables_of(spec, current_rows(ranked), _superseded(ranked))
    return tables


def check_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check_required(_checked_tables(spark, tables_dir))


def check_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check_length(_checked_tables(spark, tables_dir))


def check_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranked = _rank(clean(open_feed(spark, tables_dir), OPENS, keep_file=False), OPENS)
    return _check_json(tables_of(OPENS, current_rows(ranked), _superseded(ranked)))


def constraint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return constraint_counts(spark, _checked_tables(spark, tables_dir))


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_violations(_checked_tables(spark, tables_dir))


def quarantine_bad_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = run_store(spark, "quarantine")
    return quarantine_receipts(spark, receipt_feed(spark, tables_dir), store)


def history_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt history as stored by a load (superseded rows with row_num)."""
    store = run_store(spark, "history")
    ranked = _rank(clean(receipt_feed(spark, tables_dir), RECEIPTS, keep_file=False), RECEIPTS)
    write_ranked(spark, ranked, RECEIPTS, store)
    return store.read(spark, RECEIPTS.history_table)


# ---------------------------------------------------------------- matching


def opens_with_receipt(spark: SparkSession, tables_dir: str) -> DataFrame:
    r, o = _both(spark, tables_dir)
    return matching.opens_with_receipt(o, r)


def orphan_opens(spark: SparkSession, tables_dir: str) -> DataFrame:
    r, o = _both(spark, tables_dir)
    return matching.orphan_opens(o, r)


def opened_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    r, o = _both(spark, tables_dir)
    return matching.opened_receipts(r, o)


def unopened_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    r, o = _both(spark, tables_dir)
    return matching.unopened_receipts(r, o)


def unopened_receipts_plain(spark: SparkSession, tables_dir: str) -> DataFrame:
    r, o = _both(spark, tables_dir)
    return matching.unopened_receipts_plain(r, o)


def distinct_opened_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.distinct_opened_ids(current_opens(spark, tables_dir))


# ---------------------------------------------------------------- analytics


def open_count_per_receipt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.open_count_per_receipt(*_both(spark, tables_dir, addresses=False))


def open_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.open_count_histogram(*_both(spark, tables_dir, addresses=False))


def avg_opens_per_receipt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.avg_opens_per_receipt(*_both(spark, tables_dir, addresses=False))


def avg_opens_per_opened_receipt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.avg_opens_per_opened_receipt(current_opens(spark, tables_dir))


def opened_amount_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.opened_amount_stats(*_both(spark, tables_dir, addresses=False))


def unopened_amount_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.unopened_amount_stats(*_both(spark, tables_dir, addresses=False))


def amount_stats_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.amount_stats_by_brand(*_both(spark, tables_dir, addresses=False))


def brand_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.brand_interactions(*_both(spark, tables_dir, addresses=False))


def domain_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.domain_interactions(*_both(spark, tables_dir))


def domain_interactions_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.domain_interactions(*_both(spark, tables_dir), folded=True)


def brand_domain_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.brand_domain_interactions(*_both(spark, tables_dir))


def weekly_brand_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.weekly_brand_interactions(*_both(spark, tables_dir, addresses=False))


def brand_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.brand_engagement(*_both(spark, tables_dir, addresses=False))


def domain_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.domain_engagement(*_both(spark, tables_dir))


def time_to_first_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.time_to_first_open(*_both(spark, tables_dir, addresses=False))


def opens_before_receipt(spark: SparkSession, tables_dir: str) -> DataFrame:
    r, o = _both(spark, tables_dir, addresses=False)
    return analytics.opens_before_receipt(r, o)


def daily_receipts_and_opens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.daily_receipts_and_opens(*_both(spark, tables_dir, addresses=False))


def approx_amount_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_amount_median(*_both(spark, tables_dir, addresses=False))


def approx_amount_quantiles_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_amount_quantiles_by_brand(current_receipts(spark, tables_dir, NO_ADDRESS))


def approx_distinct_opened(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_distinct_opened(*_both(spark, tables_dir, addresses=False))


def approx_top_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_top_domains(*_both(spark, tables_dir))


def engagement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six engagement answers; the two rankings are written as tables.

    The current tables are written once to the run's folder and every answer
    reads them from there, as the questions are asked of loaded tables.
    """
    store = run_store(spark, "report")
    current_r, current_o = _both(spark, tables_dir)
    store.replace(current_r, RECEIPTS.family)
    store.replace(current_o, OPENS.family)
    r, o = store.read(spark, RECEIPTS.family), store.read(spark, OPENS.family)
    store.replace(analytics.brand_interactions(r, o), "brand_interactions")
    store.replace(analytics.domain_interactions(r, o), "domain_interactions")
    return analytics.engagement_metrics(r, o)


def table_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a stored table with the current receipts and read it back."""
    store = run_store(spark, "roundtrip")
    store.replace(current_receipts(spark, tables_dir), RECEIPTS.family)
    return store.read(spark, RECEIPTS.family)



def typed_table_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt tables written into typed catalog tables; current read back.

    The target is written twice, as a nightly job would: the first run creates it, the
    second keeps its definition and replaces the rows.  Values that the types reject are
    stored beside it as ``receipt_events_rejected``.  The run's catalog entries are
    dropped at the end; its files stay.
    """
    store = run_store(spark, "typed")
    ranked = _rank(clean(receipt_feed(spark, tables_dir), RECEIPTS, keep_file=False), RECEIPTS)
    write_ranked(spark, ranked, RECEIPTS, store)
    current, history = store.read(spark, RECEIPTS.family), store.read(spark, RECEIPTS.history_table)
    prefix = f"typed_{uuid.uuid4().hex[:12]}_"
    for _ in range(2):
        _, rejected = typed_receipt_tables(spark, current, history, f"{store.root}/typed", prefix)
    store.replace(rejected, "receipt_events_rejected")
    for table in (RECEIPTS.family, RECEIPTS.history_table):
        spark.sql(f"DROP TABLE {prefix}{table}")
    return spark.read.parquet(f"{store.root}/typed/{RECEIPTS.family}")


def open_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current receipt scored with its learned chance of being opened."""
    return score_receipts(*_both(spark, tables_dir))


def open_funnel_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily receipts and how many were first opened within 1, 7 and 30 days."""
    return analytics.open_funnel_by_day(*_both(spark, tables_dir, addresses=False))


def duplicate_open_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each receipt's opens that came within a minute of another one."""
    return analytics.duplicate_open_rate(*_both(spark, tables_dir, addresses=False))


def brand_engagement_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open rate per brand and week in which its receipts were sent."""
    return analytics.brand_engagement_trend(*_both(spark, tables_dir, addresses=False))


def classify_opens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current opens made by mail scanners or prefetching programs, and by people."""
    return recipients.classify_opens(current_opens(spark, tables_dir, columns=None))


def recipient_unread_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each recipient's latest receipts in a row went unread."""
    return recipients.unread_streaks(*_both(spark, tables_dir))


def repair_open_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The receipts that orphan opens with damaged receipt ids meant."""
    r, o = _both(spark, tables_dir, addresses=False)
    return recipients.repair_links(o, r)


def engagement_by_period(
    spark: SparkSession, tables_dir: str, periods: list[summaries.Period] | None = None
) -> DataFrame:
    """Opened receipts and median amounts per period, answered from stored daily summaries."""
    store = run_store(spark, "summaries")
    store.replace(summaries.daily_summaries(*_both(spark, tables_dir, addresses=False)), "daily_summaries")
    stored = store.read(spark, "daily_summaries")
    return summaries.engagement_by_period(stored, periods or summaries.calendar_periods(REPORT_YEAR))


def resend_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late each brand re-issues receipts, and how their amounts move."""
    return quality.resend_delay(rank_versions(spark, tables_dir))


def misread_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines whose amount the digits-and-dots rule gets wrong."""
    return quality.misread_amounts(receipt_feed(spark, tables_dir))


def unseen_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts whose readers know only an amount that was corrected later."""
    versions = clean(receipt_feed(spark, tables_dir), RECEIPTS, keep_file=False)
    return audience.unseen_corrections(versions, current_opens(spark, tables_dir))


def reader_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many recipients still open receipts months after their first open."""
    return audience.reader_retention(*_both(spark, tables_dir))


def brand_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands that share more customers than chance would give."""
    return audience.brand_affinity(current_receipts(spark, tables_dir))


def erase_recipients(spark: SparkSession, tables_dir: str, listed: DataFrame | None = None) -> DataFrame:
    """Erase recipients (column ``recipient``) from feeds, archives and tables; report what went.

    By default those are erased who left their latest ``UNREAD_LIMIT`` receipts unread.
    """
    if listed is None:
        streaks = recipient_unread_streaks(spark, tables_dir)
        listed = streaks.where(F.col("unread_streak") >= UNREAD_LIMIT).select("recipient")
    archives = feed_archives(spark, tables_dir)
    receipts, opens = (
        feed(spark, tables_dir).unionByName(archived_feed(archives, spec))
        for feed, spec in ((receipt_feed, RECEIPTS), (open_feed, OPENS))
    )
    return erasure.erase_recipients(spark, receipts, opens, listed, run_store(spark, "erasure"))
