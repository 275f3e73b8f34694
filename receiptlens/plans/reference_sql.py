"""Reference SQL (DuckDB) restating what the jobs return, for testing them.

Each constant is one DuckDB query over the feed tables registered as views
``receipt_feed`` and ``open_feed``.  The SQL re-derives everything from the
raw strings on its own terms (date and amount rules written as SQL, versions
ranked by a window), sharing no code with the Spark jobs.  Queries whose
answer depends on RFC 822 address extraction have no constant here: DuckDB's
regular expressions cannot express that grammar's matching rules.  Without
addresses, two versions tied on date, brand and amount are told apart by the
raw address; such ties never change the columns these queries return.
"""

from __future__ import annotations

# Accepted ISO rendering and ctime rendering (English names, any letter case).
_ISO = (
    r"\d{4}-\d{2}-\d{2}(?:[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?"
    r"(?:Z|[+-](?:0\d|1[0-7]):[0-5]\d|[+-]18:00)?)?"
)
_CTIME = (
    r"(?i)(?:mon|tue|wed|thu|fri|sat|sun|monday|tuesday|wednesday|thursday|friday|saturday|sunday) +"
    r"(?:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec|january|february|march|april|june|july"
    r"|august|september|october|november|december) +\d{1,2} +(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d +\d{4}"
)


def _date_sql(t: str) -> str:
    """DuckDB expression: UTC timestamp of trimmed raw date ``t``."""
    iso = f"""try(make_timestamp(
            CAST(substr({t}, 1, 4) AS INT), CAST(substr({t}, 6, 2) AS INT), CAST(substr({t}, 9, 2) AS INT),
            CASE WHEN length({t}) > 10 THEN CAST(substr({t}, 12, 2) AS INT) ELSE 0 END,
            CASE WHEN length({t}) > 10 THEN CAST(substr({t}, 15, 2) AS INT) ELSE 0 END,
            CASE WHEN substr({t}, 17, 1) = ':' THEN CAST(substr({t}, 18, 2) AS INT) ELSE 0 END))
          + to_microseconds(coalesce(CAST(nullif(rpad(regexp_extract({t}, '^.{{19}}\\.(\\d+)', 1), 6, '0'), '000000') AS BIGINT), 0))
          - to_minutes(CASE WHEN regexp_matches({t}, '[+-]\\d{{2}}:\\d{{2}}$') AND length({t}) > 16
                THEN (CASE WHEN substr({t}, -6, 1) = '-' THEN -1 ELSE 1 END)
                     * (CAST(substr({t}, -5, 2) AS INT) * 60 + CAST(substr({t}, -2, 2) AS INT))
                ELSE 0 END)"""
    parts = f"regexp_split_to_array({t}, ' +')"
    ctime = f"""try(make_timestamp(
            CAST({parts}[5] AS INT),
            CAST((instr('janfebmaraprmayjunjulaugsepoctnovdec', lower(substr({parts}[2], 1, 3))) + 2) // 3 AS INT),
            CAST({parts}[3] AS INT),
            CAST(substr({parts}[4], 1, 2) AS INT),
            CAST(substr({parts}[4], 4, 2) AS INT),
            CAST(substr({parts}[4], 7, 2) AS INT)))"""
    return f"""CASE WHEN regexp_full_match({t}, '{_ISO}') THEN {iso}
         WHEN regexp_full_match({t}, '{_CTIME}') THEN {ctime}
    END"""


def _amount_sql(a: str) -> str:
    """DuckDB expression: decimal(10,2) amount of raw string ``a``."""
    digits = f"regexp_replace({a}, '[^0-9.]', '', 'g')"
    return f"""CASE WHEN regexp_full_match({digits}, '[0-9]*\\.?[0-9]*') AND regexp_matches({digits}, '[0-9]')
         THEN TRY_CAST(TRY_CAST({digits} AS DECIMAL(38, 2)) AS DECIMAL(10, 2)) END"""


_CLEAN = f"""
rx AS (SELECT *, trim(date, ' ') AS t, row_number() OVER () AS k FROM receipt_feed),
rc AS (SELECT id, {_date_sql('t')} AS date, brand_id, {_amount_sql('trans_amt')} AS trans_amt,
              email_address AS raw_email, file_name, date AS raw_date, trans_amt AS raw_amt, k FROM rx),
ox AS (SELECT *, trim(date, ' ') AS t FROM open_feed),
oc AS (SELECT id, {_date_sql('t')} AS date, receipt_id, payload, file_name, date AS raw_date FROM ox),
rr AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY date DESC NULLS LAST,
              brand_id DESC NULLS LAST, trans_amt DESC NULLS LAST, raw_email DESC NULLS LAST) - 1 AS row_num
       FROM rc),
orr AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY date DESC NULLS LAST,
              receipt_id DESC NULLS LAST, payload DESC NULLS LAST) - 1 AS row_num FROM oc),
R AS (SELECT id, date, brand_id, trans_amt FROM rr WHERE row_num = 0),
O AS (SELECT id, date, receipt_id, payload FROM orr WHERE row_num = 0),
tally AS (SELECT receipt_id, count(*) AS opens, count(id) AS open_ids
          FROM O WHERE receipt_id IS NOT NULL GROUP BY receipt_id),
RW AS (SELECT R.*, coalesce(tally.opens, 0) AS opens, coalesce(tally.open_ids, 0) AS open_ids
       FROM R LEFT JOIN tally ON R.id = tally.receipt_id)
"""


def _with(body: str) -> str:
    return f"WITH {_CLEAN.strip()}\n{body}"


NORMALIZED_TIMESTAMPS_SQL = _with(
    f"""SELECT raw_date, {_date_sql('trim(raw_date, chr(32))')} AS date FROM (
      SELECT date AS raw_date FROM receipt_feed UNION SELECT date FROM open_feed)"""
)

NORMALIZED_AMOUNTS_SQL = _with(
    f"SELECT raw_amount, {_amount_sql('raw_amount')} AS amount FROM (SELECT DISTINCT trans_amt AS raw_amount FROM receipt_feed)"
)

CLEAN_OPENS_SQL = _with("SELECT id, date, receipt_id, payload, file_name FROM oc")

DUPLICATE_COUNT_SQL = _with(
    """SELECT feed, sum(n)::BIGINT AS input_rows, count(*)::BIGINT AS current_rows,
          (sum(n) - count(*))::BIGINT AS history_rows, count(*) FILTER (WHERE n > 1)::BIGINT AS ids_with_history
   FROM (SELECT 'receipt' AS feed, id, count(*) AS n FROM receipt_feed GROUP BY id
         UNION ALL SELECT 'open', id, count(*) FROM open_feed GROUP BY id) GROUP BY feed"""
)

VERSION_DEPTH_SQL = _with(
    """SELECT feed, versions::BIGINT AS versions, count(*)::BIGINT AS ids FROM (
     SELECT 'receipt' AS feed, id, count(*) AS versions FROM receipt_feed WHERE id IS NOT NULL GROUP BY id
     UNION ALL SELECT 'open', id, count(*) FROM open_feed WHERE id IS NOT NULL GROUP BY id)
   GROUP BY feed, versions"""
)

REPEATED_RECEIPT_LINES_SQL = _with(
    """SELECT id, date, brand_id, trans_amt, email_address, file_name, count(*)::BIGINT AS copies
   FROM receipt_feed GROUP BY ALL HAVING count(*) >= 2"""
)

FEED_QUALITY_BY_FILE_SQL = _with(
    """SELECT file_name, feed, count(*)::BIGINT AS rows,
          (count(*) - count(DISTINCT line))::BIGINT AS repeated_lines,
          count(*) FILTER (WHERE id IS NULL)::BIGINT AS null_ids,
          count(DISTINCT id)::BIGINT AS distinct_ids,
          count(*) FILTER (WHERE raw IS NOT NULL AND date IS NULL)::BIGINT AS bad_dates,
          count(*) FILTER (WHERE raw IS NULL)::BIGINT AS null_dates
   FROM (SELECT 'receipt' AS feed, file_name, id, raw_date AS raw, date,
                to_json([id, raw_date, brand_id, raw_amt, raw_email]) AS line FROM rc
         UNION ALL
         SELECT 'open', file_name, id, raw_date, date, to_json([id, raw_date, receipt_id, payload]) FROM oc)
   GROUP BY file_name, feed"""
)

DISTINCT_OPENED_IDS_SQL = _with("SELECT DISTINCT receipt_id FROM O")

AVG_OPENS_PER_OPENED_RECEIPT_SQL = _with(
    "SELECT avg(n)::DOUBLE AS avg_opens FROM (SELECT receipt_id, count(id) AS n FROM O GROUP BY receipt_id)"
)

AVG_OPENS_PER_RECEIPT_SQL = _with("SELECT avg(open_ids)::DOUBLE AS avg_opens FROM RW")

OPEN_COUNT_PER_RECEIPT_SQL = _with("SELECT id, open_ids::BIGINT AS open_count FROM RW")

OPEN_COUNT_HISTOGRAM_SQL = _with(
    "SELECT open_ids::BIGINT AS open_count, count(*)::BIGINT AS receipts FROM RW GROUP BY open_ids"
)

OPENED_AMOUNT_STATS_SQL = _with(
    """SELECT (sum(trans_amt)::DOUBLE / count(trans_amt)) AS trans_amt_avg,
          quantile_cont(trans_amt::DOUBLE, 0.5) AS trans_amt_median
   FROM R WHERE id IN (SELECT receipt_id FROM O)"""
)

UNOPENED_AMOUNT_STATS_SQL = _with(
    """SELECT (sum(trans_amt)::DOUBLE / count(trans_amt)) AS trans_amt_avg,
          quantile_cont(trans_amt::DOUBLE, 0.5) AS trans_amt_median
   FROM R WHERE id NOT IN (SELECT receipt_id FROM O)"""
)

BRAND_INTERACTIONS_SQL = _with(
    """SELECT r.brand_id, count(*)::BIGINT AS interactions
   FROM O o JOIN R r ON o.receipt_id = r.id GROUP BY r.brand_id ORDER BY 2 DESC, 1 ASC NULLS FIRST"""
)

WEEKLY_BRAND_INTERACTIONS_SQL = _with(
    """SELECT r.brand_id, date_trunc('week', o.date)::DATE AS week_start, count(*)::BIGINT AS interactions
   FROM O o JOIN R r ON o.receipt_id = r.id WHERE o.date IS NOT NULL GROUP BY ALL"""
)

BRAND_ENGAGEMENT_SQL = _with(
    """SELECT brand_id, count(*)::BIGINT AS receipts, count(*) FILTER (WHERE opens > 0)::BIGINT AS opened_receipts,
          sum(opens)::BIGINT AS opens, (count(*) FILTER (WHERE opens > 0))::DOUBLE / count(*) AS open_rate
   FROM RW GROUP BY brand_id"""
)

AMOUNT_STATS_BY_BRAND_SQL = _with(
    """SELECT brand_id, opens > 0 AS opened, count(*)::BIGINT AS receipts,
          sum(trans_amt)::DOUBLE / count(trans_amt) AS trans_amt_avg,
          quantile_cont(trans_amt::DOUBLE, 0.5) AS trans_amt_median
   FROM RW GROUP BY brand_id, opens > 0"""
)

TIME_TO_FIRST_OPEN_SQL = _with(
    """SELECT r.id, min(o.date) AS first_open_date,
          (epoch_us(min(o.date)) - epoch_us(any_value(r.date)))::DOUBLE / 1e6 AS seconds_to_first_open
   FROM R r JOIN O o ON o.receipt_id = r.id GROUP BY r.id"""
)

OPENS_BEFORE_RECEIPT_SQL = _with(
    """SELECT o.id AS open_id, o.receipt_id, o.date AS open_date, r.date AS receipt_date,
          (epoch_us(r.date) - epoch_us(o.date))::DOUBLE / 1e6 AS seconds_early
   FROM O o JOIN R r ON o.receipt_id = r.id WHERE o.date < r.date"""
)

DAILY_RECEIPTS_AND_OPENS_SQL = _with(
    """SELECT day, coalesce(r.n, 0)::BIGINT AS receipts, coalesce(o.n, 0)::BIGINT AS opens
   FROM (SELECT date::DATE AS day, count(*) AS n FROM R WHERE date IS NOT NULL GROUP BY 1) r
   FULL OUTER JOIN (SELECT date::DATE AS day, count(*) AS n FROM O WHERE date IS NOT NULL GROUP BY 1) o USING (day)"""
)

ORPHAN_OPENS_SQL = _with(
    "SELECT id, date, receipt_id FROM O WHERE NOT EXISTS (SELECT 1 FROM R WHERE R.id = O.receipt_id)"
)

AMOUNT_CORRECTIONS_SQL = _with(
    """SELECT id, count(*)::BIGINT AS versions, count(DISTINCT trans_amt)::BIGINT AS distinct_amounts,
          max(trans_amt) FILTER (WHERE row_num = 0) AS current_amount,
          min(trans_amt) AS min_amount, max(trans_amt) AS max_amount
   FROM rr WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT trans_amt) >= 2"""
)

LATE_VERSIONS_SQL = _with(
    """SELECT l.id, l.date, l.file_name, min(f.file_name) AS superseded_in
   FROM rc l JOIN rc f ON f.id = l.id AND f.date > l.date AND f.file_name < l.file_name
   WHERE l.id IS NOT NULL AND l.date IS NOT NULL
   GROUP BY l.k, l.id, l.date, l.file_name"""
)

CURRENT_OPENS_SQL = _with("SELECT id, date, receipt_id, payload FROM orr WHERE row_num = 0")

HOURLY_OPENS_SQL = _with(
    """SELECT date_trunc('hour', date) AS hour_start, count(DISTINCT id)::BIGINT AS opens
   FROM oc WHERE id IS NOT NULL AND date IS NOT NULL GROUP BY 1"""
)

OPEN_FIRST_SEEN_SQL = _with(
    "SELECT id, min(date) AS first_date, count(*)::BIGINT AS lines FROM oc WHERE id IS NOT NULL GROUP BY id"
)

TABLE_SIZES_SQL = _with(
    """SELECT 'open_events' AS table_name, count(*)::BIGINT AS rows FROM orr WHERE row_num = 0
   UNION ALL SELECT 'open_events_historic', count(*)::BIGINT FROM orr WHERE row_num > 0
   UNION ALL SELECT 'receipt_events', count(*)::BIGINT FROM rr WHERE row_num = 0
   UNION ALL SELECT 'receipt_events_historic', count(*)::BIGINT FROM rr WHERE row_num > 0"""
)

OPEN_FUNNEL_BY_DAY_SQL = _with(
    """SELECT r.date::DATE AS day, count(*)::BIGINT AS receipts,
          count(*) FILTER (WHERE epoch_us(f.first) - epoch_us(r.date) < 1 * 86400e6)::BIGINT AS opened_within_1d,
          count(*) FILTER (WHERE epoch_us(f.first) - epoch_us(r.date) < 7 * 86400e6)::BIGINT AS opened_within_7d,
          count(*) FILTER (WHERE epoch_us(f.first) - epoch_us(r.date) < 30 * 86400e6)::BIGINT AS opened_within_30d
   FROM R r LEFT JOIN (SELECT receipt_id, min(date) AS first FROM O GROUP BY receipt_id) f ON f.receipt_id = r.id
   WHERE r.date IS NOT NULL GROUP BY 1"""
)

UNSEEN_CORRECTIONS_SQL = _with(
    """SELECT c.id, l.last_open_date, s.trans_amt AS amount_seen, c.trans_amt AS current_amount, c.date AS newest_date
   FROM R c JOIN (SELECT receipt_id, max(date) AS last_open_date FROM O GROUP BY 1) l ON l.receipt_id = c.id
   JOIN rr s ON s.id = c.id AND s.date <= l.last_open_date
   WHERE s.trans_amt <> c.trans_amt
     AND NOT EXISTS (SELECT 1 FROM rr v WHERE v.id = s.id AND v.date <= l.last_open_date AND v.row_num < s.row_num)"""
)

#: Query name -> reference SQL.
REFERENCE_SQL = {
    "normalize_timestamps": NORMALIZED_TIMESTAMPS_SQL,
    "normalize_amounts": NORMALIZED_AMOUNTS_SQL,
    "clean_opens": CLEAN_OPENS_SQL,
    "duplicate_count": DUPLICATE_COUNT_SQL,
    "version_depth": VERSION_DEPTH_SQL,
    "repeated_receipt_lines": REPEATED_RECEIPT_LINES_SQL,
    "feed_quality_by_file": FEED_QUALITY_BY_FILE_SQL,
    "distinct_opened_ids": DISTINCT_OPENED_IDS_SQL,
    "avg_opens_per_opened_receipt": AVG_OPENS_PER_OPENED_RECEIPT_SQL,
    "avg_opens_per_receipt": AVG_OPENS_PER_RECEIPT_SQL,
    "open_count_per_receipt": OPEN_COUNT_PER_RECEIPT_SQL,
    "open_count_histogram": OPEN_COUNT_HISTOGRAM_SQL,
    "opened_amount_stats": OPENED_AMOUNT_STATS_SQL,
    "unopened_amount_stats": UNOPENED_AMOUNT_STATS_SQL,
    "brand_interactions": BRAND_INTERACTIONS_SQL,
    "weekly_brand_interactions": WEEKLY_BRAND_INTERACTIONS_SQL,
    "brand_engagement": BRAND_ENGAGEMENT_SQL,
    "amount_stats_by_brand": AMOUNT_STATS_BY_BRAND_SQL,
    "time_to_first_open": TIME_TO_FIRST_OPEN_SQL,
    "opens_before_receipt": OPENS_BEFORE_RECEIPT_SQL,
    "daily_receipts_and_opens": DAILY_RECEIPTS_AND_OPENS_SQL,
    "orphan_opens": ORPHAN_OPENS_SQL,
    "amount_corrections": AMOUNT_CORRECTIONS_SQL,
    "late_versions": LATE_VERSIONS_SQL,
    "open_funnel_by_day": OPEN_FUNNEL_BY_DAY_SQL,
    "unseen_corrections": UNSEEN_CORRECTIONS_SQL,
    "load_opens": CURRENT_OPENS_SQL,
    "merge_open_batch": CURRENT_OPENS_SQL,
    "stream_ingest_opens": CURRENT_OPENS_SQL,
    "stream_brand_interactions": BRAND_INTERACTIONS_SQL,
    "stream_hourly_opens": HOURLY_OPENS_SQL,
    "stream_open_first_seen": OPEN_FIRST_SEEN_SQL,
    "load_engagement": TABLE_SIZES_SQL,
}

#: Queries that read feed files rather than the feed tables.
FILE_JOBS = {
    "load_opens",
    "merge_open_batch",
    "stream_ingest_opens",
    "stream_brand_interactions",
    "stream_hourly_opens",
    "stream_open_first_seen",
    "load_engagement",
}
