"""A small hand-built feed with known answers.

Every row is made up for the tests.  It mixes date renderings, amounts with
currency signs and separators, addresses with display names and junk, a
repeated id across files, an unparsable date, an orphan open and an
unopened receipt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from receiptlens.sources.feeds import OPENS, RECEIPTS

RECEIPT_LINES = [
    ("r1", "2021-03-01 10:00:00", "b1", "$10.00", "ann@example.com", "receipt_events_1.csv"),
    ("r2", "Mon Mar 1 11:00:00 2021", "b1", "$1,200.50", "Bo Li <bo@example.org>", "receipt_events_1.csv"),
    ("r3", "2021-03-01T12:00:00Z", "b2", "USD 30", "not an address", "receipt_events_1.csv"),
    ("r4", "2021-03-02", "b2", "-40.00", "cy@example.com", "receipt_events_1.csv"),
    ("r1", "Tue Mar 2 09:00:00 2021", "b1", "$20.00", "ann@example.com", "receipt_events_2.csv"),
    ("r1", "garbage", "b1", "$5.00", "ann@example.com", "receipt_events_2.csv"),
    ("r5", "2021-03-03 08:00:00", "b3", "n/a", None, "receipt_events_2.csv"),
    ("r6", "2021-03-03 09:00:00", "b3", "60.005", "di@example.net", "receipt_events_2.csv"),
    ("r7", "2021-03-03 10:00:00", "b3", "7", None, "receipt_events_2.csv"),
]

OPEN_LINES = [
    ("o1", "2021-03-04 10:00:00", "r4", "{}", "open_events_1.csv"),
    ("o1", "Thu Mar 4 11:00:00 2021", "r1", '{"k": 1, "m": 2}', "open_events_1.csv"),
    ("o2", "2021-03-04 12:00:00", "r1", None, "open_events_1.csv"),
    ("o3", "2021-03-04 13:00:00", "r1", "{}", "open_events_1.csv"),
    ("o4", "2021-03-04 14:00:00", "r2", "{}", "open_events_1.csv"),
    ("o5", "2021-03-04 15:00:00", "r2", "{bad", "open_events_1.csv"),
    ("o6", "2021-03-04 16:00:00", "r3", "{}", "open_events_1.csv"),
    ("o7", "2021-03-04 17:00:00", "r7", "{}", "open_events_1.csv"),
    ("o8", "2021-03-04 18:00:00", "r99", "{}", "open_events_1.csv"),
]


def receipts_raw(spark: SparkSession, lines=RECEIPT_LINES) -> DataFrame:
    return spark.createDataFrame(lines, RECEIPTS.raw_schema())


def opens_raw(spark: SparkSession, lines=OPEN_LINES) -> DataFrame:
    return spark.createDataFrame(lines, OPENS.raw_schema())
