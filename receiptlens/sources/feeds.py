"""Feed declarations: the two raw feeds and the tables they load into.

A feed is described once (columns, key, version order, declared column types
and constraints), so the receipt and open loads are one pipeline used twice.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.functions import extract_address, normalize_amount, normalize_timestamp

#: Column holding the source file of each raw line.
FILE_COLUMN = "file_name"
#: 0-based version position within an id, newest first.
RANK_COLUMN = "row_num"
#: Declared width of the varchar(64) columns.
MAX_LENGTH = 64


@dataclass(frozen=True)
class FeedSpec:
    """What a feed holds and how its current/history tables are declared."""

    family: str  # file prefix and current table name, e.g. "receipt_events"
    label: str  # short name used in reports, e.g. "receipt"
    columns: tuple[str, ...]  # header order of the raw CSV files
    types: dict  # cleaned Spark type per column
    cleaners: dict  # column -> function(raw Column) -> cleaned Column
    key: str = "id"
    version: str = "date"
    required: tuple[str, ...] = ()  # NOT NULL in the current table
    required_history: tuple[str, ...] = ()  # NOT NULL in the history table
    limited: tuple[str, ...] = ()  # varchar(64) columns
    json_columns: tuple[str, ...] = ()  # declared json columns

    @property
    def history_table(self) -> str:
        return f"{self.family}_historic"

    @property
    def tie_break(self) -> tuple[str, ...]:
        """Columns after key and version, in table order; they break date ties."""
        return tuple(c for c in self.columns if c not in (self.key, self.version))

    @property
    def header(self) -> str:
        return ",".join(self.columns)

    def raw_schema(self, with_file: bool = True) -> str:
        cols = [f"`{c}` string" for c in self.columns]
        if with_file:
            cols.append(f"`{FILE_COLUMN}` string")
        return ", ".join(cols)

    def keep(self, columns: list[str] | None) -> FeedSpec:
        """This feed restricted to ``columns`` (key and version always kept).

        Only a trailing part of the tie-break order may be dropped, so the
        restricted ranking picks a row equal to the full ranking's winner on
        every kept column.
        """
        if columns is None:
            return self
        wanted = set(columns) | {self.key, self.version}
        ties = self.tie_break
        cut = len(ties)
        while cut > 0 and ties[cut - 1] not in wanted:
            cut -= 1
        dropped_inside = [c for c in ties[:cut] if c not in wanted]
        kept = [c for c in self.columns if c in wanted or c in dropped_inside]
        return replace(self, columns=tuple(kept))

    def version_order(self) -> list[Column]:
        """Newest first, NULL dates last, then the remaining columns descending."""
        return [F.col(c).desc_nulls_last() for c in (self.version, *self.tie_break)]


RECEIPTS = FeedSpec(
    family="receipt_events",
    label="receipt",
    columns=("id", "date", "brand_id", "trans_amt", "email_address"),
    types={
        "id": "string",
        "date": "timestamp",
        "brand_id": "string",
        "trans_amt": "decimal(10,2)",
        "email_address": "string",
    },
    cleaners={
        "date": normalize_timestamp,
        "trans_amt": normalize_amount,
        "email_address": extract_address,
    },
    required=("id", "date", "brand_id", "trans_amt"),
    required_history=("id", "date", "brand_id", "trans_amt", "email_address", RANK_COLUMN),
    limited=("id", "brand_id", "email_address"),
)

OPENS = FeedSpec(
    family="open_events",
    label="open",
    columns=("id", "date", "receipt_id", "payload"),
    types={"id": "string", "date": "timestamp", "receipt_id": "string", "payload": "string"},
    cleaners={"date": normalize_timestamp},
    required=("id", "date", "receipt_id"),
    required_history=("id", "date", "receipt_id", RANK_COLUMN),
    limited=("id", "receipt_id"),
    json_columns=("payload",),
)

FEEDS = {RECEIPTS.family: RECEIPTS, OPENS.family: OPENS}


def clean(raw: DataFrame, spec: FeedSpec, keep_file: bool = True) -> DataFrame:
    """Typed feed: each raw line with its cleaned columns, nothing dropped.

    Row-wise, so the cleaning of a union of files is the union of cleanings.
    """
    cols = [
        spec.cleaners[c](F.col(c)).alias(c) if c in spec.cleaners else F.col(c).alias(c)
        for c in spec.columns
    ]
    if keep_file and FILE_COLUMN in raw.columns:
        cols.append(F.col(FILE_COLUMN))
    return raw.select(*cols)


def read_feed_table(spark: SparkSession, path: str, spec: FeedSpec) -> DataFrame:
    """Raw feed lines stored as a table (one row per CSV line, plus file_name)."""
    return spark.read.parquet(path).select(*spec.columns, FILE_COLUMN)
