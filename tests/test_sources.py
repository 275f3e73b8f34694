"""CSV feed files and zip archives read alike; mismatched headers fail."""

from __future__ import annotations

import gzip
import io
import os
import zipfile
from collections import Counter

import pytest
from receiptlens.sources.csv_files import read_csv_feed
from receiptlens.sources.feeds import RECEIPTS

# Made-up feed files in the feeds' dialect: backslash-escaped quotes, edge
# spaces kept inside quotes, empty fields, CRLF endings and a trailing blank line.
RECEIPTS_1 = (
    "id,date,brand_id,trans_amt,email_address\n"
    'r1,2021-03-01 10:00:00,b1,"$1,200.50","Li, Bo <bo@example.org>"\n'
    'r2,,b2,,"  padded  "\n'
    'r3,2021-03-02,b3,7,"say \\"hi\\" <x@example.test>"\n'
)
RECEIPTS_2 = "id,date,brand_id,trans_amt,email_address\r\nr1,2021-03-03,b1,9,\r\nr1,2021-03-03,b1,9,\r\n\r\n"
OPENS_1 = 'id,date,receipt_id,payload\no1,2021-03-04,r1,"{\\"k\\": 1}"\no2,2021-03-04,,\n'


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write(text)


def _loose(scratch):
    _write(scratch, "receipt_events_0001.csv", RECEIPTS_1)
    _write(scratch, "receipt_events_0002.csv", RECEIPTS_2)
    _write(scratch, "open_events_0001.csv", OPENS_1)
    _write(scratch, "receipt_events_0001.csv.bak", RECEIPTS_1[:40])
    _write(scratch, "MANIFEST.txt", "not a feed")
    return scratch


def _zip_bytes():
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("receipt_events_0001.csv", RECEIPTS_1)
        zf.writestr("receipt_events_0002.csv", RECEIPTS_2)
        zf.writestr("open_events_0001.csv", OPENS_1)
        zf.writestr("backup/receipt_events_0001.csv", RECEIPTS_1)
        zf.writestr("receipt_events_0001.csv.bak", RECEIPTS_1[:40])
        zf.writestr("MANIFEST.txt", "made-up manifest")
        zf.writestr("__meta/._receipt_events_0001.csv", b"\x00\x01binary")
    return buf.getvalue()


def _rows(df, spec):
    return Counter(tuple(r[c] for c in spec.columns) for r in df.collect())


def test_compressed_feed_files_read_alike(spark, scratch):
    _loose(scratch)
    for name in ("receipt_events_0001.csv", "receipt_events_0002.csv"):
        with open(os.path.join(scratch, name), "rb") as plain, gzip.open(f"{scratch}/{name}.gz", "wb") as packed:
            packed.write(plain.read())
    plain, packed = (read_csv_feed(spark, scratch, RECEIPTS, ending=e) for e in (".csv", ".csv.gz"))
    assert _rows(packed, RECEIPTS) == _rows(plain, RECEIPTS) != Counter()
    assert read_csv_feed(spark, scratch, family=RECEIPTS.family, ending=".csv.gz").columns == packed.columns
    assert packed.select("file_name").distinct().count() == 2


def test_csv_feed_values(spark, scratch):
    df = read_csv_feed(spark, _loose(scratch), RECEIPTS)
    rows = {(r.id, r.file_name): r for r in df.collect()}
    assert len(df.collect()) == 5
    r1 = rows[("r1", "receipt_events_0001.csv")]
    assert r1.trans_amt == "$1,200.50" and r1.email_address == "Li, Bo <bo@example.org>"
    r2 = rows[("r2", "receipt_events_0001.csv")]
    assert r2.date is None and r2.trans_amt is None and r2.email_address == "  padded  "
    assert rows[("r3", "receipt_events_0001.csv")].email_address == 'say "hi" <x@example.test>'


def test_differing_headers_fail(spark, scratch):
    _write(scratch, "receipt_events_0001.csv", RECEIPTS_1)
    _write(scratch, "receipt_events_0002.csv", "id,brand_id,date,trans_amt,email_address\nr9,b9,2021-01-01,1,\n")
    with pytest.raises(Exception):
        read_csv_feed(spark, scratch, RECEIPTS).collect()
