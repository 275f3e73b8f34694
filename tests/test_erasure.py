"""Erasure of recipients from feeds and tables.  Rows written out here are made up."""

from __future__ import annotations
from receiptlens.functions.addresses import address_specs


def test_every_mailbox_of_a_group(spark):
    values = {
        'Team: "Bo, B" <bo@x.test>, ANN @ x.test , <@r.test:cy@x.test>, bo@x.test;': ["bo@x.test", "ann@x.test", "cy@x.test"],
        "Ann <ann@x.test>": ["ann@x.test"],
        "Team:;": [],
        "": [],
        None: None,
    }
    df = spark.createDataFrame([(v,) for v in values], "v string").select(address_specs("v"))
    assert [r[0] for r in df.collect()] == list(values.values())
