"""Loads: tables replaced every run, constraints reported, strict and quarantine modes."""

from __future__ import annotations

import pytest
from receiptlens.sources.storage import TableStore


def test_a_table_can_be_replaced_by_a_part_of_itself(spark, scratch):
    store = TableStore(scratch)
    store.replace(spark.range(10), "numbers")
    store.replace(store.read(spark, "numbers").where("id < 4"), "numbers")
    assert store.read(spark, "numbers").count() == 4
