"""Keyed upsert laws and the versioned table store."""

import datetime as dt
from decimal import Decimal as D

import pytest
from kasa.sources.store import TableStore

SCHEMA = "instrument string, date date, buying_price decimal(18,4)"
K = ["instrument", "date"]


def _df(spark, rows):
    return spark.createDataFrame(
        [("dollar", dt.date(2022, 1, d), None if p is None else D(p)) for d, p in rows], SCHEMA)


def _as_dict(df):
    return {r.date.day: r.buying_price for r in df.collect()}


def test_store_versions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.latest("t") is None
    store.write("t", "01", _df(spark, [(3, "1.0")]))
    store.write("t", "02", _df(spark, [(3, "2.0")]))
    assert store.labels("t") == ["01", "02"]
    assert store.latest("t", before="02") == "01"
    assert _as_dict(store.read("t")) == {3: D("2.0")}
