"""Tables with a folder per instrument are written without needless files."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kasa.plans import ingest
from kasa.sources import csv_io
from kasa.sources.store import TableStore


@pytest.fixture
def quotes(spark):
    rows = [(f"code {k % 7}", dt.date(2021, 1, 1) + dt.timedelta(k), Decimal(k)) for k in range(210)]
    return spark.createDataFrame(rows, csv_io.HISTORY_SCHEMA).repartition(15)


def _files(folder):
    return sorted(p.parent.name for p in folder.glob("instrument=*/part-*"))


def test_each_folder_of_a_stored_table_gets_one_file(spark, quotes, tmp_path):
    stored = TableStore(spark, str(tmp_path)).write("staging", "01", quotes, partition_by=["instrument"])
    assert _files(tmp_path / "staging" / "v=01") == [f"instrument=code {k}" for k in range(7)]
    assert stored.select(*quotes.columns).exceptAll(quotes).isEmpty() and stored.count() == 210


def test_each_landing_folder_gets_one_file(spark, quotes, tmp_path):
    landed = csv_io.write_landing(quotes, str(tmp_path / "landing"))
    assert _files(tmp_path / "landing") == [f"instrument=code {k}" for k in range(7)]
    assert landed.agg(F.sum("rows"), F.count("uri")).first() == (210, 7)


def test_landing_gives_back_its_rows_without_addresses(spark, quotes, tmp_path):
    assert csv_io.land(quotes, str(tmp_path / "landing")) is None
    good, failed = csv_io.load_landing(spark, str(tmp_path / "landing"))
    assert failed.isEmpty() and good.count() == 210 and good.exceptAll(quotes).isEmpty()


def test_staging_keeps_an_instrument_in_one_file_without_a_folder_for_each(spark, tmp_path):
    at = dt.datetime(2022, 1, 8)
    feed = spark.createDataFrame(
        [(k, n, f"code {k}", at, f"2022-01-0{n},{k}.5") for k in range(1, 41) for n in range(1, 4)],
        "batch_id long, line_no int, instrument string, received_at timestamp, line string")
    feed.repartition(5).write.parquet(str(tmp_path / "quote_feed.parquet"))
    store = TableStore(spark, str(tmp_path / "store"))
    staged = ingest.refresh_staging(spark, str(tmp_path), store=store)
    assert not [p for p in (tmp_path / "store" / "staging" / "v=03-feed").iterdir() if p.is_dir()]
    files = staged.select("instrument", "_metadata.file_name").groupBy("instrument").agg(
        F.count("*"), F.count_distinct("file_name"))
    assert {tuple(r) for r in files.collect()} == {(f"code {k}", 3, 1) for k in range(1, 41)}
