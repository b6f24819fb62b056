"""Jobs on a few made-up rows, against results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from kasa.plans import ingest, sql
from kasa.session import new_run_folder
from kasa.sources import tables

MAY = [dt.date(2021, 5, k + 1) for k in range(5)]


def at(day, hour=9):
    return dt.datetime(2021, 5, day, hour)


@pytest.fixture(scope="module")
def root(spark):
    folder = new_run_folder(spark, "test-small")
    made = {
        "instruments": ("instrument string, layout string, slug string, item_title string",
                        [(i, "yearly_table", i, None) for i in ("dollar", "euro", "gold")]),
        "daily_rates": ("instrument string, date date, buying_price decimal(18,4), loaded_at timestamp",
                        [("gold", MAY[0], D(10), at(1)), ("euro", MAY[0], D(8), at(1)),
                         ("dollar", MAY[0], D(7), at(1)), ("dollar", MAY[0], D(6), at(2)),
                         ("gold", dt.date(2022, 1, 10), D(11), at(9))]),
        # The second delivery corrects a day, the third has a bad line, the first came twice.
        "quote_feed": ("batch_id long, line_no int, instrument string, received_at timestamp, line string",
                       [(1, 1, "gold", at(3), "2021-05-01,10.5"), (1, 2, "gold", at(3), "2021-05-02,11")] * 2
                       + [(2, 1, "gold", at(4), "2021-05-02,12"), (3, 1, "euro", at(4), "2021-05-01,9"),
                          (3, 2, "euro", at(4), "soon,9")]),
        "price_pages": ("page_id long, instrument string, fetched_at timestamp, period string, url string, "
                        "http_status int, html string", []),
        "ledger": ("entry_id long, portfolio_id long, instrument string, date date, buy_amount decimal(18,4), "
                   "paid_amount_in_tl decimal(18,4), recorded_at timestamp",
                   [(1, 1, "gold", dt.date(2021, 1, 10), D(10), D(100), at(1)),
                    (1, 1, "gold", dt.date(2021, 1, 10), D(10), D(100), at(1)),
                    (2, 2, "gold", dt.date(2021, 1, 10), D(10), None, at(1))])}
    for name, (schema, rows) in made.items():
        spark.createDataFrame(rows, schema).write.parquet(tables.table_path(folder, name))
    return folder


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns or df.columns).collect()}


def test_feed_load(spark, root):
    assert rows(ingest.load_quote_feed(spark, root), "instrument", "date", "buying_price") == {
        ("gold", MAY[0], D("10.5")), ("gold", MAY[1], D(12)), ("gold", dt.date(2022, 1, 10), D(11)),
        ("euro", MAY[0], D(8)), ("dollar", MAY[0], D(6))}
    assert rows(ingest.loaded_row_count(spark, root)) == {("gold", 3), ("euro", 1), ("dollar", 1), (None, 5)}


def test_staging_holds_the_last_accepted_delivery(spark, root):
    assert rows(ingest.refresh_staging(spark, root)) == {("gold", 2, 1, MAY[1], D(12))}
    assert rows(ingest.batch_min_date(spark, root)) == {("gold", MAY[1]), ("euro", None), ("dollar", None)}


def test_arrival_delay(spark, root):
    found = rows(ingest.feed_arrival_delay(spark, root), "batch_id", "last_date", "delay_days", "accepted", "copies")
    assert found == {(1, MAY[1], 1, True, 2), (2, MAY[1], 2, True, 1), (3, MAY[0], 3, False, 1)}


def test_quotes_of_another_type_are_refused(spark):
    good = spark.createDataFrame([], ingest.QUOTE_SCHEMA)
    assert ingest.check_quote_columns(good) is good
    for bad in (good.withColumn("buying_price", F.col("buying_price").cast("double")), good.drop("date"),
                good.select("date", "instrument", "buying_price")):
        with pytest.raises(ingest.QuoteSchemaError):
            ingest.check_quote_columns(bad)


def test_user_statements(spark, root):
    assert rows(sql.sql_transform(spark, root)) == {
        ("gold", 2, 2, MAY[0], dt.date(2022, 1, 10)), ("euro", 1, 1, MAY[0], MAY[0]), ("dollar", 2, 1, MAY[0], MAY[0])}
    assert rows(sql.sql_transform(spark, root, "SELECT count(*) FROM ledger WHERE portfolio_id = :id", {"id": 1})) == {(2,)}
    assert rows(sql.sql_script_transform(spark, root), "instrument", "window_start", "quotes", "last_price") == {
        ("gold", dt.date(2021, 1, 1), 2, D(11)), ("euro", dt.date(2021, 1, 1), 1, D(8)),
        ("dollar", dt.date(2021, 1, 1), 1, D(6))}
