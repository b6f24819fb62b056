"""Extraction of quotes from page markup.

The pages are made up for the test; they follow the two archive layouts.
"""

import datetime as dt
from decimal import Decimal as D

import pandas as pd
import pyarrow as pa

from kasa.sources import pages as pg

FX_PAGE = """<html><body><div class="table">
<div class="row head"><p class="date">TARİH</p><p class="price buy">ALIŞ</p></div>
<div class="row"><p class="date">07-01-2022</p><p class="price sell">13,7259 ₺</p><p class="price buy">13,7012 ₺</p></div>
<div class="row odd"><p class="date">3-1-2022</p><p class="price buy"><b>13,0500</b>&nbsp;₺</p></div>
<div class="rows"><p class="date">ignored</p></div>
</div></body></html>"""

GOLD_PAGE = """<html><body><ul>
<li title="Gram Altın - Satış">801.00</li>
<li title="Gram Altın - Alış"> 800.12 </li>
<li title="Gram Altın - Alış">999.99</li>
</ul></body></html>"""

SCHEMA = ("page_id bigint, instrument string, period string, fetched_at timestamp, "
          "http_status int, html string, layout string, item_title string")


def _pages(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_table_rows_in_document_order(spark):
    df = _pages(spark, [(1, "dollar", "2022", dt.datetime(2022, 1, 8), 200, FX_PAGE,
                         "yearly_table", None)])
    rows = [tuple(r) for r in pg.extract_table_rows(df).orderBy("row_no").collect()]
    assert rows == [(1, 1, "TARİH", "ALIŞ"), (1, 2, "07-01-2022", "13,7012 ₺"),
                    (1, 3, "3-1-2022", "13,0500\xa0₺")]


def test_yearly_quotes(spark):
    df = _pages(spark, [(1, "dollar", "2022", dt.datetime(2022, 1, 8), 200, FX_PAGE,
                         "yearly_table", None)])
    quotes, failed = pg.yearly_quotes(df)
    got = sorted((r.date, r.buying_price) for r in quotes.collect())
    assert got == [(dt.date(2022, 1, 3), D("13.0500")), (dt.date(2022, 1, 7), D("13.7012"))]
    assert failed.count() == 0


def test_page_fails_whole(spark):
    bad_pages = [
        FX_PAGE.replace('<p class="date">3-1-2022</p>', ""),          # a row without a date cell
        FX_PAGE.replace('class="price buy"><b>', 'class="buy price"><b>'),  # classes out of order
        FX_PAGE.replace("07-01-2022", "07.01.2022"),                   # dotted date
        FX_PAGE.replace("13,7012 ₺", "1.234,56 ₺"),                    # thousands separator
        FX_PAGE.replace("TARİH", "Tarih"),                             # header variant is data
    ]
    df = _pages(spark, [(i, "dollar", "2022", dt.datetime(2022, 1, 8), 200, h, "yearly_table", None)
                        for i, h in enumerate(bad_pages)])
    quotes, failed = pg.yearly_quotes(df)
    assert quotes.count() == 0
    assert sorted(r.page_id for r in failed.collect()) == list(range(len(bad_pages)))


def test_first_item_wins(spark):
    df = _pages(spark, [
        (1, "gold", "2022-01-08", dt.datetime(2022, 1, 9), 200, GOLD_PAGE, "daily_list",
         "Gram Altın - Alış"),
        (2, "gold", "2022-01-09", dt.datetime(2022, 1, 9), 200,
         GOLD_PAGE.replace("Alış", "Alis"), "daily_list", "Gram Altın - Alış"),
    ])
    quotes, failed = pg.daily_quotes(df)
    assert [(r.date, r.buying_price) for r in quotes.collect()] == [
        (dt.date(2022, 1, 8), D("800.12"))]
    assert [(r.page_id, r.reason) for r in failed.collect()] == [(2, "no_item")]


def test_usability(spark):
    rows = [(1, 200, "<html></html>\n"), (2, 404, "<html></html>"), (3, 200, None),
            (4, 200, "   "), (5, 200, "<html><body>")]
    df = spark.createDataFrame(rows, "page_id bigint, http_status int, html string")
    got = {r.page_id: (r.ok, r.reason) for r in df.select(
        "page_id", pg.is_usable().alias("ok"), pg.failure_reason_generic().alias("reason")).collect()}
    assert got == {1: (True, None), 2: (False, "http_status"), 3: (False, "empty"),
                   4: (False, "empty"), 5: (False, "truncated")}


def test_newest_fetch_wins(spark):
    q = spark.createDataFrame(
        [(1, "dollar", dt.datetime(2022, 1, 1), 1, dt.date(2021, 12, 1), D("1.1")),
         (2, "dollar", dt.datetime(2022, 1, 2), 1, dt.date(2021, 12, 1), D("1.2")),
         (3, "dollar", dt.datetime(2022, 1, 2), 1, dt.date(2021, 12, 1), D("1.3"))],
        "page_id bigint, instrument string, fetched_at timestamp, row_no int, date date, "
        "buying_price decimal(18,4)")
    assert pg.newest_quote(q).first().buying_price == D("1.3")


def test_rows_of_many_pages_are_handed_on_a_few_pages_at_a_time():
    pages = pd.DataFrame({"page_id": range(1000), "html": [FX_PAGE] * 1000})
    steps = [out["page_id"].tolist() for out in pg._table_rows(iter([pages]))]
    assert max(len(set(step)) for step in steps) <= 50
    assert sum(steps, []) == [k for k in range(1000) for _ in range(3)]


def test_bodies_of_a_batch_become_texts_a_few_pages_at_a_time():
    batch = pa.RecordBatch.from_pydict({"page_id": range(1000), "html": [FX_PAGE] * 1000})
    frames = list(pg._as_frames(iter([batch])))
    assert max(map(len, frames)) <= 50
    assert [k for frame in frames for k in frame["page_id"]] == list(range(1000))


def test_fetch_times_pass_the_parser_unchanged(spark):
    at = dt.datetime(2022, 1, 8, 9, 30, 1, 123456)
    df = _pages(spark, [(1, "dollar", "2022", at, 200, FX_PAGE, "yearly_table", None),
                        (2, "gold", "2022-01-08", at, 200, GOLD_PAGE, "daily_list", "Gram Altın - Alış")])
    for quotes, _ in (pg.yearly_quotes(df.where("page_id = 1")), pg.daily_quotes(df.where("page_id = 2"))):
        assert {r.fetched_at for r in quotes.collect()} == {at}
