"""Results that must be exact: small hand-made inputs with their expected rows."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from kasa.plans import archive, forecast, valuation
from kasa.session import new_run_folder
from kasa.sources import csv_io
from kasa.sources.store import TableStore
from kasa.sources.wildcard import scan_prefixed_folders
from kasa.streaming import feed_stream, ledger_stream

UTC = dt.timezone.utc
DAY = dt.date(2021, 12, 1)
LEDGER = ("entry_id long, portfolio_id long, instrument string, date date, buy_amount decimal(18,4), "
          "paid_amount_in_tl decimal(18,4), recorded_at timestamp")
RATES = "instrument string, date date, buying_price decimal(18,4), loaded_at timestamp"
CODES = [" dollar", "gold\t", "a b", "a+b", "a%20b", "şırnak", "x=y"]


@pytest.fixture
def root(spark):
    return new_run_folder(spark, "made-tables")


def put(spark, root, name, rows, schema, files=1):
    spark.createDataFrame(rows, schema).repartition(files).write.parquet(f"{root}/{name}.parquet")


def when(day):
    return dt.datetime(day.year, day.month, day.day, 12, tzinfo=UTC)


def test_codes_survive_files_and_folders(spark, root):
    quotes = spark.createDataFrame([(c, DAY, D("1.5000")) for c in CODES], csv_io.HISTORY_SCHEMA)
    csv_io.write_csv_with_header(quotes, f"{root}/csv")
    assert {r["instrument"] for r in csv_io.read_csv_with_header(spark, f"{root}/csv").collect()} == set(CODES)
    landed = csv_io.write_landing(quotes, f"{root}/landing").collect()
    assert {r["instrument"] for r in landed} == set(CODES)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    assert all(files.exists(path(r["uri"])) for r in landed)
    good, failed = csv_io.load_landing(spark, f"{root}/landing")
    assert {r["instrument"] for r in good.collect()} == set(CODES) and failed.isEmpty()
    for code in CODES:
        quotes.where(F.col("instrument") == code).drop("instrument").write.parquet(f"{root}/all/rates_{code}")
    assert {r["instrument"] for r in scan_prefixed_folders(spark, f"{root}/all", "rates_").collect()} == set(CODES)


def test_a_bad_landing_value_fails_its_instrument_alone(spark, root):
    # The unreadable price is made up for the test.
    for name, line in (("a", "2021-12-01,1.5"), ("a", "2021-12-02,oops"), ("b", "2021-12-01,2.5")):
        spark.createDataFrame([(line,)], "value string").write.mode("append").text(f"{root}/landing/instrument={name}")
    good, failed = csv_io.load_landing(spark, f"{root}/landing")
    assert [tuple(r) for r in good.collect()] == [("b", DAY, D("2.5000"))]
    assert [tuple(r) for r in failed.collect()] == [("a", 1, "2021-12-02,oops")]


def test_a_delivery_split_between_files_is_rejected_whole(spark, root):
    # Feed lines, one of them invalid, are made up for the test.
    put(spark, root, "daily_rates", [("gold", DAY, D("5"), when(DAY))], RATES)
    schema = "batch_id long, line_no int, instrument string, received_at timestamp, line string"
    lines = [(1, 1, "gold", when(DAY), "2021-12-01,7.0000"), (1, 2, "gold", when(DAY), "N/A"),
             (2, 1, "euro", when(DAY), "2021-12-01,9.0000")]
    for line in lines:
        spark.createDataFrame([line], schema).write.mode("append").parquet(f"{root}/quote_feed.parquet")
    store = TableStore(spark, f"{root}/store")
    history = feed_stream.stream_quote_feed_upsert(spark, root, store=store, max_files=1)
    expected = {("gold", DAY, D("5.0000")), ("euro", DAY, D("9.0000"))}
    assert {tuple(r) for r in history.collect()} == expected
    assert len(store.labels("lines")) > 3
    assert [r["batch_id"] for r in feed_stream.refused_deliveries(store).collect()] == [1]
    more = [(3, 1, "gold", when(DAY + dt.timedelta(1)), "2021-12-01,8.0000")]
    spark.createDataFrame(more, schema).write.mode("append").parquet(f"{root}/quote_feed.parquet")
    history = feed_stream.stream_quote_feed_upsert(spark, root, store=store, max_files=1)
    assert {tuple(r) for r in history.collect()} == {("gold", DAY, D("8.0000")), ("euro", DAY, D("9.0000"))}


def test_ledger_stream_counts_an_entry_once_across_files_and_restarts(spark, root):
    store = TableStore(spark, f"{root}/store")
    rows = [(k % 4, 1, "gold", DAY, D("2.5"), D("1"), when(DAY)) for k in range(6)]
    for part in (rows[:3], rows[3:]):
        spark.createDataFrame(part, LEDGER).coalesce(1).write.mode("append").parquet(f"{root}/ledger.parquet")
        held = ledger_stream.stream_ledger_holdings(spark, root, store=store, max_files=1).first()
    assert (held["buy_amount"], held["entries"]) == (D("10.0000"), 4)


def test_unfetchable_instruments_are_listed(spark, root):
    rows = [("a", "yearly_table", "slug-a"), ("b", "yearly_table", None), ("c", "daily_list", None)]
    put(spark, root, "instruments", rows, "instrument string, layout string, slug string")
    store = TableStore(spark, f"{root}/store")
    assert archive.yearly_page_manifest(spark, root, 2020, 2021, store=store).count() == 2
    assert [tuple(r) for r in store.read("not_fetchable").collect()] == [("b", "no yearly slug")]
    with pytest.raises(archive.NotFetchable):
        archive.yearly_page_manifest(spark, root, strict=True)


def test_forecasts_are_no_worse_than_the_last_price(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    actual = valuation.collapsed_history(spark, root).where("buying_price > 0").cache()
    ours = theirs = 0
    for cutoff in (dt.date(2019, 6, 30), dt.date(2020, 3, 31), dt.date(2020, 9, 30), dt.date(2021, 3, 31),
                   dt.date(2021, 8, 31), dt.date(2021, 11, 30)):
        made = forecast.forecast_closing_price(spark, root, cutoff=cutoff).where(
            F.col("trained_to") > F.lit(cutoff - dt.timedelta(20)))
        last = actual.select("instrument", F.col("date").alias("trained_to"), F.col("buying_price").alias("last"))
        after = actual.select("instrument", F.col("date").alias("forecast_date"), "buying_price")
        errors = made.join(last, ["instrument", "trained_to"]).join(after, ["instrument", "forecast_date"]).select(
            F.sum(F.abs(F.log(F.col("forecast_price") / F.col("buying_price")))),
            F.sum(F.abs(F.log(F.col("last") / F.col("buying_price"))))).first()
        ours, theirs = ours + errors[0], theirs + errors[1]
    assert ours <= theirs
