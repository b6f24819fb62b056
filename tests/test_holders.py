"""Estimated numbers of account holders against exact ones."""

import datetime as dt
import os

from compare import duckdb_tables
from pyspark.sql import functions as F

from kasa.plans import holders
from kasa.session import new_run_folder
from kasa.sources.store import TableStore

EXACT = """
WITH p AS (SELECT DISTINCT date_trunc('month', date)::DATE AS to_month FROM ledger)
SELECT instrument, (to_month - INTERVAL 11 MONTH)::DATE AS from_month, to_month, count(DISTINCT portfolio_id) AS holders
FROM p JOIN ledger ON date >= to_month - INTERVAL 11 MONTH AND date < to_month + INTERVAL 1 MONTH
WHERE instrument IS NOT NULL GROUP BY ALL
"""


def test_every_twelve_months(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    exact = {(i, a, b): n for i, a, b, n in duckdb_tables(root, ["ledger"]).execute(EXACT).fetchall()}
    found = {(r[0], r[1], r[2]): r[3] for r in holders.active_holders_by_period(spark, root).collect()}
    assert found.keys() == exact.keys()
    assert max(exact.values()) > 300
    assert all(abs(n - exact[k]) <= 0.05 * exact[k] for k, n in found.items())


def test_later_entries_are_added_to_the_stored_months(spark):
    day = dt.datetime(2021, 1, 31)
    ledger = spark.range(60_000).select(
        (F.col("id") % 20_000).alias("portfolio_id"), F.when(F.col("id") % 2 == 0, "gold").alias("instrument"),
        F.expr("add_months(DATE '2021-01-15', CAST(id % 3 AS INT))").alias("date"),
        (F.lit(day) + F.expr("make_dt_interval(CAST(id div 30000 AS INT))")).alias("recorded_at"))
    store = TableStore(spark, new_run_folder(spark, "test-holders"))
    periods = spark.createDataFrame([(dt.date(2021, 1, 1), dt.date(2021, 3, 1))] * 2 + [
        (dt.date(2021, 2, 1), dt.date(2021, 2, 1)), (dt.date(2021, 3, 1), dt.date(2021, 1, 1))], "from_month date, to_month date")
    micros = int(day.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    for days in (1, 2, 2):
        holders.add_entries(store, ledger, micros + days * 86_400_000_000)
    assert len(store.labels(holders.TABLE)) == 2
    found = {r["from_month"].month: r["holders"] for r in holders.holders_in(store, periods).collect()}
    exact = {m: ledger.where(f"instrument = 'gold' AND month(date) BETWEEN {m} AND {last}").select(
        "portfolio_id").distinct().count() for m, last in ((1, 3), (2, 2))}
    assert found.keys() == exact.keys() and all(abs(found[m] - n) < 0.05 * n for m, n in exact.items())
