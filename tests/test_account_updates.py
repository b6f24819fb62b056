"""Stored account values after late rows, against a whole new valuation."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from kasa.plans import account_updates
from kasa.session import new_run_folder
from kasa.sources.store import TableStore


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def as_dict(df):
    rows = df.collect()
    found = {(r["portfolio_id"], r["date"]): tuple(r[c] for c in account_updates.VALUES) for r in rows}
    assert len(found) == len(rows)
    return found


def test_one_payment_touches_one_account_from_its_day_on(spark):
    day = dt.date(2021, 6, 1)
    rates = spark.createDataFrame([("gold", dt.date(2021, 1, k), k, dt.datetime(2021, 1, k)) for k in range(4, 20)],
                                  "instrument string, date date, buying_price int, loaded_at timestamp")
    rates = rates.withColumn("buying_price", F.col("buying_price").cast("decimal(18,4)"))
    entries = spark.createDataFrame([(1, dt.datetime(2021, 1, 5)), (2, dt.datetime(2021, 1, 5)), (2, dt.datetime(2021, 3, 1))],
                                    "portfolio_id int, recorded_at timestamp").selectExpr(
        "portfolio_id", "'gold' AS instrument", "to_date(recorded_at) AS date", "recorded_at")
    last, until = (F.lit(dt.datetime(2021, m, 1)) for m in (2, 4))
    found = account_updates.affected_accounts(rates, entries, dt.date(2020, 1, 1), day, last, until)
    assert [tuple(r) for r in found.collect()] == [(2, dt.date(2021, 3, 1))]


def test_stored_values_of_other_accounts_and_days_are_not_compared(spark):
    store = TableStore(spark, new_run_folder(spark, "test-values"))
    for run, values in (("1", [(1, 3, 1), (1, 4, 1), (2, 3, 1), (2, 4, 1)]), ("2", [(2, 4, 5)])):
        store.write(account_updates.TABLE, run, spark.createDataFrame(values, "portfolio_id long, day int, profit int").selectExpr(
            "portfolio_id", "make_date(2021, 1, day) AS date", "0 AS total_investment_in_tl", "0 AS total_assets_in_tl",
            "profit", f"'{run}' AS run"))
    affected = spark.createDataFrame([(2, dt.date(2021, 1, 4))], "portfolio_id long, first_day date")
    found = account_updates.current_values(store, affected)
    assert [(r[0], r[1].day, r["profit"]) for r in found.collect()] == [(2, 4, 5)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Join")  # the join comes first
