"""Checks of the ledger against what was known when an entry was made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kasa.operators import history as hist
from kasa.operators import ledger as led
from kasa.operators.asof import asof_fill, latest_known
from kasa.session import new_run_folder
from kasa.sources import tables
from kasa.sources.store import TableStore


# Loads that each price date remembers: those of about a week.
NEAR = 6


def with_near_loads(rates: DataFrame) -> DataFrame:
    """One row per instrument and price date with ``near``: the last loads of this and
    earlier dates, newest first, as (date, loaded_at, has_value, buying_price)."""
    load = F.struct("date", "loaded_at", F.col("buying_price").isNotNull().alias("has_value"), "buying_price")
    loads = rates.select("instrument", "date", load.alias("_load")).distinct()
    last = Window.partitionBy("instrument").orderBy("_load").rowsBetween(1 - NEAR, Window.currentRow)
    near = loads.withColumn("near", F.reverse(F.collect_list("_load").over(last)))
    return near.groupBy("instrument", "date").agg(F.max_by("near", "_load").alias("near"))


def prices_as_known(ledger: DataFrame, rates: DataFrame) -> DataFrame:
    """Each ledger entry with the market price known when it was recorded and the
    one known today, both of the newest price date on or before its trade day.

    ``ledger``: entries as delivered, repeats included.  ``rates``: all loads of
    the price history.  Of the last loads before a trade day, the newest one is the
    price known today and the newest one loaded in time is the price known then.
    Only entries recorded before all of these loads are looked up by both times,
    among the loads of their instruments; they are stored first, as mostly there are none.
    """
    spark, keys = ledger.sparkSession, ["instrument", "date", "recorded_at"]
    usable = ledger.where(F.col("instrument").isNotNull())
    near = asof_fill(usable.select("instrument", "date").distinct(), with_near_loads(rates), ["instrument"], ["near"])
    near = near.select("instrument", "date", "near")
    found = F.get(F.filter("near", lambda load: load["loaded_at"] <= F.col("recorded_at")), F.lit(0))
    early = usable.select(*keys).join(near, ["instrument", "date"]).where(found.isNull() & (F.size("near") == NEAR))
    asked = TableStore(spark, new_run_folder(spark, "prices_as_known")).write(
        "early_entries", "01", early.select(*keys).distinct())
    priced = (led.usable_entries(ledger).join(near, ["instrument", "date"], "left")
              .withColumn("final", F.get("near", F.lit(0))).withColumn("found", found).drop("near"))
    if not asked.isEmpty():
        loads = rates.join(asked.select("instrument").distinct(), "instrument", "left_semi")
        older = latest_known(asked, loads, "recorded_at", "loaded_at", "buying_price")
        priced = priced.join(older, keys, "left").withColumn("found", F.coalesce("found", "known"))
    product = (F.col("buy_amount") * F.col("found.buying_price")).cast("double")
    return priced.select(
        "entry_id", "portfolio_id", "instrument", "date", "recorded_at", F.col("found.date").alias("known_date"),
        F.col("found.buying_price").alias("known_price"), F.col("final.date").alias("final_date"),
        F.col("final.buying_price").alias("final_price"),
        F.when(product != 0, F.col("paid_amount_in_tl").cast("double") / product).alias("paid_ratio"))


def ledger_prices_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Market prices then and now beside every payment, to audit entries and later
    price corrections."""
    return prices_as_known(tables.ledger(spark, root), tables.daily_rates(spark, root))


# An independent statement of the result in plain SQL (DuckDB dialect), used by the tests.
LEDGER_PRICES_AS_KNOWN_SQL = """
WITH e AS (SELECT DISTINCT entry_id, portfolio_id, instrument, date, recorded_at, buy_amount, paid_amount_in_tl
           FROM ledger WHERE instrument IS NOT NULL),
p AS (SELECT e.entry_id, r.date, r.buying_price, r.loaded_at <= e.recorded_at AS known,
             row_number() OVER (PARTITION BY e.entry_id, r.loaded_at <= e.recorded_at
                                ORDER BY r.date DESC, r.loaded_at DESC, r.buying_price DESC NULLS LAST) AS k,
             row_number() OVER (PARTITION BY e.entry_id
                                ORDER BY r.date DESC, r.loaded_at DESC, r.buying_price DESC NULLS LAST) AS k_all
      FROM e JOIN daily_rates r ON r.instrument = e.instrument AND r.date <= e.date)
SELECT e.entry_id, portfolio_id, e.instrument, e.date, recorded_at, a.date AS known_date, a.buying_price AS known_price,
       f.date AS final_date, f.buying_price AS final_price,
       paid_amount_in_tl::DOUBLE / nullif(buy_amount::DOUBLE * a.buying_price::DOUBLE, 0) AS paid_ratio
FROM e LEFT JOIN p a ON a.entry_id = e.entry_id AND a.known AND a.k = 1
LEFT JOIN p f ON f.entry_id = e.entry_id AND f.k_all = 1
"""
