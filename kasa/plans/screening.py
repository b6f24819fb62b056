"""Wild prices in the history, judged by the prices around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kasa.operators.asof import VALUE_TYPE
from kasa.plans.ingest import load_quote_feed, open_store
from kasa.sources.store import TableStore


def _median(values: Column) -> Column:
    """Exact median of a sorted list; of two middle values their mean."""
    n = F.size(values)
    # A sum of two and a half keep every decimal place.
    middle = F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))
    return (middle * F.lit(0.5).cast("decimal(2,1)")).cast(VALUE_TYPE)


def screen(history: DataFrame, reach: int = 10, limit: int = 10) -> DataFrame:
    """``history`` with the median of each price's neighbourhood, the median
    deviation from it, and whether the price is ``wild``.

    The neighbourhood is the price and up to ``reach`` quotes on either side.  A
    price is wild if it is further from the median than ``limit`` times the median
    deviation; one wild price barely moves either.
    """
    around = Window.partitionBy("instrument").orderBy("date").rowsBetween(-reach, reach)
    near = history.where("buying_price IS NOT NULL").withColumn("_near", F.array_sort(F.collect_list("buying_price").over(around)))
    middle = near.withColumn("median_price", _median(F.col("_near")))
    away = F.array_sort(F.transform("_near", lambda p: F.abs(p - F.col("median_price")).cast(VALUE_TYPE)))
    found = middle.withColumn("_away", away).withColumn("median_deviation", _median(F.col("_away")))
    wild = F.abs(F.col("buying_price") - F.col("median_price")) > limit * F.col("median_deviation")
    return found.select("instrument", "date", "buying_price", "median_price", "median_deviation", wild.alias("wild"))


def screen_price_history(spark: SparkSession, root: str, reach: int = 10, limit: int = 10,
                         store: TableStore | None = None) -> DataFrame:
    """Load the quote feed, then store the history without its wild prices
    (``screened_history``) and these apart (``wild_prices``); return the latter."""
    store = open_store(spark, "screen_price_history", store)
    judged = store.write("judged_prices", "04-screen", screen(load_quote_feed(spark, root, store), reach, limit))
    store.write("screened_history", "04-screen", judged.where("NOT wild").select("instrument", "date", "buying_price"))
    return store.write("wild_prices", "04-screen", judged.where("wild").drop("wild"))
