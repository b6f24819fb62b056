"""Forecasting each instrument's buying price for the coming days.

The best guess for a price that wanders is its last value, moved by its drift if
there is one.  The drift is the mean daily log return of the whole history, with
weights that halve every ``half_life`` days, and it is shrunk towards 0 by as
much as its own uncertainty accounts for.  All sums are native aggregates, one
row per instrument.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kasa.functions.dates import as_date
from kasa.operators import history as hist
from kasa.sources import tables


def fit_and_forecast(history: DataFrame, horizon: int = 7, half_life: int = 90) -> DataFrame:
    """Forecasts from a collapsed history (instrument, date, buying_price)."""
    series = Window.partitionBy("instrument").orderBy("date")
    value = F.log(F.col("buying_price").cast("double"))
    steps = history.where(F.col("buying_price") > 0).select(
        "instrument", "date", value.alias("value"), (value - F.lag(value).over(series)).alias("change"),
        F.date_diff("date", F.lag("date").over(series)).alias("days"),
        F.date_diff(F.max("date").over(Window.partitionBy("instrument")), "date").alias("age"))
    w = F.exp(-math.log(2) / half_life * F.col("age"))
    fit = steps.groupBy("instrument").agg(
        F.max("date").alias("trained_to"), F.min("date").alias("trained_from"),
        F.count(F.lit(1)).alias("observations"), F.max_by("value", "date").alias("last"),
        F.sum(w * F.col("change")).alias("wr"), F.sum(w * F.col("days")).alias("wd"),
        F.sum(w * F.col("change") ** 2 / F.col("days")).alias("wrr"),
        F.sum(F.when(F.col("days") > 0, w)).alias("w"), F.sum(w * w * F.col("days")).alias("wwd"))
    drift = F.col("wr") / F.col("wd")
    variance = (F.col("wrr") - 2 * drift * F.col("wr") + drift * drift * F.col("wd")) / F.col("w")
    doubt = variance * F.col("wwd") / F.col("wd") ** 2
    shrunk = F.when(drift * drift > doubt, drift - doubt / drift).otherwise(0.0)
    return fit.select("*", shrunk.alias("drift"), F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")).select(
        "instrument", F.date_add("trained_to", F.col("h")).alias("forecast_date"),
        F.col("h").alias("horizon_days"),
        F.exp(F.col("last") + F.col("drift") * F.col("h")).cast("decimal(18,4)").alias("forecast_price"),
        "trained_from", "trained_to", "observations")


def forecast_closing_price(spark: SparkSession, root: str, horizon: int = 7, cutoff=None) -> DataFrame:
    """Forecast every instrument's buying price ``horizon`` days ahead.

    ``cutoff`` (a date) trains on history up to that day only, so forecasts
    can be checked against the prices that followed.
    """
    rates = tables.daily_rates(spark, root)
    if cutoff is not None:
        rates = rates.where(F.col("date") <= F.lit(as_date(cutoff)))
    return fit_and_forecast(hist.collapse_rates(rates), horizon)
