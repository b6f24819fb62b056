"""The stored price history: collapsing repeated loads to one row per key.

``daily_rates`` keeps every load: exact repeats and reloads of the same
instrument and date with a different price.  The clean history keeps, per
instrument and date, the row with the latest ``loaded_at``, then the larger
price, a NULL price ranking lowest.

The choice is an ordinary ``max`` over a struct, so it aggregates partially
on the map side: a hot instrument shuffles one row per key and partition,
never all of its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["instrument", "date"]
PRICE = "buying_price"


def _winner(loaded_at: str = "loaded_at") -> F.Column:
    return F.max(F.struct(
        F.col(loaded_at).alias("loaded_at"),
        F.col(PRICE).isNotNull().alias("has_price"),
        F.col(PRICE).alias("price")))


def collapse_rates(rates: DataFrame) -> DataFrame:
    """One row per instrument and date: ``instrument, date, buying_price``."""
    return (rates.groupBy(*KEYS).agg(_winner().alias("w"))
            .select(*KEYS, F.col("w.price").alias(PRICE)))


def dedupe_rates(rates: DataFrame) -> DataFrame:
    """Collapsed history with its load time and a report of repeats.

    ``copies`` counts the raw rows of the key; ``conflicting`` is true when
    they hold more than one distinct price, NULL counting as a value.
    """
    agg = rates.groupBy(*KEYS).agg(
        _winner().alias("w"),
        F.count(F.lit(1)).alias("copies"),
        F.min(PRICE).alias("lo"),
        F.max(PRICE).alias("hi"),
        F.max(F.col(PRICE).isNull().cast("int")).alias("any_null"),
        F.count(PRICE).alias("non_null"))
    conflicting = (F.col("lo") != F.col("hi")) | (
        (F.col("any_null") == 1) & (F.col("non_null") > 0))
    return agg.select(
        *KEYS, F.col("w.price").alias(PRICE), F.col("w.loaded_at").alias("loaded_at"),
        "copies", F.coalesce(conflicting, F.lit(False)).alias("conflicting"))


def in_window(history: DataFrame, start, end) -> DataFrame:
    """Rows dated from ``start`` to ``end``, both inclusive."""
    return history.where(F.col("date").between(F.lit(start), F.lit(end)))


def latest_per_instrument(history: DataFrame) -> DataFrame:
    """The newest whole record of each instrument (its price, NULL kept)."""
    return (history.groupBy("instrument")
            .agg(F.max_by(F.struct("date", PRICE), "date").alias("r"))
            .select("instrument", "r.date", F.col(f"r.{PRICE}").alias(PRICE)))
