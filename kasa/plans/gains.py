"""Realised gains: what each sale earned over the purchases it used up.

Purchases of an account and instrument lie end to end on one line of units, the
earliest first, and sales use that line up from its beginning.  A sale therefore
covers one stretch of it, from where the sale before it stopped.  The end of the
stretch is the sum of all units sold, less those that found nothing to sell: a
running minimum keeps the worst shortage so far.  The cost of a stretch is the
difference between the money paid up to its end and up to its beginning.  So no
sale is ever paired with its purchases, however many it takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kasa.operators.asof import AMOUNT_TYPE
from kasa.sources import tables

SERIES = ["portfolio_id", "instrument"]
ENTRY = ["entry_id", *SERIES, "date", "buy_amount", "paid_amount_in_tl"]
BOOKS = ("ledger", "trades")


def booked_entries(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and sales of both books, repeated deliveries counted once."""
    both = [tables.read_table(spark, root, book, *ENTRY).select(F.lit(book).alias("book"), *ENTRY) for book in BOOKS]
    complete = "instrument IS NOT NULL AND paid_amount_in_tl IS NOT NULL AND buy_amount != 0"
    return both[0].unionByName(both[1]).where(complete).distinct()


def match_sales(entries: DataFrame) -> DataFrame:
    """Every sale with the units and the money of the purchases it used up.

    ``entries``: book and the ENTRY columns, amounts neither NULL nor 0.  A sale
    takes from purchases dated on or before it that earlier sales left over,
    earliest first; entries of a day are ordered by entry_id, then book.  Units
    sold beyond the purchases stay unmatched for good.
    """
    sale, units, paid = F.col("buy_amount") < 0, F.abs("buy_amount"), F.col("paid_amount_in_tl")
    # Purchases of a day stand before its sales, which may use all of them.
    by_time = Window.partitionBy(*SERIES).orderBy("date", sale, "entry_id", "book")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def total(value):
        return F.coalesce(F.sum(value).over(so_far), F.lit(0))

    summed = entries.select("*", total(F.when(~sale, units)).alias("_bought"), total(F.when(sale, units)).alias("_sold"),
                            total(F.when(~sale, paid)).alias("_paid"))
    shortage = F.least(F.min(F.col("_bought") - F.col("_sold")).over(so_far), F.lit(0))
    used = summed.withColumn("_used", F.col("_sold") + shortage)
    used = used.withColumn("matched_units", F.col("_used") - F.coalesce(F.lag("_used").over(by_time), F.lit(0)))

    # On the line of units, a purchase stands where it begins and a sale where it ends.
    place = F.when(sale, F.col("_used")).otherwise(F.col("_bought") - units)
    by_place = Window.partitionBy(*SERIES).orderBy("_place", sale, "date", "entry_id", "book")
    purchase = F.struct(F.col("_place").alias("start"), (F.col("_paid") - paid).alias("before"),
                        (paid.cast("double") / units.cast("double")).alias("price"))
    lots = used.withColumn("_place", place).withColumn("_lot", F.last(F.when(~sale, purchase), ignorenulls=True).over(
        by_place.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # Whole purchases are summed exactly; only the part of the last one is rounded.
    spent = F.struct(F.coalesce("_lot.before", F.lit(0)).alias("whole"), F.coalesce(
        (F.col("_place") - F.col("_lot.start")).cast("double") * F.col("_lot.price"), F.lit(0.0)).alias("part"))
    ends = lots.withColumn("_spent", F.when(sale, spent))
    ends = ends.withColumn("_last", F.last("_spent", ignorenulls=True).over(
        by_place.rowsBetween(Window.unboundedPreceding, -1)))
    cost = ((F.col("_spent.whole") - F.coalesce("_last.whole", F.lit(0))).cast("double")
            + F.col("_spent.part") - F.coalesce("_last.part", F.lit(0.0)))
    proceeds = -paid.cast("double") * F.col("matched_units").cast("double") / units.cast("double")
    return ends.where(sale).select(
        "book", "entry_id", *SERIES, "date", units.cast(AMOUNT_TYPE).alias("units"),
        F.col("matched_units").cast(AMOUNT_TYPE).alias("matched_units"), cost.alias("cost"),
        proceeds.alias("proceeds"), (proceeds - cost).alias("gain"))


def realized_gains(spark: SparkSession, root: str) -> DataFrame:
    """Gain or loss of every sale in the ledger and the trades, first in, first out."""
    return match_sales(booked_entries(spark, root))
