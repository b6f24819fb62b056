"""As-of operators written as window functions.

Spark has no as-of join.  A range join ``a.date >= b.date`` pairs every day
with every earlier price and grows quadratically, so each as-of operator here
is a ``union`` of the two sides followed by one window sorted by date:

* a running total attaches to every price row the sums of all earlier ledger
  rows (ledger rows sort before a price row of the same day);
* a forward fill carries the newest record to every later calendar day.

Both need one shuffle on the series key.  Callers aggregate the ledger to one
row per key and day first, so a window partition holds at most a few rows
per calendar day however large the ledger is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kasa.functions.dates import days_between

AMOUNT_TYPE = "decimal(18,4)"
PRICE_TYPE = "decimal(18,4)"
VALUE_TYPE = "decimal(38,8)"


def date_spine(keys: DataFrame, start, end) -> DataFrame:
    """Every row of ``keys`` times every day from ``start`` to ``end``.

    A generator, not a join: each key row explodes its own date sequence.
    A reversed range gives no rows.
    """
    days = days_between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return keys.select(*keys.columns, F.explode(days).alias("date"))


def _running(keys: Sequence[str]) -> Window:
    return (Window.partitionBy(*keys).orderBy("date", "_kind")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def attach_running_totals(prices: DataFrame, totals: DataFrame,
                          keys: Sequence[str] = ("instrument",)) -> DataFrame:
    """Each price row with the sums of all ledger totals dated on or before it.

    ``prices``: keys, date, buying_price.  ``totals``: keys, date, buy_amount,
    paid_amount_in_tl (one row per key and day).  The sums are NULL when no
    ledger row precedes the price row.
    """
    keys = list(keys)
    nul = F.lit(None)
    p = prices.select(*keys, "date", F.lit(1).alias("_kind"),
                      F.col("buying_price").cast(PRICE_TYPE).alias("buying_price"),
                      nul.cast(AMOUNT_TYPE).alias("_du"), nul.cast(AMOUNT_TYPE).alias("_dc"))
    t = totals.select(*keys, "date", F.lit(0).alias("_kind"),
                      nul.cast(PRICE_TYPE).alias("buying_price"),
                      F.col("buy_amount").cast(AMOUNT_TYPE).alias("_du"),
                      F.col("paid_amount_in_tl").cast(AMOUNT_TYPE).alias("_dc"))
    w = _running(keys)
    return (p.unionByName(t)
            .select(*keys, "date", "_kind", "buying_price",
                    F.sum("_du").over(w).cast(AMOUNT_TYPE).alias("buy_amount"),
                    F.sum("_dc").over(w).cast(AMOUNT_TYPE).alias("paid_amount_in_tl"))
            .where(F.col("_kind") == 1).drop("_kind"))


def asof_fill(spine: DataFrame, records: DataFrame, keys: Sequence[str],
              value_cols: Sequence[str]) -> DataFrame:
    """Backward, inclusive as-of join of ``records`` onto ``spine``.

    Every spine row gets ``price_date`` (the greatest record date on or before
    it) and that record's ``value_cols`` whole: a NULL in the newest record is
    kept, an older value is never used.  No record gives NULLs.
    """
    keys = list(keys)
    rec = F.struct(F.col("date").alias("price_date"), *[F.col(c) for c in value_cols])
    r = records.select(*keys, "date", F.lit(0).alias("_kind"), rec.alias("_rec"))
    rec_type = r.schema["_rec"].dataType
    s = spine.select(*keys, "date", F.lit(1).alias("_kind"),
                     F.lit(None).cast(rec_type).alias("_rec"))
    w = _running(keys)
    return (r.unionByName(s)
            .select(*keys, "date", "_kind",
                    F.last("_rec", ignorenulls=True).over(w).alias("_rec"))
            .where(F.col("_kind") == 1)
            .select(*keys, "date", "_rec.*"))


def carry_forward_holdings(spine: DataFrame, prices: DataFrame, totals: DataFrame,
                           keys: Sequence[str] = ("instrument",)) -> DataFrame:
    """Running totals at price rows, carried forward to every spine day.

    One shuffle and one sort serve both windows: rows are ordered by day, then
    ledger rows, price rows and calendar rows.  The record of a price row holds
    its price and the sums up to its own date, so a purchase on an unquoted
    day shows from the next quoted day on, and a NULL price stays NULL.

    Returns keys, date, price_date, buying_price, buy_amount, paid_amount_in_tl.
    """
    keys = list(keys)
    nul = F.lit(None)
    t = totals.select(*keys, "date", F.lit(0).alias("_kind"),
                      nul.cast(PRICE_TYPE).alias("_p"),
                      F.col("buy_amount").cast(AMOUNT_TYPE).alias("_du"),
                      F.col("paid_amount_in_tl").cast(AMOUNT_TYPE).alias("_dc"))
    p = prices.select(*keys, "date", F.lit(1).alias("_kind"),
                      F.col("buying_price").cast(PRICE_TYPE).alias("_p"),
                      nul.cast(AMOUNT_TYPE).alias("_du"), nul.cast(AMOUNT_TYPE).alias("_dc"))
    s = spine.select(*keys, "date", F.lit(2).alias("_kind"),
                     nul.cast(PRICE_TYPE).alias("_p"),
                     nul.cast(AMOUNT_TYPE).alias("_du"), nul.cast(AMOUNT_TYPE).alias("_dc"))
    w = _running(keys)
    summed = t.unionByName(p).unionByName(s).select(
        *keys, "date", "_kind", "_p",
        F.sum("_du").over(w).alias("_u"), F.sum("_dc").over(w).alias("_c"))
    rec = F.when(F.col("_kind") == 1, F.struct(
        F.col("date").alias("price_date"),
        F.col("_p").alias("buying_price"),
        F.col("_u").cast(AMOUNT_TYPE).alias("buy_amount"),
        F.col("_c").cast(AMOUNT_TYPE).alias("paid_amount_in_tl")))
    return (summed.select(*keys, "date", "_kind",
                          F.last(rec, ignorenulls=True).over(w).alias("_rec"))
            .where(F.col("_kind") == 2)
            .select(*keys, "date", "_rec.*"))


def exact(c: Column) -> Column:
    """A sum of values with room to add or subtract another: two decimal(38,8)
    would lose their last decimal place."""
    return c.cast("decimal(36,8)")


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def valuation_columns(price: Column, units: Column, cost: Column) -> list[Column]:
    """Closing price, units, cost, market value and profit, NULL read as 0.

    Units times price is exact: decimal(18,4) by decimal(18,4) is
    decimal(37,8), widened to decimal(38,8).  Profit is taken before that
    widening, which would cost the difference its last decimal place.
    """
    p = zero_if_null(price).cast(PRICE_TYPE)
    u = zero_if_null(units).cast(AMOUNT_TYPE)
    c = zero_if_null(cost).cast(AMOUNT_TYPE)
    value = (u * p).cast(VALUE_TYPE)
    return [p.alias("closing_price"), u.alias("total_buy_amount"),
            c.alias("total_investment_in_tl"), value.alias("total_assets_in_tl"),
            (u * p - c).cast(VALUE_TYPE).alias("profit")]


def latest_known(asked: DataFrame, records: DataFrame, seen: str, loaded: str,
                 value: str, key: str = "instrument") -> DataFrame:
    """The newest record dated on or before a day that was loaded by a given time.

    ``asked``: distinct rows of ``key``, date and ``seen``.  ``records``: ``key``,
    date, ``loaded``, ``value``.  Adds the record as ``known`` (date, ``loaded``,
    has_value, ``value``), NULL if there was none.  Among records of one date the
    latest loaded wins, then the larger value, NULL lowest.

    Two conditions on two times can't be met by one sorted window, and a join on
    both grows with the square of the history.  The days up to a given one are
    therefore put together from blocks of 1, 2, 4, ... days, at most one of each
    size.  Within a block only the load time is left to compare, so a running
    maximum serves.  A record lies in one block of each size, about twelve for
    ten years of days.
    """
    first, last = records.agg(F.min("date"), F.max("date")).first()
    first, last = first or dt.date(1970, 1, 1), last or dt.date(1970, 1, 1)
    sizes = range(((last - first).days + 1).bit_length())

    def blocks(number: Column, in_use: Callable[[int], Column], shift: int) -> Column:
        found = [F.when(in_use(k), F.struct(F.lit(k).alias("size"), (F.shiftright(number, k) - shift).alias("block")))
                 for k in sizes]
        return F.explode(F.array_compact(F.array(*found)))

    day = F.date_diff(F.least("date", F.lit(last)), F.lit(first))
    record = F.struct("date", loaded, F.col(value).isNotNull().alias("has_value"), value)
    known = records.select(key, F.col(loaded).alias("_at"), F.lit(0).alias("_kind"), record.alias("_record"),
                           F.lit(None).cast("date").alias("date"), blocks(day, lambda k: F.lit(True), 0).alias("_in"))
    # The days before number n are, for every bit of n, the block that ends there.
    end = F.greatest(day + 1, F.lit(0))
    wanted = asked.select(key, F.col(seen).alias("_at"), F.lit(1).alias("_kind"),
                          F.lit(None).cast(known.schema["_record"].dataType).alias("_record"), "date",
                          blocks(end, lambda k: F.shiftright(end, k) % 2 == 1, 1).alias("_in"))
    by_time = (Window.partitionBy(key, "_in").orderBy("_at", "_kind")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (known.unionByName(wanted).withColumn("known", F.max("_record").over(by_time)).where("_kind = 1")
             .groupBy(key, "date", F.col("_at").alias(seen)).agg(F.max("known").alias("known")))
    return asked.select(key, "date", seen).join(found, [key, "date", seen], "left")
