"""Stored daily account values, kept up to date after late prices and payments.

Each run takes in the rows that arrived since the last one, works out which
accounts they touch and from which day on, and values only those accounts and
days anew.  It stores only the rows that changed; the current value of an account
and day is that of the newest run which changed it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasa.functions.dates import DEFAULT_AS_OF, window_bounds
from kasa.operators import history as hist
from kasa.operators import ledger as led
from kasa.plans.accounts import daily_values
from kasa.session import new_run_folder
from kasa.sources import tables
from kasa.sources.store import TableStore

TABLE = "account_values"
KEYS = ["portfolio_id", "date"]
VALUES = ["total_investment_in_tl", "total_assets_in_tl", "profit"]
DEFAULT_SINCE = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)


def current_values(store: TableStore, affected: DataFrame | None = None) -> DataFrame:
    """The stored value of every account and day after all runs so far.

    With ``affected`` (portfolio_id, first_day), only of these accounts, each from
    its first day.  Other rows are left out before values of one day are compared, so
    what is sorted and moved follows the change and not the whole table.
    """
    rows = store.read_all(TABLE)
    if affected is not None:
        rows = rows.join(affected, "portfolio_id").where("date >= first_day")
    return (rows.groupBy(*KEYS).agg(F.max_by(F.struct(*VALUES), "run").alias("_now"))
            .select(*KEYS, "_now.*"))


def _changed_prices(rates: DataFrame, start, end, last, until) -> DataFrame:
    """Per instrument, the first window day whose clean price the new rows change."""
    window = rates.where(F.col("date").between(F.lit(start), F.lit(end)) & (F.col("loaded_at") < until))
    new = F.col("loaded_at") >= last
    touched = window.join(window.where(new).select(*hist.KEYS).distinct(), hist.KEYS, "left_semi")
    before = hist.collapse_rates(touched.where(~new)).select(*hist.KEYS, F.struct("buying_price").alias("_before"))
    now = hist.collapse_rates(touched).join(before, hist.KEYS, "left")
    return (now.where(~F.struct("buying_price").eqNullSafe(F.col("_before")))
            .groupBy("instrument").agg(F.min("date").alias("first_day")))


def affected_accounts(rates: DataFrame, entries: DataFrame, start, end, last, until) -> DataFrame:
    """(portfolio_id, first_day) of all accounts whose values the rows that arrived
    from ``last`` until ``until`` may change; new accounts start with the window."""
    known = entries.where(F.col("recorded_at") < until)
    new = F.col("recorded_at") >= last
    by_entry = known.where(new).select("portfolio_id", F.greatest("date", F.lit(start)).alias("first_day"))
    by_price = known.select("portfolio_id", "instrument").distinct().join(
        _changed_prices(rates, start, end, last, until), "instrument").select("portfolio_id", "first_day")
    first = by_entry.unionByName(by_price).groupBy("portfolio_id").agg(F.min("first_day").alias("first_day"))
    old = known.where(~new).select("portfolio_id", F.lit(True).alias("_old")).distinct()
    first_day = F.when(F.col("_old"), F.col("first_day")).otherwise(F.lit(start))
    return first.join(old, "portfolio_id", "left").select("portfolio_id", first_day.alias("first_day")).where(
        F.col("first_day") <= F.lit(end))


def take_in(store: TableStore, rates: DataFrame, entries: DataFrame, as_of, until: int) -> DataFrame:
    """Bring the stored values up to what is known of rows that arrived before
    ``until`` (microseconds since 1970); return the rows that this changed.

    ``until`` labels the run, so a run that was stopped is done again as a whole
    and one that is complete changes nothing.
    """
    start, end = window_bounds(as_of)
    label, last = f"{until:020d}", store.latest(TABLE)
    before = F.timestamp_micros(F.lit(until))
    prices = hist.in_window(hist.collapse_rates(rates.where(F.col("loaded_at") < before)), start, end)
    known = entries.where(F.col("recorded_at") < before)
    if last is None:
        fresh = daily_values(prices, known, start, end).withColumn("previous_profit", F.lit(None).cast("decimal(38,8)"))
    elif label <= last:
        return store.read(TABLE).limit(0)
    else:
        affected = store.write("affected_accounts", label, affected_accounts(
            rates, entries, start, end, F.timestamp_micros(F.lit(int(last))), before))
        values = daily_values(prices, known.join(affected, "portfolio_id", "left_semi"), start, end, affected)
        stored = current_values(store, affected).select(*KEYS, F.struct(*VALUES).alias("_stored"))
        fresh = (values.join(stored, KEYS, "left").where(~F.struct(*VALUES).eqNullSafe(F.col("_stored")))
                 .select(*KEYS, *VALUES, F.col("_stored.profit").alias("previous_profit")))
    return store.write(TABLE, label, fresh.withColumn("run", F.lit(label)))


def newest_arrival(rates: DataFrame, entries: DataFrame) -> int:
    """Microseconds since 1970 of the last row that arrived in either table."""
    times = [df.agg(F.unix_micros(F.max(column))).first()[0]
             for df, column in ((rates, "loaded_at"), (entries, "recorded_at"))]
    return max((t for t in times if t is not None), default=0)


def update_account_valuation(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, since: dt.datetime = DEFAULT_SINCE,
                             store: TableStore | None = None) -> DataFrame:
    """Account values that changed by the rows which arrived since the last run.

    In a new store, the values known before ``since`` are stored first.
    """
    store = store or TableStore(spark, new_run_folder(spark, "update_account_valuation"))
    rates, entries = tables.daily_rates(spark, root), led.entries_near_their_sums(tables.ledger(spark, root))
    if store.latest(TABLE) is None:
        take_in(store, rates, entries, as_of, int(since.timestamp()) * 1_000_000)
    changed = take_in(store, rates, entries, as_of, newest_arrival(rates, entries) + 1)
    return changed.select(*KEYS, *VALUES, "previous_profit")
