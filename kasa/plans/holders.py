"""Distinct account holders over any months, from small stored sketches.

A sketch of fixed size (HyperLogLog) stands for the accounts that traded an
instrument in one month.  Sketches merge without counting an account twice, so
any range of months is answered from the stored ones alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasa.functions.dates import as_date
from kasa.session import new_run_folder
from kasa.sources import tables
from kasa.sources.store import TableStore

TABLE = "holders_by_month"
#: Sketches of 2^13 registers are off by about one percent, rarely by three.
_REGISTERS = 13


def summarize_months(ledger: DataFrame) -> DataFrame:
    """One sketch of the account ids per instrument and month of trade."""
    month = F.trunc("date", "month").alias("month")
    return ledger.groupBy("instrument", month).agg(F.hll_sketch_agg("portfolio_id", F.lit(_REGISTERS)).alias("accounts"))


def add_entries(store: TableStore, ledger: DataFrame, until: int) -> None:
    """Add the entries recorded since the last call and before ``until``
    (microseconds since 1970) to the stored sketches, reading no others."""
    last = store.latest(TABLE)
    if last is not None and f"{until:020d}" <= last:
        return
    new = ledger.where(F.col("recorded_at") < F.timestamp_micros(F.lit(until)))
    if last is not None:
        new = new.where(F.col("recorded_at") >= F.timestamp_micros(F.lit(int(last))))
    store.write(TABLE, f"{until:020d}", summarize_months(new))


def yearly_periods(store: TableStore) -> DataFrame:
    """For each month with an entry, the twelve months that end with it."""
    months = store.read_all(TABLE).select(F.col("month").alias("to_month")).distinct()
    return months.select(F.add_months("to_month", -11).alias("from_month"), "to_month")


def holders_in(store: TableStore, periods: DataFrame) -> DataFrame:
    """About how many accounts traded each instrument in each of ``periods``
    (from_month, to_month: first days of months, both inclusive)."""
    months = periods.distinct().where("from_month <= to_month").select(
        "*", F.explode(F.sequence("from_month", "to_month", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    sketches = store.read_all(TABLE).where("instrument IS NOT NULL")
    return (sketches.join(months, "month").groupBy("instrument", "from_month", "to_month")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("holders")))


def active_holders_by_period(spark: SparkSession, root: str, periods: Sequence[tuple[dt.date, dt.date]] | None = None,
                             store: TableStore | None = None) -> DataFrame:
    """Approximate number of accounts that traded each instrument in ranges of
    months, by default every twelve months up to a month with an entry."""
    store = store or TableStore(spark, new_run_folder(spark, "active_holders_by_period"))
    ledger = tables.read_table(spark, root, "ledger", "portfolio_id", "instrument", "date", "recorded_at")
    newest = ledger.agg(F.unix_micros(F.max("recorded_at"))).first()[0] or 0
    add_entries(store, ledger, newest + 1)
    if periods is None:
        return holders_in(store, yearly_periods(store))
    asked = [(as_date(a).replace(day=1), as_date(b).replace(day=1)) for a, b in periods]
    return holders_in(store, spark.createDataFrame(asked, "from_month date, to_month date"))
