"""Accounts valued for every day of a window, without a row per holding and day.

What an account is worth on a day is the sum of all units it bought until then,
each times its instrument's price of that day.  So the entries of an account are
added up as they stream by, as vectors with one place per day: only entries and
results move between machines, never their product with the days of the window.

All sums are exact.  Amounts and prices are whole numbers of their last decimal
place, in 64 bits where these suffice and in Python's numbers otherwise.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The functions below run on executors; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS = 1000
_ROOM = 2.0 ** 61


class Curves(NamedTuple):
    """Prices of all instruments for each window day, and the day from which an
    entry of each day counts; the last row stands for instruments without prices."""
    names: pa.Array
    prices: np.ndarray
    counts_from: np.ndarray


class Sums(NamedTuple):
    """Accounts with what each paid and is worth, one column per day."""
    ids: np.ndarray
    first: np.ndarray
    cost: np.ndarray
    value: np.ndarray


def places(amount: str) -> Column:
    """A decimal with four places as a whole number; NULL is 0."""
    return F.coalesce((F.col(amount) * 10000).cast("long"), F.lit(0))


def curves(days: DataFrame, start, length: int) -> Curves:
    """From ``days``: instrument, date, price, effective (NULL: never), with every
    instrument on each of the ``length`` days from ``start``.

    This is ten bytes per instrument and day: 15 MB for 4,000 instruments and a year.
    """
    never = F.lit(length)
    day = F.struct(F.date_diff("date", F.lit(start)).alias("day"), places("price").alias("price"),
                   F.coalesce(F.date_diff("effective", F.lit(start)), never).cast("short").alias("effective"))
    rows = (days.groupBy("instrument").agg(F.array_sort(F.collect_list(day)).alias("days"))
            .select("instrument", F.col("days.price").alias("price"), F.col("days.effective").alias("effective")).toArrow())

    def table(column: str, dtype) -> np.ndarray:
        flat = rows[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return flat.astype(dtype).reshape(rows.num_rows, length)
    prices = np.vstack([table("price", np.int64), np.zeros((1, length), np.int64)])
    counts_from = np.full((rows.num_rows + 1, length + 1), length, np.int16)
    counts_from[:-1, :-1] = table("effective", np.int16)
    return Curves(rows["instrument"].combine_chunks().cast(pa.string()), prices, counts_from)


def add_up(batches: Iterator[pa.RecordBatch], prices: Curves) -> Iterator[Sums]:
    """Sums of every account in ``batches``, whose entries follow one another."""
    length = prices.prices.shape[1]
    days = np.arange(length, dtype=np.int16)
    top = np.abs(prices.prices).max(axis=1, initial=0).astype(float)
    last = None
    for batch in (b.slice(k, ROWS) for b in batches for k in range(0, b.num_rows, ROWS)):
        ids, first, day, units, paid = (batch[c].to_numpy(zero_copy_only=False) for c in (
            "portfolio_id", "first", "day", "units", "paid"))
        known = pc.fill_null(pc.index_in(batch["instrument"].cast(pa.string()), prices.names), len(prices.names)).to_numpy()
        reach = np.abs(units.astype(float)) @ top[known] + np.abs(paid.astype(float)).sum() * 1e4
        if last is not None:
            reach += float(np.abs(last.value).max()) + float(np.abs(last.cost).max()) * 1e4
        number = np.int64 if reach < _ROOM else object
        counted = days >= prices.counts_from[known, np.minimum(day, length)][:, None]
        starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        value = np.add.reduceat(prices.prices[known].astype(number) * units.astype(number)[:, None] * counted, starts, axis=0)
        cost = np.add.reduceat(paid.astype(number)[:, None] * counted, starts, axis=0)
        if last is not None and last.ids[0] == ids[0]:
            value[0] += last.value[0].astype(number)
            cost[0] += last.cost[0].astype(number)
        elif last is not None:
            yield last
        sums = Sums(ids[starts], first[starts], cost, value)
        if len(starts) > 1:
            yield Sums(*[part[:-1] for part in sums])
        last = Sums(*[part[-1:] for part in sums])
    if last is not None:
        yield last


def decimals(numbers: np.ndarray, kind: pa.Decimal128Type) -> pa.Array:
    """A column of decimals from whole numbers of their last place."""
    if numbers.dtype == object:
        data = b"".join(int(n).to_bytes(16, "little", signed=True) for n in numbers)
    else:
        data = np.column_stack([numbers, numbers >> 63]).astype("<i8").tobytes()
    return pa.Array.from_buffers(kind, len(numbers), [None, pa.py_buffer(data)])


def map_accounts(entries: DataFrame, prices: Curves, schema: str,
                 finish: Callable[[Sums], list[pa.Array]]) -> DataFrame:
    """Rows of ``schema`` that ``finish`` makes of the sums of each account.

    ``entries``: portfolio_id, instrument, day (number in the window), first (the
    first day asked for), units and paid as ``places``.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    target = to_arrow_schema(_parse_datatype_string(schema))
    # A plain tuple, as broadcasts are read where this package may not be installed.
    shared = entries.sparkSession.sparkContext.broadcast(tuple(prices))

    def run(batches):
        for sums in add_up(batches, Curves(*shared.value)):
            yield pa.RecordBatch.from_arrays(finish(sums), schema=target)

    return entries.repartition("portfolio_id").sortWithinPartitions("portfolio_id").mapInArrow(run, schema)


def every_day(start: int) -> Callable[[Sums], list[pa.Array]]:
    """Account, date, cost, value and profit for each day from an account's first one;
    ``start`` is the window's first day, counted from 1970."""
    def finish(sums: Sums) -> list[pa.Array]:
        day = np.arange(sums.value.shape[1])
        asked = day >= sums.first[:, None]
        account, number = np.nonzero(asked)
        cost, value = sums.cost[asked], sums.value[asked]
        return [pa.array(sums.ids[account]), pa.array((start + number).astype(np.int32)).cast(pa.date32()),
                decimals(cost, pa.decimal128(18, 4)), decimals(value, pa.decimal128(38, 8)),
                decimals(value - cost * 10000, pa.decimal128(38, 8))]
    return finish


def worst_fall(start: int) -> Callable[[Sums], list[pa.Array]]:
    """Account, last value, greatest fall and the two days between which it fell, NULL
    if it never did; of equal falls the one with the earliest trough, then peak."""
    def finish(sums: Sums) -> list[pa.Array]:
        value, each = sums.value, np.arange(len(sums.ids))
        highest = np.maximum.accumulate(value, axis=1)
        fall = highest - value
        trough = fall.argmax(axis=1)
        peak = (value == highest[each, trough][:, None]).argmax(axis=1)
        worst = fall[each, trough]
        never = (worst == 0).astype(bool)
        dates = [pa.array((start + d).astype(np.int32), mask=never).cast(pa.date32()) for d in (peak, trough)]
        return [pa.array(sums.ids), decimals(value[:, -1], pa.decimal128(38, 8)), decimals(worst, pa.decimal128(38, 8)), *dates]
    return finish
