"""Ledger operators.

A ledger row may be delivered several times with one ``entry_id``; such rows
are exact copies and count once.  Amounts are plain sums: sales are negative
rows that net off, and NULL amounts add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,4)"
AMOUNTS = ("buy_amount", "paid_amount_in_tl")


VALUATION_COLUMNS = ("entry_id", "portfolio_id", "instrument", "date",
                     "buy_amount", "paid_amount_in_tl", "recorded_at")


def unique_entries(ledger: DataFrame, columns=VALUATION_COLUMNS) -> DataFrame:
    """One row per ``entry_id``, keeping ``columns``.

    Repeated deliveries of an entry are exact copies, so a keys-only
    ``distinct`` over the projected columns removes them.  It runs as a hash
    aggregate with map-side combine (no sort, no value buffers), and the
    near-unique ids spread evenly even when one account owns many rows.
    """
    cols = [c for c in columns if c in ledger.columns]
    return ledger.select(*cols).distinct()


def usable_entries(ledger: DataFrame) -> DataFrame:
    """Unique entries with a non-NULL instrument code (codes kept as stored)."""
    return unique_entries(ledger).where(F.col("instrument").isNotNull())


def entries_near_their_sums(ledger: DataFrame) -> DataFrame:
    """Usable entries with their ``year``, dealt by account, instrument and year.

    Copies of an entry and the entries summed with it then share a task, so sums by
    these three and any other column move no entry again.  By year, the entries of a
    large account still spread over many tasks.
    """
    keys = ("portfolio_id", "instrument", "year")
    rows = ledger.where(F.col("instrument").isNotNull()).select(*VALUATION_COLUMNS, F.year("date").alias("year"))
    return rows.repartition(*keys).distinct()


def daily_totals(entries: DataFrame, keys=("instrument", "date")) -> DataFrame:
    """Sums of units and money paid per key; NULL where all values are NULL."""
    return entries.groupBy(*keys).agg(
        *[F.sum(c).cast(AMOUNT_TYPE).alias(c) for c in AMOUNTS])
