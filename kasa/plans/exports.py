"""Exports and landing: the history as CSV, feed quotes as landing CSV,
positional loads into staging, and a wildcard scan of per-instrument folders."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from kasa.operators import history as hist
from kasa.plans import ingest as ing
from kasa.session import new_run_folder
from kasa.sources import csv_io
from kasa.sources import feed as fd
from kasa.sources import tables
from kasa.sources.store import TableStore
from kasa.sources.wildcard import scan_prefixed_folders

log = logging.getLogger(__name__)


def write_csv_header(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Export the collapsed history as CSV with a header; return it read back."""
    path = path or new_run_folder(spark, "write_csv_header") + "/history_csv"
    history = hist.collapse_rates(tables.daily_rates(spark, root))
    csv_io.write_csv_with_header(history, path)
    return csv_io.read_csv_with_header(spark, path)


def landed_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Per instrument and date, the last applied valid line of accepted batches."""
    lines = ing.feed_lines(spark, root)
    return fd.last_applied(fd.accepted_lines(lines)).select("instrument", "date", "buying_price")


def write_csv_landing(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Land each instrument's accepted quotes as headerless CSV; return the addresses."""
    base = base or new_run_folder(spark, "write_csv_landing") + "/landing"
    return csv_io.write_landing(landed_quotes(spark, root), base)


def load_csv_append(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Land the feed, then load every landing folder into an empty staging table.

    An instrument with any bad value fails its load and appends nothing; the
    failures are kept in their own table.  Returns the staging table.
    """
    store = store or TableStore(spark, new_run_folder(spark, "load_csv_append"))
    base = f"{store.root}/landing"
    csv_io.land(landed_quotes(spark, root), base)
    good, failed = csv_io.load_landing(spark, base)
    store.write("load_failures", "01", failed)
    staged = store.write("staging", "01", good.select("instrument", "date", "buying_price"))
    log.info("staging rows after load: %d", staged.count())
    return staged


def scan_history_folders(spark: SparkSession, base: str, prefix: str = "daily_rates_") -> DataFrame:
    """All ``<prefix><instrument>`` history folders below ``base`` as one table."""
    return scan_prefixed_folders(spark, base, prefix)
