"""Archived pages applied to the stored price history as fetches arrive.

Each micro-batch stores only the quotes of its own pages, with the fetch that
set them; the newest fetch of a day wins when the history is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasa.operators import history as hist
from kasa.sources import pages as pg
from kasa.sources import tables
from kasa.sources.store import TableStore
from kasa.streaming.common import (BASE_LABEL, batch_label, open_stream_store,
                                   run_until_caught_up, table_stream)

KEYS = ["instrument", "date"]
_ORDER = "struct<fetched_at: timestamp, page_id: bigint>"


def page_quotes(pages: DataFrame, instruments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(newest quote per instrument and date with its fetch, failed pages)."""
    with_layout = pg.with_layout(pages, instruments)
    usable = with_layout.where(pg.is_usable())
    fx, fx_failed = pg.yearly_quotes(usable.where(F.col("layout") == pg.YEARLY))
    gold, gold_failed = pg.daily_quotes(usable.where(F.col("layout") == pg.DAILY))
    newest = pg.newest_quote(fx.unionByName(gold)).select(
        *KEYS, "buying_price", F.struct("fetched_at", "page_id").cast(_ORDER).alias("applied"))
    generic = pages.select("page_id", pg.failure_reason_generic().alias("reason")) \
        .where(F.col("reason").isNotNull())
    return newest, generic.unionByName(fx_failed).unionByName(gold_failed)


def current_history(store: TableStore) -> DataFrame:
    """The price history after all pages applied so far."""
    return store.read_all("quotes").groupBy(*KEYS).agg(
        F.max(F.struct("applied", "buying_price"))["buying_price"].alias("buying_price"))


def stream_page_ingest(spark: SparkSession, root: str, store: TableStore | None = None,
                       checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Apply the page archive as a stream; return the resulting price history."""
    store = open_stream_store(spark, "stream_page_ingest", store)
    instruments = tables.instruments(spark, root)
    if store.latest("quotes") is None:
        store.write("quotes", BASE_LABEL, hist.collapse_rates(tables.daily_rates(spark, root)).select(
            *KEYS, "buying_price", F.lit(None).cast(_ORDER).alias("applied")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        quotes, failed = page_quotes(batch, instruments)
        store.write("quarantine_pages", batch_label(batch_id), failed)
        store.write("quotes", batch_label(batch_id), quotes)

    run_until_caught_up(table_stream(spark, root, "price_pages", max_files), handle,
                        checkpoint or f"{store.root}/_checkpoint")
    return current_history(store)
