"""The quote feed applied continuously to the stored price history.

Each micro-batch stores only its own lines.  Which deliveries are accepted, and
which quote wins a day, is decided when the history is read, over all lines seen
so far: a delivery may arrive in several micro-batches, and one bad line rejects
it whole, whenever that line comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasa.operators import history as hist
from kasa.plans.ingest import rejected_batches
from kasa.sources import feed as fd
from kasa.sources import tables
from kasa.sources.store import TableStore
from kasa.streaming.common import (BASE_LABEL, batch_label, open_stream_store,
                                   run_until_caught_up, table_stream)

KEYS = ["instrument", "date"]


def current_history(store: TableStore) -> DataFrame:
    """The price history after all feed lines stored so far."""
    base = store.read("base").select(*KEYS, "buying_price", F.lit(False).alias("fed"))
    fed = fd.last_applied(fd.accepted_lines(fd.parse_lines(store.read_all("lines")))).select(
        *KEYS, "buying_price", F.lit(True).alias("fed"))
    return base.unionByName(fed).groupBy(*KEYS).agg(
        F.max(F.struct("fed", "buying_price"))["buying_price"].alias("buying_price"))


def refused_deliveries(store: TableStore) -> DataFrame:
    """The feed deliveries rejected so far."""
    return rejected_batches(fd.parse_lines(store.read_all("lines")))


def stream_quote_feed_upsert(spark: SparkSession, root: str, store: TableStore | None = None,
                             checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Apply the feed as a stream; return the resulting price history."""
    store = open_stream_store(spark, "stream_quote_feed_upsert", store)
    if store.latest("base") is None:
        store.write("base", BASE_LABEL, hist.collapse_rates(tables.daily_rates(spark, root)))
        store.write("lines", BASE_LABEL, tables.quote_feed(spark, root).limit(0))

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write("lines", batch_label(batch_id), batch)

    run_until_caught_up(table_stream(spark, root, "quote_feed", max_files), handle,
                        checkpoint or f"{store.root}/_checkpoint")
    return current_history(store)
