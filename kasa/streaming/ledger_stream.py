"""Running holdings per account and instrument as ledger rows arrive.

Spark's own streaming state remembers the entries already applied; each
micro-batch stores only what it adds to the holdings, and reading sums it up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasa.sources import tables
from kasa.sources.store import TableStore
from kasa.streaming.common import (BASE_LABEL, batch_label, open_stream_store,
                                   run_until_caught_up, table_stream)

KEYS = ["portfolio_id", "instrument"]


def added_holdings(entries: DataFrame) -> DataFrame:
    """What entries that were not applied before add to the holdings."""
    return entries.groupBy(*KEYS).agg(
        F.sum("buy_amount").cast("decimal(38,4)").alias("buy_amount"),
        F.sum("paid_amount_in_tl").cast("decimal(38,4)").alias("paid_amount_in_tl"),
        F.count(F.lit(1)).alias("entries"),
        F.max("recorded_at").alias("last_recorded_at"))


def current_holdings(store: TableStore) -> DataFrame:
    """Holdings after all entries applied so far (NULL amounts add nothing)."""
    return store.read_all("holdings").groupBy(*KEYS).agg(
        F.sum("buy_amount").cast("decimal(38,4)").alias("buy_amount"),
        F.sum("paid_amount_in_tl").cast("decimal(38,4)").alias("paid_amount_in_tl"),
        F.sum("entries").alias("entries"),
        F.max("last_recorded_at").alias("last_recorded_at"))


def stream_ledger_holdings(spark: SparkSession, root: str, store: TableStore | None = None,
                           checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Apply the ledger as a stream; return the running holdings.

    An entry that is delivered again never counts twice, also after a restart.
    """
    store = open_stream_store(spark, "stream_ledger_holdings", store)
    if store.latest("holdings") is None:
        store.write("holdings", BASE_LABEL, added_holdings(tables.ledger(spark, root).limit(0)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write("holdings", batch_label(batch_id), added_holdings(batch))

    entries = (table_stream(spark, root, "ledger", max_files).where(F.col("instrument").isNotNull())
               .select("entry_id", *KEYS, "buy_amount", "paid_amount_in_tl", "recorded_at")
               .dropDuplicates(["entry_id"]))
    run_until_caught_up(entries, handle, checkpoint or f"{store.root}/_checkpoint")
    return current_holdings(store)
