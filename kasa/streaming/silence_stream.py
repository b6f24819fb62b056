"""Alerts for instruments whose prices stop arriving.

Each micro-batch stores, per instrument, only its runs of arrivals without a long
pause: first and last load time and newest price date.  Silences are the gaps
between all runs stored so far, so the result depends neither on how the stream
is cut nor on the order in which files come.  After each micro-batch the alerts
that are new, or closed since, are stored as a version of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kasa.sources.store import TableStore
from kasa.streaming.common import BASE_LABEL, batch_label, open_stream_store, run_until_caught_up, table_stream

ALERT = ["instrument", "silent_from", "last_date", "resumed_at"]
DEFAULT_QUIET = dt.timedelta(days=5)


def arrival_runs(rows: DataFrame, max_quiet: dt.timedelta) -> DataFrame:
    """Runs of arrivals of each instrument without a pause over ``max_quiet``."""
    gap = f"{max_quiet // dt.timedelta(microseconds=1)} microseconds"
    return rows.groupBy("instrument", F.session_window("loaded_at", gap)).agg(
        F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"), F.max("date").alias("last_date")).select(
        "instrument", "first", "last", "last_date")


def silences(runs: DataFrame, max_quiet: dt.timedelta) -> DataFrame:
    """Every pause over ``max_quiet`` after an arrival, ended or lasting.

    A lasting one counts once any instrument's price has arrived more than
    ``max_quiet`` after it began.
    """
    quiet = F.expr(f"INTERVAL {max_quiet // dt.timedelta(microseconds=1)} MICROSECOND")
    newest = runs.agg(F.max("last").alias("first"))
    # The newest arrival of all ends the record of every instrument.
    ends = runs.select("instrument").distinct().join(F.broadcast(newest)).select(
        "instrument", "first", F.lit(None).cast("timestamp").alias("last"), F.lit(None).cast("date").alias("last_date"))
    before = (Window.partitionBy("instrument").orderBy("first", F.col("last").isNull())
              .rowsBetween(Window.unboundedPreceding, -1))
    seen = runs.select("instrument", "first", "last", "last_date").unionByName(ends).select(
        "instrument", "first", F.max("last").over(before).alias("silent_from"),
        F.max("last_date").over(before).alias("last_date"), F.when(F.col("last").isNotNull(), F.col("first")).alias("resumed_at"))
    return seen.where(F.col("first") > F.col("silent_from") + quiet).select(*ALERT)


def stream_silent_instruments(spark: SparkSession, root: str, max_quiet: dt.timedelta = DEFAULT_QUIET,
                              store: TableStore | None = None, checkpoint: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Watch the price loads as a stream; return all silences after the last one.

    The table ``alerts`` of the store holds what each micro-batch reported: a
    silence without ``resumed_at`` while it lasts, and again when it ended.
    """
    store = open_stream_store(spark, "stream_silent_instruments", store)
    if store.latest("runs") is None:
        nothing = spark.createDataFrame([], "instrument string, first timestamp, last timestamp, last_date date")
        store.write("runs", BASE_LABEL, nothing)
        store.write("alerts", BASE_LABEL, silences(nothing, max_quiet))

    def handle(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        store.write("runs", label, arrival_runs(batch, max_quiet))
        # A repeated micro-batch compares with earlier ones only and writes the same.
        store.write("alerts", label, silences(store.read_all("runs"), max_quiet).subtract(
            store.read_all("alerts", before=label).select(*ALERT)))

    run_until_caught_up(table_stream(spark, root, "daily_rates", max_files), handle,
                        checkpoint or f"{store.root}/_checkpoint")
    return silences(store.read_all("runs"), max_quiet)


# An independent statement of the result in plain SQL (DuckDB dialect), used by the tests.
SILENT_INSTRUMENTS_SQL = """
WITH r AS (SELECT instrument, loaded_at, max(date) OVER w AS last_date, lead(loaded_at) OVER w AS next
           FROM (SELECT instrument, loaded_at, max(date) AS date FROM daily_rates GROUP BY ALL)
           WINDOW w AS (PARTITION BY instrument ORDER BY loaded_at))
SELECT instrument, loaded_at AS silent_from, last_date, next AS resumed_at FROM r
WHERE coalesce(next, (SELECT max(loaded_at) FROM daily_rates)) > loaded_at + INTERVAL 5 DAY
"""
