"""Ingestion jobs: archived pages and the quote feed into the price history.

Each job reads the stored history (``daily_rates`` collapsed to one row per
instrument and date), extracts quotes, quarantines what it cannot use, checks
the quote columns and upserts the quotes, writing only the rows they change
(see ``kasa.plans.stored_history``).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kasa.functions.dates import as_date
from kasa.operators import history as hist
from kasa.plans.stored_history import apply_batch
from kasa.session import new_run_folder
from kasa.sources import csv_io
from kasa.sources import feed as fd
from kasa.sources import pages as pg
from kasa.sources import tables
from kasa.sources.store import TableStore

log = logging.getLogger(__name__)

QUOTE_SCHEMA = T.StructType([
    T.StructField("instrument", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("buying_price", T.DecimalType(18, 4)),
])


class QuoteSchemaError(TypeError):
    """Quotes do not have the declared columns and types."""


def check_quote_columns(quotes: DataFrame) -> DataFrame:
    """Refuse quotes whose columns or types differ from the declared schema."""
    got = [(f.name, f.dataType) for f in quotes.schema.fields]
    want = [(f.name, f.dataType) for f in QUOTE_SCHEMA.fields]
    if got != want:
        raise QuoteSchemaError(f"quote columns {got} differ from {want}")
    return quotes


def open_store(spark: SparkSession, label: str, store: TableStore | None) -> TableStore:
    return store or TableStore(spark, new_run_folder(spark, label))


def upsert_quotes(spark: SparkSession, root: str, store: TableStore, label: str, quotes: DataFrame) -> DataFrame:
    """The stored price history after ``quotes``; it starts as the collapsed ``daily_rates``."""
    history = apply_batch(store, quotes, hist.collapse_rates(tables.daily_rates(spark, root)))
    log.info("history after %s: %d rows", label, history.count())
    return history


# --------------------------------------------------------------------------
# Pages.


def pages_with_layout(spark: SparkSession, root: str) -> DataFrame:
    return pg.with_layout(tables.price_pages(spark, root), tables.instruments(spark, root))


def usable_pages(spark: SparkSession, root: str, layout: str) -> DataFrame:
    pages = pages_with_layout(spark, root)
    return pages.where((F.col("layout") == layout) & pg.is_usable())


def page_quotes(spark: SparkSession, root: str, layout: str) -> tuple[DataFrame, DataFrame]:
    """(quotes, failed pages) of one layout; failures carry page_id and reason."""
    pages = usable_pages(spark, root, layout)
    if layout == pg.YEARLY:
        return pg.yearly_quotes(pages)
    return pg.daily_quotes(pages)


def all_page_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Quotes of every usable, non-failing page of either layout."""
    fx, _ = page_quotes(spark, root, pg.YEARLY)
    gold, _ = page_quotes(spark, root, pg.DAILY)
    return fx.unionByName(gold)


def quarantine_bad_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every fetch that yields no quotes, with the first reason it fails."""
    pages = pages_with_layout(spark, root).select(
        "page_id", "instrument", "period", "http_status", "html", "layout")
    all_pages = tables.price_pages(spark, root).select(
        "page_id", "instrument", "period", "http_status", "html")
    generic = all_pages.select("page_id", "instrument", "period",
                               pg.failure_reason_generic().alias("reason")) \
        .where(F.col("reason").isNotNull())
    _, fx_failed = page_quotes(spark, root, pg.YEARLY)
    _, gold_failed = page_quotes(spark, root, pg.DAILY)
    specific = fx_failed.unionByName(gold_failed).join(
        pages.select("page_id", "instrument", "period"), "page_id")
    return generic.unionByName(specific.select("page_id", "instrument", "period", "reason"))


def stage_pages(spark: SparkSession, root: str, layout: str, store: TableStore, label: str) -> DataFrame:
    """Store the newest quotes of one layout's pages; quarantine the pages that fail."""
    quotes, failed = page_quotes(spark, root, layout)
    store.write("quarantine_pages", label, failed)
    return store.write("quotes", label, check_quote_columns(
        pg.newest_quote(quotes).select("instrument", "date", "buying_price")))


def _ingest_pages(spark, root, layout, label, store) -> DataFrame:
    store = open_store(spark, label, store)
    quotes = stage_pages(spark, root, layout, store, label)
    return upsert_quotes(spark, root, store, label, quotes)


def ingest_fx_rates(spark: SparkSession, root: str, store: TableStore | None = None,
                    label: str = "01-fx") -> DataFrame:
    """Yearly-table pages into the price history."""
    return _ingest_pages(spark, root, pg.YEARLY, label, store)


def ingest_gold_rates(spark: SparkSession, root: str, store: TableStore | None = None,
                      label: str = "02-gold") -> DataFrame:
    """Daily-list pages into the price history."""
    return _ingest_pages(spark, root, pg.DAILY, label, store)


def chosen_pages(spark: SparkSession, root: str, year: int, start_date, end_date) -> DataFrame:
    """Yearly-table pages of ``year`` and daily-list pages from ``start_date`` to
    ``end_date``, both inclusive, with their layout.

    Periods are ISO texts, so both conditions are plain comparisons that reach the
    scan: bodies of other pages are not read where files or row groups can be
    skipped.
    """
    yearly = F.col("period") == str(year)
    daily = F.col("period").between(as_date(start_date).isoformat(), as_date(end_date).isoformat())
    pages = pg.with_layout(tables.price_pages(spark, root).where(yearly | daily), tables.instruments(spark, root))
    return pages.where(((F.col("layout") == pg.YEARLY) & yearly) | ((F.col("layout") == pg.DAILY) & daily))


def ingest_page_range(spark: SparkSession, root: str, year: int = 2022, start_date=dt.date(2021, 9, 25),
                      end_date=dt.date(2022, 1, 8), store: TableStore | None = None) -> DataFrame:
    """Only the chosen archive pages into the price history, by way of landing files.

    Failed pages are quarantined; each instrument's quotes are landed as
    headerless CSV, loaded by position into an empty staging table and merged
    into the history.  An instrument with a bad value fails its load whole and
    is listed in ``load_failures``.  ``staged_rows`` keeps the number of rows
    loaded per instrument.  Running again replaces landing and staging and
    changes nothing.
    """
    store = open_store(spark, "ingest_page_range", store)
    label = f"range-{year}-{as_date(start_date)}-{as_date(end_date)}"
    pages = chosen_pages(spark, root, year, start_date, end_date)
    usable = pages.where(pg.is_usable())
    fx, fx_failed = pg.yearly_quotes(usable.where(F.col("layout") == pg.YEARLY))
    gold, gold_failed = pg.daily_quotes(usable.where(F.col("layout") == pg.DAILY))
    unusable = pages.select("page_id", pg.failure_reason_generic().alias("reason")).where("reason IS NOT NULL")
    store.write("quarantine_pages", label, unusable.unionByName(fx_failed).unionByName(gold_failed))
    quotes = pg.newest_quote(fx.unionByName(gold)).select("instrument", "date", "buying_price")

    landing = f"{store.root}/landing/{label}"
    csv_io.land(check_quote_columns(quotes), landing, replace_all=True)
    good, failed = csv_io.load_landing(spark, landing)
    store.write("load_failures", label, failed)
    staged = store.write("staging", label, good)
    counts = store.write("staged_rows", label, staged.groupBy("instrument").agg(F.count(F.lit(1)).alias("rows")))
    log.info("%s: %s rows staged", label, counts.agg(F.sum("rows")).first()[0] or 0)
    return upsert_quotes(spark, root, store, label, staged)


def latest_page_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Per instrument and period, the newest usable fetch and the fetch count."""
    pages = tables.price_pages(spark, root).select(
        "page_id", "instrument", "period", "fetched_at", "http_status", "html")
    order = F.struct("fetched_at", "page_id")
    usable = pg.is_usable()
    return pages.groupBy("instrument", "period").agg(
        F.max(F.when(usable, order)).alias("w"),
        F.count(F.lit(1)).alias("fetches"),
    ).select("instrument", "period", F.col("w.page_id").alias("page_id"),
             F.col("w.fetched_at").alias("fetched_at"), "fetches")


def page_price_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Instrument days whose archived price changed between fetches."""
    q = all_page_quotes(spark, root)
    order = F.struct("fetched_at", "page_id")
    return q.groupBy("instrument", "date").agg(
        F.count_distinct("page_id").alias("fetches"),
        F.count_distinct("buying_price").alias("distinct_prices"),
        F.min_by("buying_price", order).alias("first_price"),
        F.max_by("buying_price", order).alias("last_price"),
    ).where((F.col("fetches") >= 2) & (F.col("distinct_prices") > 1))


# --------------------------------------------------------------------------
# Quote feed.


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    return fd.parse_lines(tables.quote_feed(spark, root))


def cast_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines of accepted batches as typed dates and prices."""
    return fd.accepted_lines(feed_lines(spark, root)).select(
        "batch_id", "line_no", "instrument", "received_at", "date", "buying_price")


def quarantine_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines that fail the landing schema, with the reason."""
    return feed_lines(spark, root).where(F.col("reason").isNotNull()).select(
        "batch_id", "line_no", "instrument", "line", "reason")


def rejected_batches(lines: DataFrame) -> DataFrame:
    v = fd.batch_verdicts(lines)
    return v.where(~F.col("accepted")).select(
        "batch_id", "instrument", "received_at", "first_bad_line_no")


def staging_from(lines: DataFrame) -> DataFrame:
    """Per instrument, the lines of its last accepted batch (received_at, batch_id)."""
    accepted = fd.accepted_lines(lines)
    last = (fd.batch_verdicts(lines).where(F.col("accepted"))
            .groupBy("instrument")
            .agg(F.max(F.struct("received_at", "batch_id")).alias("w"))
            .select(F.col("w.batch_id").alias("batch_id")))
    return accepted.join(last, "batch_id", "left_semi").select(
        "instrument", "batch_id", "line_no", "date", "buying_price")


def refresh_staging(spark: SparkSession, root: str, store: TableStore | None = None,
                    label: str = "03-feed") -> DataFrame:
    """Staging holding, per instrument, only its most recent accepted batch.

    Loading batches one after another, each emptying its instrument's staging
    first, leaves exactly the last accepted batch of each instrument; that end
    state is computed in one pass.
    """
    return write_staging(open_store(spark, "refresh_staging", store), label, feed_lines(spark, root))


def write_staging(store: TableStore, label: str, lines: DataFrame) -> DataFrame:
    """Store the staging table of the feed ``lines``.

    An instrument's rows lie together in one file, so a reader of one instrument
    skips most others.  A folder for each would hold a few rows, and creating and
    listing thousands of them takes longer than the whole load.
    """
    staged = staging_from(lines).repartition("instrument").sortWithinPartitions("instrument")
    return store.write("staging", label, staged)


def stage_feed(spark: SparkSession, root: str, store: TableStore, label: str) -> DataFrame:
    """Store the quotes of accepted feed batches, with staging and quarantine."""
    lines = store.write("feed_lines", label, feed_lines(spark, root))
    store.write("quarantine_batches", label, rejected_batches(lines))
    write_staging(store, label, lines)
    return store.write("quotes", label, check_quote_columns(
        fd.last_applied(fd.accepted_lines(lines)).select("instrument", "date", "buying_price")))


def load_quote_feed(spark: SparkSession, root: str, store: TableStore | None = None,
                    label: str = "03-feed") -> DataFrame:
    """Feed batches into staging, quarantine and the price history."""
    store = open_store(spark, "load_quote_feed", store)
    quotes = stage_feed(spark, root, store, label)
    return upsert_quotes(spark, root, store, label, quotes)


def batch_min_date(spark: SparkSession, root: str) -> DataFrame:
    """Earliest staged date per instrument; NULL where nothing is staged."""
    staged = staging_from(feed_lines(spark, root))
    mins = staged.groupBy("instrument").agg(F.min("date").alias("min_date"))
    listed = tables.instruments(spark, root).select("instrument")
    return listed.join(mins, "instrument", "full").select("instrument", "min_date")


def loaded_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the history after a feed load, per instrument and in total."""
    written = load_quote_feed(spark, root)
    return written.rollup("instrument").agg(F.count(F.lit(1)).alias("rows")).select(
        "instrument", "rows")


def feed_arrival_delay(spark: SparkSession, root: str) -> DataFrame:
    """How late each batch arrived after the newest day it quotes (Istanbul days)."""
    from kasa.functions.dates import local_date
    raw = tables.quote_feed(spark, root).select(*fd.FEED_COLUMNS).distinct()
    copies = raw.groupBy("batch_id").agg(
        F.count_distinct("line_no").alias("lines"))
    deliveries = tables.quote_feed(spark, root).groupBy("batch_id", "line_no").count() \
        .groupBy("batch_id").agg(F.max("count").alias("copies"))
    lines = fd.parse_lines(raw)
    per_batch = lines.groupBy("batch_id").agg(
        F.first("instrument").alias("instrument"),
        F.max(F.when(F.col("reason").isNull(), F.col("date"))).alias("last_date"),
        F.max("received_at").alias("received_at"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("bad"),
    ).where(F.col("last_date").isNotNull())
    received = local_date(F.col("received_at"))
    return per_batch.join(copies, "batch_id").join(deliveries, "batch_id").select(
        "batch_id", "instrument", "lines", "last_date", received.alias("received_date"),
        F.date_diff(received, F.col("last_date")).cast("int").alias("delay_days"),
        (F.col("bad") == 0).alias("accepted"), "copies")


# --------------------------------------------------------------------------
# Plain reports over the inputs.


def lookup_instrument_slug(spark: SparkSession, root: str) -> DataFrame:
    """Each instrument's yearly-archive slug and whether it can be fetched."""
    ins = tables.instruments(spark, root)
    yearly = F.col("layout") == pg.YEARLY
    return ins.select("instrument", F.when(yearly, F.col("slug")).alias("slug"),
                      F.coalesce(yearly & F.col("slug").isNotNull(), F.lit(False)).alias("fetchable"))


# --------------------------------------------------------------------------
# Independent statements of the results in plain SQL (DuckDB dialect), used
# by the tests.

_FEED_FIELDS = r"""
WITH raw AS (SELECT DISTINCT batch_id, line_no, instrument, received_at, line FROM quote_feed),
cl AS (SELECT *, regexp_replace(regexp_replace(line, '^﻿', ''), '\r$', '') AS clean FROM raw),
f AS (SELECT *, list_transform(string_split(clean, ','),
                               lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS fields
      FROM cl WHERE clean <> ''),
v AS (SELECT *, len(fields) AS n,
             CASE WHEN regexp_full_match(fields[1], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                  THEN CAST(try_strptime(fields[1], '%Y-%m-%d') AS DATE) END AS d,
             CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+(\.[0-9]{1,4})?')
                  THEN TRY_CAST(fields[2] AS DECIMAL(18,4)) END AS p
      FROM f),
r AS (SELECT *, CASE WHEN n <> 2 THEN 'field_count' WHEN d IS NULL THEN 'bad_date'
                     WHEN p IS NULL THEN 'bad_price' END AS reason FROM v)
"""

QUARANTINE_FEED_LINES_SQL = _FEED_FIELDS + """
SELECT batch_id, line_no, instrument, line, reason FROM r WHERE reason IS NOT NULL
"""

CAST_QUOTES_SQL = _FEED_FIELDS + """
SELECT batch_id, line_no, instrument, received_at, d AS date, p AS buying_price FROM r
WHERE batch_id NOT IN (SELECT batch_id FROM r WHERE reason IS NOT NULL)
"""

LOOKUP_INSTRUMENT_SLUG_SQL = """
SELECT instrument, CASE WHEN layout = 'yearly_table' THEN slug END AS slug,
       coalesce(layout = 'yearly_table' AND slug IS NOT NULL, false) AS fetchable
FROM instruments
"""

LATEST_PAGE_FETCH_SQL = r"""
WITH p AS (SELECT *, http_status = 200 AND coalesce(regexp_matches(html, '</html>\s*$'), false) AS ok
           FROM price_pages)
SELECT instrument, period,
       arg_max(page_id, (fetched_at, page_id)) FILTER (WHERE ok) AS page_id,
       max(fetched_at) FILTER (WHERE ok) AS fetched_at, count(*) AS fetches
FROM p GROUP BY instrument, period
"""
