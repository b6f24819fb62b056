"""The page archive: which pages to fetch, what was fetched, and raw extraction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasa.functions.dates import as_date, days_between
from kasa.functions.text import normalize_price_text, parse_price, reorder_date_text
from kasa.plans import ingest as ing
from kasa.session import new_run_folder
from kasa.sources import pages as pg
from kasa.sources import tables
from kasa.sources.store import TableStore

# Address templates of the two archives.
YEARLY_URL_PREFIX = "https://kur-arsivi.example/doviz-arsiv/gecmis/"
DAILY_URL_PREFIX = "https://maden-arsiv.example.net/arsiv/"


class NotFetchable(ValueError):
    """A yearly fetch was requested for an instrument without a yearly slug."""


def yearly_page_manifest(spark: SparkSession, root: str, first_year: int = 2016,
                         last_year: int = 2022, strict: bool = False,
                         store: TableStore | None = None) -> DataFrame:
    """One page per fetchable yearly-table instrument and year of the range.

    Yearly-table instruments without a slug give no rows; they are written to
    the table ``not_fetchable`` of ``store``, and with ``strict`` the request
    fails and says where they are listed.
    """
    ins = tables.instruments(spark, root)
    yearly = ins.where(F.col("layout") == pg.YEARLY)
    store = store or TableStore(spark, new_run_folder(spark, "yearly_page_manifest"))
    missing = store.write("not_fetchable", "01", yearly.where(F.col("slug").isNull()).select(
        "instrument", F.lit("no yearly slug").alias("reason")))
    if strict and not missing.isEmpty():
        raise NotFetchable(f"no yearly slug for the instruments in {store.path('not_fetchable', '01')}")
    years = F.when(F.lit(first_year) <= F.lit(last_year),
                   F.sequence(F.lit(first_year), F.lit(last_year))).otherwise(F.array().cast("array<int>"))
    rows = yearly.where(F.col("slug").isNotNull()).select(
        "instrument", "slug", F.explode(years).alias("year"))
    period = F.lpad(F.col("year").cast("string"), 4, "0")
    return rows.select("instrument", period.alias("period"), "slug",
                       F.concat(F.lit(YEARLY_URL_PREFIX), period, F.lit("/"), F.col("slug")).alias("url"))


def daily_page_manifest(spark: SparkSession, root: str, start_date=dt.date(2021, 9, 25),
                        end_date=dt.date(2022, 1, 8)) -> DataFrame:
    """One page per daily-list instrument and calendar day of the range."""
    ins = tables.instruments(spark, root).where(F.col("layout") == pg.DAILY)
    days = days_between(F.lit(as_date(start_date)), F.lit(as_date(end_date)))
    rows = ins.select("instrument", F.explode(days).alias("date"))
    return rows.select(
        "instrument", "date", F.date_format("date", "yyyy-MM-dd").alias("period"),
        F.concat(F.lit(DAILY_URL_PREFIX), F.date_format("date", "yyyy/MM/dd"),
                 F.lit("?u="), F.col("instrument")).alias("url"))


def page_fetch_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Each needed page of both manifests with its fetches and status."""
    need = yearly_page_manifest(spark, root).select("instrument", "period").unionByName(
        daily_page_manifest(spark, root).select("instrument", "period"))
    pages = tables.price_pages(spark, root).select(
        "instrument", "period", "fetched_at", "http_status", "html")
    usable = pg.is_usable()
    per = pages.groupBy("instrument", "period").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(usable, 1)).alias("usable_fetches"),
        F.max(F.when(usable, F.col("fetched_at"))).alias("last_fetched_at"))
    j = need.join(per, ["instrument", "period"], "left")
    fetches = F.coalesce(F.col("fetches"), F.lit(0))
    good = F.coalesce(F.col("usable_fetches"), F.lit(0))
    status = F.when(fetches == 0, "missing").when(good == 0, "failed").otherwise("fetched")
    return j.select("instrument", "period", fetches.alias("fetches"), good.alias("usable_fetches"),
                    "last_fetched_at", status.alias("status"))


def extract_price_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw table rows of every usable yearly-table page."""
    return pg.extract_table_rows(ing.usable_pages(spark, root, pg.YEARLY))


def extract_first_price(spark: SparkSession, root: str) -> DataFrame:
    """Text of the first buying-price item of every usable daily-list page."""
    items = pg.extract_first_items(ing.usable_pages(spark, root, pg.DAILY), "instrument", "period")
    return items.select(
        "page_id", "instrument", F.to_date("period").alias("date"), "price_text")


def drop_header_rows(spark: SparkSession, root: str) -> DataFrame:
    """Extracted rows without the header rows (date text exactly TARİH)."""
    rows = extract_price_rows(spark, root)
    return rows.where(F.col("date_text").isNull() | (F.col("date_text") != pg.HEADER_DATE_TEXT))


def normalize_price_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Price cell text cleaned by position and read as a decimal."""
    rows = drop_header_rows(spark, root).where(F.col("price_text").isNotNull())
    clean = normalize_price_text(F.col("price_text"))
    return rows.select("page_id", "row_no", "price_text", clean.alias("clean_text"),
                       parse_price(clean).alias("price_value"))


def reorder_date_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Date cell text reordered to year-month-day and read as a date."""
    from kasa.functions.dates import parse_ymd
    rows = drop_header_rows(spark, root).where(F.col("date_text").isNotNull())
    iso = reorder_date_text(F.col("date_text"))
    return rows.select("page_id", "row_no", "date_text", iso.alias("iso_text"),
                       parse_ymd(iso).alias("date_value"))


# --------------------------------------------------------------------------
# Independent statements of the results in plain SQL (DuckDB dialect), used
# by the tests.

YEARLY_PAGE_MANIFEST_SQL = """
SELECT instrument, CAST(y AS VARCHAR) AS period, slug,
       'https://kur-arsivi.example/doviz-arsiv/gecmis/' || CAST(y AS VARCHAR) || '/' || slug AS url
FROM instruments, range(2016, 2023) t(y)
WHERE layout = 'yearly_table' AND slug IS NOT NULL
"""

DAILY_PAGE_MANIFEST_SQL = """
SELECT instrument, CAST(g.d AS DATE) AS date, strftime(g.d, '%Y-%m-%d') AS period,
       'https://maden-arsiv.example.net/arsiv/' || strftime(g.d, '%Y/%m/%d') || '?u=' || instrument AS url
FROM instruments, generate_series(TIMESTAMP '2021-09-25', TIMESTAMP '2022-01-08', INTERVAL 1 DAY) g(d)
WHERE layout = 'daily_list'
"""

PAGE_FETCH_COVERAGE_SQL = f"""
WITH need AS (SELECT instrument, period FROM ({YEARLY_PAGE_MANIFEST_SQL})
              UNION ALL SELECT instrument, period FROM ({DAILY_PAGE_MANIFEST_SQL})),
p AS (SELECT *, http_status = 200 AND coalesce(regexp_matches(html, '</html>\\s*$'), false) AS ok
      FROM price_pages),
a AS (SELECT n.instrument, n.period, count(p.page_id) AS fetches,
             count(p.page_id) FILTER (WHERE p.ok) AS usable_fetches,
             max(p.fetched_at) FILTER (WHERE p.ok) AS last_fetched_at
      FROM need n LEFT JOIN p ON n.instrument = p.instrument AND n.period = p.period
      GROUP BY n.instrument, n.period)
SELECT *, CASE WHEN fetches = 0 THEN 'missing' WHEN usable_fetches = 0 THEN 'failed'
               ELSE 'fetched' END AS status FROM a
"""
