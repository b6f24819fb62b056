"""Daily portfolio valuation.

For every day of the reporting window (1 January of the previous year to the
valuation day) and every instrument: the newest price row on or before the
day, the units and money paid up to that price row's date, the market value
(units x price) and the profit (value - cost).

Rules kept on purpose:

* holdings are taken at the price row's date, so a purchase on an unquoted
  day (a weekend) appears from the next quoted day;
* prices before the window never carry in; inside it they never expire;
* the newest price row wins whole: a NULL price reads as 0, an older price is
  not used;
* the ledger is not windowed: every earlier purchase counts.

Plan shape: one partial aggregation of the ledger to daily totals per
instrument, one partial aggregation collapsing the history, then a single
window pass per instrument (see ``kasa.operators.asof``) and, for the wide
summary, one small aggregation by date.  No range join, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasa.functions.dates import DEFAULT_AS_OF, window_bounds
from kasa.operators import history as hist
from kasa.operators import ledger as led
from kasa.operators.asof import carry_forward_holdings, date_spine, valuation_columns
from kasa.operators.reshape import unpivot
from kasa.sources import tables

# The three instruments of the published summary, in column order.
CORE_INSTRUMENTS = ("dollar", "euro", "gold")
MEASURES = ("closing_price", "total_buy_amount", "total_investment_in_tl",
            "total_assets_in_tl", "profit")


def summary_column(instrument: str, measure: str) -> str:
    """Name of a measure's column in the wide summary."""
    if measure == "total_assets_in_tl":
        return f"total_assets_in_tl_from_{instrument}"
    return f"{instrument}_{measure}"


def summary_columns(instruments=CORE_INSTRUMENTS) -> list[str]:
    return ["date"] + [summary_column(i, m) for i in instruments for m in MEASURES]


def _restrict(df: DataFrame, codes) -> DataFrame:
    """Keep rows of the given instruments: a literal list becomes an ``IN``
    filter pushed into the scan; a frame becomes a semi join that adaptive
    execution broadcasts when it is small."""
    if isinstance(codes, DataFrame):
        return df.join(codes.select("instrument"), "instrument", "left_semi")
    return df.where(F.col("instrument").isin(*codes))


def _codes_rows(spark: SparkSession, codes) -> DataFrame:
    if isinstance(codes, DataFrame):
        return codes.select("instrument")
    return spark.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in codes])).alias("instrument"))


def value_long(history: DataFrame, entries: DataFrame, codes, as_of) -> DataFrame:
    """Long daily valuation: one row per instrument of ``codes`` and window day.

    ``history`` is the collapsed price history, ``entries`` the ledger with
    repeated entries removed, ``codes`` a list of codes or a frame with an
    ``instrument`` column.
    """
    start, end = window_bounds(as_of)
    prices = _restrict(hist.in_window(history, start, end), codes)
    totals = led.daily_totals(_restrict(entries.where(F.col("date") <= F.lit(end)), codes))
    spine = date_spine(_codes_rows(history.sparkSession, codes), start, end)
    filled = carry_forward_holdings(spine, prices, totals)
    return filled.select(
        "instrument", "date",
        *valuation_columns(F.col("buying_price"), F.col("buy_amount"),
                           F.col("paid_amount_in_tl")))


def pivot_summary(long: DataFrame, instruments=CORE_INSTRUMENTS) -> DataFrame:
    """Wide summary: one row per date, five columns per instrument (0 if absent)."""
    types = dict((f.name, f.dataType.simpleString()) for f in long.schema.fields)
    cols = []
    for i in instruments:
        for m in MEASURES:
            picked = F.max(F.when(F.col("instrument") == F.lit(i), F.col(m)))
            cols.append(F.coalesce(picked, F.lit(0)).cast(types[m])
                        .alias(summary_column(i, m)))
    return long.groupBy("date").agg(*cols)


def summary_from(history: DataFrame, entries: DataFrame, as_of,
                 spark: SparkSession) -> DataFrame:
    """The wide three-instrument summary from prepared inputs."""
    long = value_long(history, entries, CORE_INSTRUMENTS, as_of)
    return pivot_summary(long)


def unpivot_summary(summary: DataFrame, instruments=CORE_INSTRUMENTS,
                    key=("date",)) -> DataFrame:
    """One row per summary row and instrument with its five measures."""
    groups = {i: {m: summary_column(i, m) for m in MEASURES} for i in instruments}
    return unpivot(summary, list(key), "investment_tool", groups)


def current_state_from(summary: DataFrame) -> DataFrame:
    """Rows of the summary's greatest date, one per instrument.

    The greatest date is a one-row aggregate, broadcast into a semi join.
    An empty summary gives no rows.
    """
    last = summary.agg(F.max("date").alias("date"))
    latest = summary.join(F.broadcast(last), "date", "left_semi")
    return unpivot_summary(latest).select(
        "date", "investment_tool", "total_investment_in_tl",
        "total_assets_in_tl", "profit")


# --------------------------------------------------------------------------
# Jobs over the input tables.


def load_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Collapsed price history and the de-duplicated ledger."""
    history = hist.collapse_rates(tables.daily_rates(spark, root))
    entries = led.unique_entries(tables.ledger(spark, root))
    return history, entries


def collapsed_history(spark: SparkSession, root: str) -> DataFrame:
    return hist.collapse_rates(tables.daily_rates(spark, root))


def portfolio_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily valuation of dollar, euro and gold holdings (16 columns)."""
    history, entries = load_inputs(spark, root)
    return summary_from(history, entries, as_of, spark)


def portfolio_summary_long(spark: SparkSession, root: str,
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily valuation of every listed instrument in long form."""
    history, entries = load_inputs(spark, root)
    codes = tables.instruments(spark, root).select("instrument")
    return value_long(history, entries, codes, as_of)


def unpivot_instruments(spark: SparkSession, root: str,
                        as_of=DEFAULT_AS_OF) -> DataFrame:
    """The wide summary as one row per day and instrument."""
    return unpivot_summary(portfolio_summary(spark, root, as_of))


def filter_date_window(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Collapsed history rows dated inside the reporting window."""
    start, end = window_bounds(as_of)
    # Filtering before collapsing is equivalent (the key includes the date)
    # and lets the date bounds reach the Parquet scan.
    rows = tables.daily_rates(spark, root).where(
        F.col("date").between(F.lit(start), F.lit(end)))
    return hist.collapse_rates(rows)


def date_spine_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every listed instrument times every day of the reporting window."""
    start, end = window_bounds(as_of)
    return date_spine(tables.instruments(spark, root).select("instrument"), start, end)


def ledger_totals(spark: SparkSession, root: str) -> DataFrame:
    """Units and money paid per instrument and trade day."""
    entries = led.usable_entries(tables.ledger(spark, root))
    return led.daily_totals(entries)


def holdings_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each collapsed price row with the units and money paid up to its date."""
    from kasa.operators.asof import attach_running_totals
    history, entries = load_inputs(spark, root)
    totals = led.daily_totals(entries.where(F.col("instrument").isNotNull()))
    return attach_running_totals(history, totals).select(
        "instrument", "date", "buying_price", "buy_amount", "paid_amount_in_tl")


def asof_fill_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every listed instrument and window day with the newest price inside the window."""
    from kasa.operators.asof import asof_fill
    start, end = window_bounds(as_of)
    prices = hist.in_window(hist.collapse_rates(tables.daily_rates(spark, root)), start, end)
    spine = date_spine(tables.instruments(spark, root).select("instrument"), start, end)
    return asof_fill(spine, prices, ["instrument"], ["buying_price"]).select(
        "instrument", "date", "price_date", "buying_price")


def latest_record_per_group(spark: SparkSession, root: str) -> DataFrame:
    """The newest collapsed price row of every instrument."""
    return hist.latest_per_instrument(hist.collapse_rates(tables.daily_rates(spark, root)))


def pivot_instruments(spark: SparkSession, root: str) -> DataFrame:
    """Daily purchase totals of the three instruments side by side, 0 if absent."""
    from kasa.operators.reshape import pivot_sum
    entries = led.usable_entries(tables.ledger(spark, root)).where(
        F.col("instrument").isin(*CORE_INSTRUMENTS))
    return pivot_sum(entries, "date", "instrument", CORE_INSTRUMENTS,
                     {"buy_amount": "decimal(18,4)", "paid_amount_in_tl": "decimal(18,4)"})


def reporting_window(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct feed arrival instant with its Istanbul day and window."""
    from kasa.functions.dates import local_date, previous_year_start
    instants = tables.quote_feed(spark, root).select("received_at").distinct()
    day = local_date(F.col("received_at"))
    return instants.select(
        "received_at", day.alias("local_date"),
        previous_year_start(day).alias("window_start"), day.alias("window_end"))



# --------------------------------------------------------------------------
# Independent statements of the results in plain SQL (DuckDB dialect), used
# by the tests.  They use correlated sums and an ASOF join, so they share no
# logic with the window-based plans above.

COLLAPSED_HISTORY_SQL = """
SELECT instrument, date, buying_price FROM (
  SELECT instrument, date, buying_price,
         row_number() OVER (PARTITION BY instrument, date
                            ORDER BY loaded_at DESC, buying_price DESC NULLS LAST) AS rn
  FROM daily_rates) WHERE rn = 1
"""

UNIQUE_LEDGER_SQL = """
SELECT DISTINCT entry_id, portfolio_id, instrument, date, buy_amount,
       paid_amount_in_tl, recorded_at FROM ledger
"""

PORTFOLIO_SUMMARY_SQL = f"""
WITH hist AS ({COLLAPSED_HISTORY_SQL}),
ent AS ({UNIQUE_LEDGER_SQL}),
px AS (
  SELECT h.instrument, h.date, h.buying_price,
         (SELECT sum(l.buy_amount) FROM ent l
           WHERE l.instrument = h.instrument AND l.date <= h.date) AS u,
         (SELECT sum(l.paid_amount_in_tl) FROM ent l
           WHERE l.instrument = h.instrument AND l.date <= h.date) AS c
  FROM hist h
  WHERE h.instrument IN ('dollar', 'euro', 'gold')
    AND h.date BETWEEN DATE '2021-01-01' AND DATE '2022-01-10'),
spine AS (
  SELECT t.instrument, CAST(g.d AS DATE) AS date
  FROM (VALUES ('dollar'), ('euro'), ('gold')) t(instrument),
       generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2022-01-10', INTERVAL 1 DAY) g(d)),
filled AS (
  SELECT s.instrument, s.date,
         coalesce(p.buying_price, 0) AS price,
         CAST(coalesce(p.u, 0) AS DECIMAL(18,4)) AS u,
         CAST(coalesce(p.c, 0) AS DECIMAL(18,4)) AS c
  FROM spine s ASOF LEFT JOIN px p
    ON s.instrument = p.instrument AND s.date >= p.date),
valued AS (
  SELECT instrument, date, price, u, c,
         CAST(u AS DECIMAL(38,8)) * price AS v FROM filled)
SELECT date,
  {{cols}}
FROM valued GROUP BY date
"""


def _summary_sql_columns() -> str:
    parts = []
    for i in CORE_INSTRUMENTS:
        parts += [
            f"CAST(max(price) FILTER (WHERE instrument = '{i}') AS DECIMAL(18,4)) AS {i}_closing_price",
            f"CAST(max(u) FILTER (WHERE instrument = '{i}') AS DECIMAL(18,4)) AS {i}_total_buy_amount",
            f"CAST(max(c) FILTER (WHERE instrument = '{i}') AS DECIMAL(18,4)) AS {i}_total_investment_in_tl",
            f"CAST(max(v) FILTER (WHERE instrument = '{i}') AS DECIMAL(38,8)) AS total_assets_in_tl_from_{i}",
            f"CAST(max(v - c) FILTER (WHERE instrument = '{i}') AS DECIMAL(38,8)) AS {i}_profit",
        ]
    return ",\n  ".join(parts)


PORTFOLIO_SUMMARY_SQL = PORTFOLIO_SUMMARY_SQL.replace("{cols}", _summary_sql_columns())

LONG_VALUATION_SQL = f"""
WITH hist AS ({COLLAPSED_HISTORY_SQL}),
ent AS ({UNIQUE_LEDGER_SQL}),
codes AS (SELECT instrument FROM instruments),
px AS (
  SELECT h.instrument, h.date, h.buying_price,
         (SELECT sum(l.buy_amount) FROM ent l
           WHERE l.instrument = h.instrument AND l.date <= h.date) AS u,
         (SELECT sum(l.paid_amount_in_tl) FROM ent l
           WHERE l.instrument = h.instrument AND l.date <= h.date) AS c
  FROM hist h
  WHERE h.instrument IN (SELECT instrument FROM codes)
    AND h.date BETWEEN DATE '2021-01-01' AND DATE '2022-01-10'),
spine AS (
  SELECT t.instrument, CAST(g.d AS DATE) AS date
  FROM codes t,
       generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2022-01-10', INTERVAL 1 DAY) g(d)),
filled AS (
  SELECT s.instrument, s.date,
         CAST(coalesce(p.buying_price, 0) AS DECIMAL(18,4)) AS price,
         CAST(coalesce(p.u, 0) AS DECIMAL(18,4)) AS u,
         CAST(coalesce(p.c, 0) AS DECIMAL(18,4)) AS c
  FROM spine s ASOF LEFT JOIN px p
    ON s.instrument = p.instrument AND s.date >= p.date)
SELECT instrument, date, price AS closing_price, u AS total_buy_amount,
       c AS total_investment_in_tl,
       CAST(CAST(u AS DECIMAL(38,8)) * price AS DECIMAL(38,8)) AS total_assets_in_tl,
       CAST(CAST(u AS DECIMAL(38,8)) * price - c AS DECIMAL(38,8)) AS profit
FROM filled
"""

UNPIVOT_INSTRUMENTS_SQL = f"""
WITH s AS ({PORTFOLIO_SUMMARY_SQL})
""" + "\nUNION ALL\n".join(
    f"""SELECT date, '{i}' AS investment_tool, {i}_closing_price AS closing_price,
  {i}_total_buy_amount AS total_buy_amount, {i}_total_investment_in_tl AS total_investment_in_tl,
  total_assets_in_tl_from_{i} AS total_assets_in_tl, {i}_profit AS profit FROM s"""
    for i in CORE_INSTRUMENTS)

PORTFOLIO_CURRENT_STATE_SQL = f"""
WITH u AS ({UNPIVOT_INSTRUMENTS_SQL})
SELECT date, investment_tool, total_investment_in_tl, total_assets_in_tl, profit
FROM u WHERE date = (SELECT max(date) FROM u)
"""

FILTER_DATE_WINDOW_SQL = f"""
SELECT * FROM ({COLLAPSED_HISTORY_SQL})
WHERE date BETWEEN DATE '2021-01-01' AND DATE '2022-01-10'
"""

DATE_SPINE_SQL = """
SELECT instrument, CAST(g.d AS DATE) AS date
FROM instruments,
     generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2022-01-10', INTERVAL 1 DAY) g(d)
"""

LEDGER_TOTALS_SQL = f"""
SELECT instrument, date, CAST(sum(buy_amount) AS DECIMAL(18,4)) AS buy_amount,
       CAST(sum(paid_amount_in_tl) AS DECIMAL(18,4)) AS paid_amount_in_tl
FROM ({UNIQUE_LEDGER_SQL}) WHERE instrument IS NOT NULL GROUP BY instrument, date
"""

HOLDINGS_ASOF_SQL = f"""
WITH ent AS ({UNIQUE_LEDGER_SQL})
SELECT h.instrument, h.date, h.buying_price,
       (SELECT CAST(sum(l.buy_amount) AS DECIMAL(18,4)) FROM ent l
         WHERE l.instrument = h.instrument AND l.date <= h.date) AS buy_amount,
       (SELECT CAST(sum(l.paid_amount_in_tl) AS DECIMAL(18,4)) FROM ent l
         WHERE l.instrument = h.instrument AND l.date <= h.date) AS paid_amount_in_tl
FROM ({COLLAPSED_HISTORY_SQL}) h
"""

ASOF_FILL_SQL = f"""
WITH px AS (SELECT * FROM ({COLLAPSED_HISTORY_SQL})
            WHERE date BETWEEN DATE '2021-01-01' AND DATE '2022-01-10')
SELECT s.instrument, s.date, p.date AS price_date, p.buying_price
FROM ({DATE_SPINE_SQL}) s ASOF LEFT JOIN px p
  ON s.instrument = p.instrument AND s.date >= p.date
"""

LATEST_RECORD_PER_GROUP_SQL = f"""
SELECT instrument, date, buying_price FROM (
  SELECT *, row_number() OVER (PARTITION BY instrument ORDER BY date DESC) AS rn
  FROM ({COLLAPSED_HISTORY_SQL})) WHERE rn = 1
"""

PIVOT_INSTRUMENTS_SQL = f"""
SELECT date,
""" + ",\n".join(
    f"  CAST(coalesce(sum({m}) FILTER (WHERE instrument = '{i}'), 0) AS DECIMAL(18,4)) AS {i}_{m}"
    for i in CORE_INSTRUMENTS for m in ("buy_amount", "paid_amount_in_tl")) + f"""
FROM ({UNIQUE_LEDGER_SQL}) WHERE instrument IN ('dollar', 'euro', 'gold') GROUP BY date
"""

REPORTING_WINDOW_SQL = """
SELECT received_at, CAST(timezone('Europe/Istanbul', received_at) AS DATE) AS local_date,
       make_date(year(timezone('Europe/Istanbul', received_at)) - 1, 1, 1) AS window_start,
       CAST(timezone('Europe/Istanbul', received_at) AS DATE) AS window_end
FROM (SELECT DISTINCT received_at FROM quote_feed)
"""
