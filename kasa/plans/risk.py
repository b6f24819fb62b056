"""Risk of holdings, judged by how prices moved in the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kasa.functions.dates import DEFAULT_AS_OF, window_bounds
from kasa.operators import history as hist
from kasa.operators.asof import VALUE_TYPE, date_spine
from kasa.plans.accounts import account_current_state
from kasa.sources import tables

CORE = ("dollar", "euro", "gold")


def filled_prices(history: DataFrame, start, end) -> DataFrame:
    """Per instrument and day its latest positive price so far, before the first
    one that first price.  Instruments without any are left out."""
    prices = hist.in_window(history, start, end).where("buying_price > 0")
    days = date_spine(prices.select("instrument").distinct(), start, end).join(prices, ["instrument", "date"], "left")
    by_day = Window.partitionBy("instrument").orderBy("date")
    so_far = F.last("buying_price", ignorenulls=True).over(by_day)
    ahead = F.first("buying_price", ignorenulls=True).over(by_day.rowsBetween(0, Window.unboundedFollowing))
    return days.select("instrument", "date", F.coalesce(so_far, ahead).alias("price"))


def past_losses(prices: DataFrame, days: int) -> DataFrame:
    """Per instrument, today's price and what one unit would lose if prices moved
    as in each past stretch of ``days``: one list, the same days for all."""
    by_day = Window.partitionBy("instrument").orderBy("date")
    moved = prices.withColumn("_before", F.lag("price", days).over(by_day))
    change = F.when(F.col("_before").isNotNull(), F.struct(
        "date", (1 - F.col("price").cast("double") / F.col("_before").cast("double")).alias("share")))
    listed = moved.groupBy("instrument").agg(F.max_by("price", "date").alias("price"),
                                             F.array_sort(F.collect_list(change)).alias("_changes"))
    return listed.select("instrument", "price", F.transform(
        "_changes", lambda c: c["share"] * F.col("price").cast("double")).alias("losses"))


def value_at_risk(holdings: DataFrame, losses: DataFrame) -> DataFrame:
    """Value of each account and its losses of rank 95 and 99 percent among all
    past stretches, in which all its prices move together.

    ``holdings``: portfolio_id, instrument, total_buy_amount.  Accounts are dealt
    to tasks once; adding up their scenarios and ranking them needs no further
    shuffle.
    """
    held = holdings.join(losses, "instrument").select(
        "portfolio_id", (F.col("total_buy_amount") * F.col("price")).cast(VALUE_TYPE).alias("value"),
        F.col("total_buy_amount").cast("double").alias("units"), "losses").repartition("portfolio_id")
    value = held.groupBy("portfolio_id").agg(F.sum("value").cast(VALUE_TYPE).alias("total_assets_in_tl"))
    scenarios = held.select("portfolio_id", "units", F.posexplode("losses").alias("scenario", "loss")).groupBy(
        "portfolio_id", "scenario").agg(F.sum(F.col("units") * F.col("loss")).alias("loss"))
    ranked = scenarios.groupBy("portfolio_id").agg(F.array_sort(F.collect_list("loss")).alias("_losses"))

    def rank(percent: int):
        return F.get("_losses", (F.ceil(F.size("_losses") * percent / 100) - 1).cast("int"))

    return value.join(ranked, "portfolio_id", "left").select(
        "portfolio_id", "total_assets_in_tl", rank(95).alias("loss_95"), rank(99).alias("loss_99"))


def account_value_at_risk(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """How much each account could lose within ``days``, by all such past stretches
    of the reporting window."""
    start, end = window_bounds(as_of)
    prices = filled_prices(hist.collapse_rates(tables.daily_rates(spark, root)), start, end)
    return value_at_risk(account_current_state(spark, root, as_of).select(
        "portfolio_id", "instrument", "total_buy_amount"), past_losses(prices, days))


def core_price_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each instrument's weekly price moves with those of the core
    instruments, over the weeks in which both moved (three at least)."""
    prices = hist.collapse_rates(tables.daily_rates(spark, root)).where("buying_price > 0")
    weekly = prices.groupBy("instrument", F.trunc("date", "week").alias("week")).agg(
        F.max_by("buying_price", "date").cast("double").alias("price"))
    by_week = Window.partitionBy("instrument").orderBy("week")
    follows = F.lag("week").over(by_week) == F.date_sub("week", 7)
    moves = weekly.select("instrument", "week", F.when(follows, F.log(F.col("price") / F.lag("price").over(by_week))).alias(
        "move")).where("move IS NOT NULL")
    core = moves.where(F.col("instrument").isin(*CORE)).select(
        F.col("instrument").alias("investment_tool"), "week", F.col("move").alias("core_move"))
    return (moves.join(core, "week").groupBy("instrument", "investment_tool")
            .agg(F.count("*").alias("weeks"), F.corr("move", "core_move").alias("correlation")).where("weeks >= 3"))


# Independent statements of the results in plain SQL (DuckDB dialect), used by the tests.

ACCOUNT_VALUE_AT_RISK_SQL = """
WITH c AS (SELECT instrument, date, arg_max(coalesce(buying_price, -1), (loaded_at, coalesce(buying_price, -1))) AS p
           FROM daily_rates WHERE date BETWEEN DATE '2021-01-01' AND DATE '2022-01-10' GROUP BY ALL),
pos AS (SELECT * FROM c WHERE p > 0),
d AS (SELECT instrument, unnest(generate_series(DATE '2021-01-01', DATE '2022-01-10', INTERVAL 1 DAY))::DATE AS date
      FROM (SELECT DISTINCT instrument FROM pos)),
f AS (SELECT d.instrument, d.date, coalesce(
        (SELECT arg_max(p, pos.date) FROM pos WHERE pos.instrument = d.instrument AND pos.date <= d.date),
        (SELECT arg_min(p, pos.date) FROM pos WHERE pos.instrument = d.instrument))::DOUBLE AS p FROM d),
last AS (SELECT instrument, max(date) AS date FROM c GROUP BY 1),
h AS (SELECT portfolio_id, l.instrument, coalesce(sum(buy_amount) FILTER (WHERE l.date <= last.date), 0)::DOUBLE AS units
      FROM (SELECT DISTINCT entry_id, portfolio_id, instrument, date, buy_amount FROM ledger) l
      JOIN last ON last.instrument = l.instrument GROUP BY ALL),
s AS (SELECT h.portfolio_id, now.date, sum(units * today.p * (1 - now.p / past.p)) AS loss
      FROM h JOIN f today ON today.instrument = h.instrument AND today.date = DATE '2022-01-10'
      JOIN f now ON now.instrument = h.instrument
      JOIN f past ON past.instrument = h.instrument AND past.date = now.date - 7 GROUP BY ALL),
v AS (SELECT portfolio_id, sum(units * p) AS total FROM h JOIN f USING (instrument) WHERE f.date = DATE '2022-01-10' GROUP BY 1)
SELECT portfolio_id, any_value(total) AS total_assets_in_tl,
       list_sort(list(loss))[ceil(0.95 * count(*))::INT] AS loss_95, list_sort(list(loss))[ceil(0.99 * count(*))::INT] AS loss_99
FROM s JOIN v USING (portfolio_id) GROUP BY portfolio_id
"""

CORE_PRICE_CORRELATION_SQL = """
WITH c AS (SELECT instrument, date, arg_max(coalesce(buying_price, -1), (loaded_at, coalesce(buying_price, -1))) AS p
           FROM daily_rates GROUP BY ALL),
w AS (SELECT instrument, date_trunc('week', date)::DATE AS week, arg_max(p, date)::DOUBLE AS p FROM c WHERE p > 0 GROUP BY ALL),
r AS (SELECT a.instrument, a.week, ln(a.p / b.p) AS r FROM w a JOIN w b ON a.instrument = b.instrument AND b.week = a.week - 7)
SELECT r.instrument, k.instrument AS investment_tool, count(*) AS weeks, corr(r.r, k.r) AS correlation
FROM r JOIN r k ON k.week = r.week AND k.instrument IN ('dollar', 'euro', 'gold') GROUP BY ALL HAVING count(*) >= 3
"""
