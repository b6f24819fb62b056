"""User SQL over the registered input tables.

Spark parses, optimises and runs the text; the input tables are registered
as temporary views under their own names.  Scripts use Spark SQL scripting
(``BEGIN ... END`` with ``DECLARE``/``SET`` variables), so a variable can be
set from a scalar subquery and common table expressions can be chained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kasa.sources import tables

# Default statement: quote coverage per instrument of the stored history.
HISTORY_COVERAGE_SQL = """
SELECT instrument, count(*) AS rows, count(DISTINCT date) AS days,
       min(date) AS first_date, max(date) AS last_date
FROM daily_rates
GROUP BY instrument
"""

# Default script: the newest collapsed price per instrument in the last
# reporting window, with window bounds held in variables.
LATEST_PRICES_SCRIPT = """
BEGIN
  DECLARE last_day DATE;
  DECLARE first_day DATE;
  SET last_day = (SELECT max(date) FROM daily_rates);
  SET first_day = make_date(year(last_day) - 1, 1, 1);
  WITH clean AS (
    SELECT instrument, date,
           max(struct(loaded_at, buying_price IS NOT NULL AS has_price, buying_price)).buying_price
             AS buying_price
    FROM daily_rates
    WHERE date BETWEEN first_day AND last_day
    GROUP BY instrument, date),
  bounds AS (
    SELECT instrument, min(date) AS first_date, max(date) AS last_date, count(*) AS quotes
    FROM clean GROUP BY instrument),
  latest AS (
    SELECT c.instrument, b.first_date, b.last_date, b.quotes, c.buying_price AS last_price
    FROM clean c JOIN bounds b ON c.instrument = b.instrument AND c.date = b.last_date)
  SELECT instrument, first_day AS window_start, last_day AS window_end,
         first_date, last_date, quotes, last_price
  FROM latest;
END
"""


def sql_transform(spark: SparkSession, root: str, sql: str = HISTORY_COVERAGE_SQL,
                  args: dict | None = None) -> DataFrame:
    """Run one SQL statement (with optional named parameters) over the tables."""
    tables.register_views(spark, root)
    return spark.sql(sql, args=args)


def sql_script_transform(spark: SparkSession, root: str,
                         script: str = LATEST_PRICES_SCRIPT) -> DataFrame:
    """Run a multi-statement SQL script; its last statement's result is returned."""
    tables.register_views(spark, root)
    return spark.sql(script)
