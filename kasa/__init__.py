"""kasa: a Spark-native price-ingestion and portfolio-valuation library.

The library turns archived price pages and a quote feed into a daily price
history, and combines that history with a purchase ledger to value holdings
for every calendar day.  Every job is a composition of DataFrame operators,
so Catalyst plans it and the work is partitioned across the cluster.

Layout:

* ``kasa.sources``   - reading the input tables, pages, feed lines and CSV.
* ``kasa.functions`` - column expressions (dates, price and date text).
* ``kasa.operators`` - reusable DataFrame operators (collapse, as-of, pivot,
  upsert, ledger totals).
* ``kasa.plans``     - the jobs: valuation, ingestion, reports, refresh.
* ``kasa.streaming`` - Structured Streaming versions of the ingestion jobs.
"""

__version__ = "0.1.0"
