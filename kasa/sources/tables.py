"""Reading the input tables.

Every input is one Parquet dataset per table below a folder.  Readers select
only the columns a job needs so the scan's ``ReadSchema`` stays narrow, and
filters applied afterwards are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

TABLES = ("instruments", "price_pages", "daily_rates", "quote_feed", "ledger")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` below ``root``, optionally projecting ``columns``."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def fingerprint(spark: SparkSession, root: str, names=TABLES) -> str:
    """A short digest of the tables' file names, sizes and times of change."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha256()
    for name in names:
        table = path(table_path(root, name))
        files = table.getFileSystem(conf).listFiles(table, True)
        found = []
        while files.hasNext():
            status = files.next()
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
        digest.update(repr((name, sorted(found))).encode())
    return digest.hexdigest()[:12]


def instruments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "instruments")


def daily_rates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_rates",
                      "instrument", "date", "buying_price", "loaded_at")


def ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger",
                      "entry_id", "portfolio_id", "instrument", "date",
                      "buy_amount", "paid_amount_in_tl", "recorded_at")


def price_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_pages")


def quote_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_feed")


def register_views(spark: SparkSession, root: str, names=TABLES) -> None:
    """Register the input tables as temporary views under their own names."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
