"""A ledger fit for valuation: known instrument codes, each entry once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kasa.plans.ingest import open_store
from kasa.sources import tables
from kasa.sources.store import TableStore

ENTRY = ["entry_id", "portfolio_id", "instrument", "stored_instrument", "date", "buy_amount", "paid_amount_in_tl",
         "recorded_at", "channel", "memo"]


def loose_code(code: Column) -> Column:
    """A code without white space around it and with A to Z in lower case.

    Only these letters change, so a dotted or dotless Turkish i stays what it is.
    """
    bare = F.regexp_replace(code, r"(?U)\A\s+|\s+\z", "")
    return F.translate(bare, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def match_codes(entries: DataFrame, listed: DataFrame) -> DataFrame:
    """``entries`` with the listed code that theirs stands for as ``instrument``,
    their own as ``stored_instrument``, and the ``reason`` if there is none.

    A code that is listed stands for itself.  Any other stands for the listed code
    that is equal but for white space around it and the case of A to Z, if there is
    exactly one.
    """
    exact = listed.select(F.col("instrument").alias("stored_instrument"), F.lit(True).alias("_listed")).distinct()
    loose = listed.select("instrument").distinct().groupBy(loose_code(F.col("instrument")).alias("_loose")).agg(
        F.count("*").alias("_fitting"), F.min("instrument").alias("_fit"))
    joined = (entries.withColumnRenamed("instrument", "stored_instrument").join(exact, "stored_instrument", "left")
              .withColumn("_loose", loose_code(F.col("stored_instrument"))).join(loose, "_loose", "left"))
    found = F.when(F.col("_listed"), F.col("stored_instrument")).when(F.col("_fitting") == 1, F.col("_fit"))
    reason = (F.when(found.isNotNull(), None).when(F.col("stored_instrument").isNull(), "no_code")
              .when(F.col("_fitting") > 1, "several_codes_fit").otherwise("not_listed"))
    return joined.select("*", found.alias("instrument"), reason.alias("reason")).drop("_loose", "_listed", "_fitting", "_fit")


def clean_ledger(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Store and return the ledger with listed codes only, each entry once;
    quarantine the entries whose code stands for no instrument."""
    store = open_store(spark, "clean_ledger", store)
    entries = tables.read_table(spark, root, "ledger").dropDuplicates(["entry_id"])
    matched = match_codes(entries, tables.instruments(spark, root))
    store.write("quarantine_entries", "01", matched.where("reason IS NOT NULL").select("entry_id", "reason"))
    return store.write("clean_ledger", "01", matched.where("reason IS NULL").select(*ENTRY))
