"""CSV sinks and sources: exports, landing files and positional loads.

Writers emit one part file per task (never a single file through one task);
readers take an explicit schema, never ``inferSchema``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kasa.sources.store import together
from kasa.sources.wildcard import folder_name

HISTORY_SCHEMA = T.StructType([
    T.StructField("instrument", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("buying_price", T.DecimalType(18, 4)),
])
LANDING_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("buying_price", T.DecimalType(18, 4)),
])
# Read as text first so that every bad value can be found, not only the first.
_TEXT_LANDING = "date string, buying_price string, instrument string"


def write_csv_with_header(df: DataFrame, path: str) -> None:
    """CSV with a header line, dates as yyyy-MM-dd, NULL as an empty field."""
    (df.write.mode("overwrite").option("header", True).option("dateFormat", "yyyy-MM-dd")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", "").csv(path))


def read_csv_with_header(spark: SparkSession, path: str, schema=HISTORY_SCHEMA) -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
            .option("dateFormat", "yyyy-MM-dd").csv(path))


def land(quotes: DataFrame, base: str, replace_all: bool = False) -> None:
    """Headerless ``date,buying_price`` CSV under one folder per instrument.

    One partitioned write lands every instrument in parallel; each
    instrument's folder is replaced (dynamic partition overwrite), other
    instruments' folders are left alone, unless ``replace_all``.
    """
    (together(quotes.select("instrument", "date", "buying_price"), "instrument").write
     .mode("overwrite").option("partitionOverwriteMode", "static" if replace_all else "dynamic")
     .option("header", False).option("dateFormat", "yyyy-MM-dd")
     .partitionBy("instrument").csv(base))


def write_landing(quotes: DataFrame, base: str, replace_all: bool = False) -> DataFrame:
    """``land`` the quotes and return instrument, uri, rows.

    The address is that of the folder written, where Spark escapes some characters.
    All folders are listed for it, so jobs that don't need addresses use ``land``.
    """
    land(quotes, base, replace_all)
    counts = quotes.groupBy("instrument").agg(F.count(F.lit(1)).alias("rows"))
    landed = (quotes.sparkSession.read.schema(_TEXT_LANDING).csv(base)
              .select("instrument", folder_name(F.col("_metadata.file_path")).alias("folder")).distinct())
    uri = F.concat(F.lit(base.rstrip("/") + "/"), F.col("folder"))
    return counts.join(landed, "instrument").select("instrument", uri.alias("uri"), "rows")


def load_landing(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Read every instrument's landing CSV by position and type it.

    Returns (rows of instruments whose every value is of its type,
    failed instruments with their first bad value).  A bad value fails its
    instrument's load whole, so nothing of that instrument is appended.
    """
    raw = (spark.read.schema(_TEXT_LANDING).option("header", False)
           .option("mode", "FAILFAST").csv(base))
    date = F.try_to_date(F.col("date"), "yyyy-MM-dd")
    price = F.col("buying_price").try_cast("decimal(18,4)")
    bad = (date.isNull() & F.col("date").isNotNull()) | \
          (price.isNull() & F.col("buying_price").isNotNull())
    typed = raw.select("instrument", date.alias("date"), price.alias("buying_price"),
                       bad.alias("_bad"), F.col("date").alias("_date_text"),
                       F.col("buying_price").alias("_price_text"))
    failed = typed.where("_bad").groupBy("instrument").agg(
        F.count(F.lit(1)).alias("bad_values"),
        F.min(F.concat_ws(",", "_date_text", "_price_text")).alias("example"))
    good = typed.join(failed.select("instrument"), "instrument", "left_anti").select(
        "instrument", "date", "buying_price")
    return good, failed
