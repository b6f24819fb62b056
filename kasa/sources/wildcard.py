"""Reading many per-instrument folders that share a name prefix as one table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_prefixed_folders(spark: SparkSession, base: str, prefix: str,
                          schema: str = "date date, buying_price decimal(18,4)",
                          label: str = "instrument") -> DataFrame:
    """Read every Parquet folder ``base/<prefix><suffix>`` as one table.

    ``label`` is set to ``<suffix>`` exactly, taken from each file's path
    (``_metadata.file_path``), so a folder added later is read without any
    change to the query.  The glob is expanded by the file index in one
    listing, and the files are read in parallel like any other scan.
    """
    pattern = f"{base.rstrip('/')}/{prefix}*"
    df = spark.read.schema(schema).parquet(pattern)
    suffix = F.substring(folder_name(F.col("_metadata.file_path")), len(prefix) + 1, 2**31 - 1)
    return df.select(suffix.alias(label), *df.columns)


def folder_name(file_path: Column) -> Column:
    """Name of the folder that holds a file, from its address.

    Addresses write some characters as ``%`` and two digits; a ``+`` is a ``+``.
    """
    written = F.regexp_extract(file_path, r"/([^/]*)/[^/]*$", 1)
    return F.url_decode(F.replace(written, F.lit("+"), F.lit("%2B")))
