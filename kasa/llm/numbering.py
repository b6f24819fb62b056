"""Gapless row numbers without gathering a group in one task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F


def number_rows(df: DataFrame, group: str, rows: int, into: str, order: str = "doc_id") -> DataFrame:
    """Number the rows of every ``group`` from 0 without gaps.

    Rows are dealt by a hash of ``order`` into about the square root of
    ``rows`` buckets (``rows``: the size of the largest group), numbered inside
    their bucket, and moved up by the sizes of the buckets before it.  So
    neither a bucket nor a group's list of buckets grows faster than that root.
    ``df`` is read twice and must be stored or otherwise repeatable.
    """
    buckets = max(1, math.isqrt(rows))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(F.col(order), F.lit(7)), F.lit(buckets)))
    before = (Window.partitionBy(group).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    starts = (dealt.groupBy(group, "_bucket").agg(F.count("*").alias("_n"))
              .withColumn("_start", F.sum("_n").over(before) - F.col("_n")).drop("_n"))
    inside = Window.partitionBy(group, "_bucket").orderBy(order)
    return (dealt.withColumn("_rank", F.row_number().over(inside) - 1)
            .join(starts, [group, "_bucket"])
            .withColumn(into, (F.col("_start") + F.col("_rank")).cast("long"))
            .drop("_bucket", "_rank", "_start"))
