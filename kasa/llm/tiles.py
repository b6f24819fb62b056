"""Comparing all members of a group in tiles of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from kasa.llm.tables import save


def tiles(rows: DataFrame, bucket: list[str], key: str, block: Column) -> DataFrame:
    """``rows`` dealt so that any two with the same ``bucket`` columns meet in one
    tile.

    A bucket of more than ``block`` rows (a number that may depend on ``bucket``)
    is split into blocks by a hash of ``key``, and each two of its blocks make a
    tile; ``_side`` is 0 or 1 for the rows of either and NULL in the tile of a
    single block.  Rows of one side need no comparison: they meet in a tile of
    their own.  Small buckets share tiles of about ``block`` rows.  So a tile holds
    about two blocks at most, however large a bucket is.  ``rows`` is read twice.
    """
    sizes = rows.groupBy(*bucket).agg(F.count("*").alias("_n")).withColumn("_blocks", F.ceil(F.col("_n") / block))
    split = save(sizes.where("_blocks > 1").select(*bucket, "_blocks"), "split-buckets")
    small = F.sum(F.when(F.col("_blocks") == 1, F.col("_n") / block))
    shared = math.ceil(sizes.agg(small).first()[0] or 1)
    dealt = rows.join(split, bucket, "left").withColumn("_own", F.pmod(F.xxhash64(key), F.col("_blocks")))
    dealt = dealt.withColumn("_other", F.explode(F.coalesce(
        F.expr("sequence(0L, _blocks - 1)"), F.array(F.lit(None).cast("long")))))
    pair = F.xxhash64(*bucket, F.least("_own", "_other"), F.greatest("_own", "_other"))
    side = F.when(F.col("_own") != F.col("_other"), (F.col("_own") > F.col("_other")).cast("int"))
    tile = F.when(F.col("_blocks").isNull(), F.pmod(F.xxhash64(*bucket), F.lit(shared))).otherwise(pair)
    return dealt.withColumn("_tile", tile).withColumn("_side", side).drop("_blocks", "_own", "_other")
