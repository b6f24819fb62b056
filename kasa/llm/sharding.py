"""Even shards that keep linked documents together.

Balanced label propagation: every document starts in a shard given by a hash
of its id.  In each pass the documents that share a link value look where
most of their group lies and ask to move there; requests are granted up to
the free room of the target shard.  A small group that lies only in full shards
asks for any shard with room.  Documents without links can lie anywhere
at no cost, so they wait until the end and fill every shard up to its exact
quota.  Shard sizes (in rows) therefore never differ by more than one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from kasa.llm.numbering import number_rows
from kasa.llm.tables import documents, save

#: Requests for room are granted in this many steps per shard and pass, the
#: last of them in part.
_LEVELS = 1024


def balanced_shards(docs: DataFrame, shards: int, link: str = "link", passes: int = 16) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    Documents with the same non-null ``link`` are neighbours.  A group larger
    than a shard fills as few shards as the passes reach.  ``docs`` needs
    ``doc_id``; its other columns are carried through every pass, so give
    narrow rows.  Repeated rows are documents of their own, and an empty table
    gives an empty result.
    """
    held = docs.select("doc_id", F.col(link).alias("_link"), F.struct(*docs.columns).alias("_row"))
    held = save(held, "shard-documents")
    groups = save(held.where("_link is not null").groupBy("_link")
                  .agg(F.count("*").alias("_size")).where("_size > 1"), "shard-groups")
    held = save(held.join(groups, "_link", "left"), "shard-sized")
    total = held.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]

    start = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(shards)).cast("int")
    linked, load = _propagate(held.where("_size is not null").withColumn("_shard", start),
                              quotas, passes)
    linked = save(number_rows(linked, "_shard", max(load), "_slot"), "shard-linked")
    fits = F.col("_slot") < _at(quotas, "_shard")
    taken = [min(q, n) for q, n in zip(quotas, load)]

    rest = save(held.where("_size is null").select("doc_id", "_row")
                .union(linked.where(~fits).select("doc_id", "_row"))
                .withColumn("_all", F.lit(0)), "shard-rest")
    rest = number_rows(rest, "_all", total, "_place")
    ends, at = [], 0
    for q, n in zip(quotas, taken):
        at += q - n
        ends.append(at)
    # The shard whose stretch of free places holds this number.
    shard = F.size(F.filter(_list(ends), lambda end: end <= F.col("_place")))
    rest = rest.withColumn("_shard", shard)
    first = [e - (q - n) for e, q, n in zip(ends, quotas, taken)]
    slot = F.col("_place") - _at(first, "_shard") + _at(taken, "_shard")
    return (linked.where(fits).select("_row.*", F.col("_shard").alias("shard"), F.col("_slot").alias("slot"))
            .union(rest.select("_row.*", "_shard", slot)))


def _list(values: list[int]):
    return F.array(*[F.lit(v).cast("long") for v in values])


def _at(values: list[int], index: str):
    return F.get(_list(values), F.col(index))


def _propagate(linked: DataFrame, quotas: list[int], passes: int) -> tuple[DataFrame, list[int]]:
    """Move linked documents towards their groups; return their labels and the
    number of linked documents in each shard."""
    shards, small = len(quotas), max(1, min(quotas) // 16)
    for turn in range(passes + 1):
        votes = save(linked.groupBy("_link", "_size", "_shard").agg(F.count("*").alias("_here")), "shard-votes")
        load = [0] * shards
        for shard, n in votes.groupBy("_shard").agg(F.sum("_here")).collect():
            load[shard] = n
        if turn == passes:
            break
        room = [max(0, q - n) for q, n in zip(quotas, load)]
        free = [s for s in range(shards) if room[s]]
        if not free:
            break
        best = F.max(F.when(_at(room, "_shard") > 0, F.struct("_here", F.xxhash64("_link", "_shard"), "_shard")))
        other = F.get(_list(free), F.pmod(F.xxhash64("_link", F.lit(turn)), F.lit(len(free))).cast("int")).cast("int")
        targets = (votes.groupBy("_link", "_size").agg(best.alias("_best"), F.count("*").alias("_parts"))
                   .where("_parts > 1").where(F.col("_best").isNotNull() | (F.col("_size") <= small))
                   .select("_link", F.coalesce("_best._shard", other).alias("_target"),
                           F.col("_best._here").alias("_there")))
        # A small group moves whole; of a large one only the lesser parts move.
        moves = save(votes.join(targets, "_link")
                     .where((F.col("_shard") != F.col("_target"))
                            & ((F.col("_size") <= small) | (F.col("_here") <= F.col("_there"))))
                     .select("_link", "_shard", "_target"), "shard-moves")
        one = F.when(F.col("_size") <= small, F.xxhash64("_link", F.lit(turn)))
        asked = save(linked.join(moves, ["_link", "_shard"], "left")
                     .withColumn("_turn", F.coalesce(one, F.xxhash64("doc_id", F.lit(turn))))
                     .withColumn("_level", F.pmod("_turn", F.lit(_LEVELS))), "shard-asked")
        whole = _granted(asked.where("_target is not null"), "_level", room)
        if not whole:
            break
        last, following, left = [-1] * shards, [-1] * shards, [0] * shards
        for shard, top, used, after in whole:
            last[shard] = -1 if top is None else top
            following[shard] = -1 if after is None else after
            left[shard] = room[shard] - (used or 0)
        in_part = F.col("_level") == _at(following, "_target")
        final = [None] * shards
        for shard, top, _, _ in _granted(asked.where(in_part), "_turn", left):
            final[shard] = top
        moving = (F.col("_level") <= _at(last, "_target")) | (in_part & (F.col("_turn") <= _at(final, "_target")))
        linked = asked.withColumn("_shard", F.when(moving, F.col("_target")).otherwise(F.col("_shard"))
                                  ).drop("_target", "_turn", "_level")
    return linked, load


def _granted(asked: DataFrame, order: str, room: list[int]) -> list:
    """(target, last value of ``order`` up to which all requests fit, their
    number, next value) of every target shard."""
    upto = Window.partitionBy("_target").orderBy(order)
    fits = F.col("_sum") <= _at(room, "_target")
    return (asked.groupBy("_target", order).agg(F.count("*").alias("_n")).withColumn("_sum", F.sum("_n").over(upto))
            .groupBy("_target").agg(F.max(F.when(fits, F.col(order))), F.max(F.when(fits, F.col("_sum"))),
                                    F.min(F.when(~fits, F.col(order)))).collect())


def shard_documents(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Deal all documents into shards of equal row counts, equal texts together.

    A document's size is its text's UTF-8 bytes plus 8; a null text counts as
    no bytes and is linked with nothing.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = documents(spark, root, "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("link"))
    return balanced_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
