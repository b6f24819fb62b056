"""Removal of lines that several documents share.

A line's key is hashed once per document.  Keys found in two or more documents
are dealt into shards; each shard is a minimal perfect hash over its keys with
compact arrays beside it: a fingerprint, the number of documents and the
document that keeps the line.  Documents send only key hashes to the arrays,
never lines, and get back the keys to drop.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from kasa.llm.tables import documents, map_rows, save, text_bytes
from kasa.llm.words import mix

MIN_CHARS = 10
#: Keys per shard of the index, and about as many probes per task group.
SHARD_KEYS = 50_000
INDEX = "shard int, levels array<binary>, fingerprints binary, counts binary, keepers binary"


def line_key(line: bytes) -> int | None:
    """64-bit hash of a line without outer ASCII white space and the case of
    A-Z; None for lines of fewer than ten characters, which are never dropped."""
    key = line.strip().lower()
    if len(key) < MIN_CHARS or len(key) < 4 * MIN_CHARS and len(key.decode()) < MIN_CHARS:
        return None
    return int.from_bytes(hashlib.blake2b(key, digest_size=8).digest(), "little", signed=True)


class PerfectHash:
    """Minimal perfect hash: level by level, keys that meet no other key at
    their position set a bit there, and the others try the next level.  A
    key's number is the count of set bits before its own."""

    def __init__(self, levels: list[bytes]):
        self.bits = [np.unpackbits(np.frombuffer(level, np.uint8)).astype(bool) for level in levels]
        self.before = [np.cumsum(bits) - bits for bits in self.bits]
        sizes = [int(bits.sum()) for bits in self.bits]
        self.first = np.cumsum([0, *sizes])

    @staticmethod
    def _position(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """``keys`` are distinct 64-bit numbers."""
        levels = []
        while len(keys):
            size = -(-max(8, 3 * len(keys) // 2) // 8) * 8
            at = cls._position(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone).tobytes())
            keys = keys[~alone[at]]
        return cls(levels)

    def levels(self) -> list[bytes]:
        return [np.packbits(bits).tobytes() for bits in self.bits]

    def number(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1 or any number for keys that were not built in."""
        out = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, bits in enumerate(self.bits):
            at = self._position(keys[open_], level, len(bits))
            found = bits[at]
            out[open_[found]] = self.first[level] + self.before[level][at[found]]
            open_ = open_[~found]
        return out


def _keys():
    def run(batch):
        ids, keys = [], []
        for doc, text in zip(batch["doc_id"].to_pylist(), text_bytes(batch["text"])):
            found = {line_key(line) for line in (text or b"").split(b"\n")} - {None}
            keys += found
            ids += [doc] * len(found)
        return {"doc_id": ids, "key": keys}
    return run


def _index(shard: pd.DataFrame) -> pd.DataFrame:
    keys = shard["key"].to_numpy().view(np.uint64)
    table = PerfectHash.build(keys)
    order = np.argsort(table.number(keys))
    return pd.DataFrame({
        "shard": shard["shard"].iloc[:1], "levels": [table.levels()], "fingerprints": [keys[order].tobytes()],
        "counts": [np.minimum(shard["n"].to_numpy()[order], 2**16 - 1).astype(np.uint16).tobytes()],
        "keepers": [shard["keeper"].to_numpy(np.int64)[order].tobytes()]})


def _probe(probes: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    if index.empty or probes.empty:
        return pd.DataFrame({"doc_id": [], "key": []}, dtype="int64")
    row = index.iloc[0]
    keys = probes["key"].to_numpy().view(np.uint64)
    number = PerfectHash(list(row["levels"])).number(keys)
    drop = (number >= 0) & (np.frombuffer(row["fingerprints"], np.uint64)[number] == keys)
    drop &= np.frombuffer(row["counts"], np.uint16)[number] > 1
    drop &= np.frombuffer(row["keepers"], np.int64)[number] != probes["doc_id"].to_numpy()
    return probes.loc[drop, ["doc_id", "key"]]


def repeated_keys(keys: DataFrame) -> DataFrame:
    """The (doc_id, key) pairs to drop, from all distinct pairs.

    ``keys`` must be a stored table.  Shards with many probes, such as that of a
    line which a third of all documents hold, are probed in as many groups as
    their own number of probes asks for.
    """
    counted = save(keys.groupBy("key").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("_last"),
                                           F.count("*").alias("n")).where("keeper < _last"), "repeated-lines")
    shards = 1 + counted.count() // SHARD_KEYS
    shard = F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard")
    index = save(counted.select("key", "keeper", "n", shard).groupBy("shard").applyInPandas(_index, INDEX),
                 "line-index")
    parts = save(keys.groupBy(shard).agg((1 + F.floor(F.count("*") / SHARD_KEYS)).cast("int").alias("parts")),
                 "line-parts")
    probes = keys.select("doc_id", "key", shard).join(F.broadcast(parts), "shard").select(
        "doc_id", "key", "shard", F.pmod(F.xxhash64("doc_id", "key"), "parts").cast("int").alias("part"))
    copies = index.join(F.broadcast(parts), "shard").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    return (probes.groupBy("shard", "part").cogroup(copies.groupBy("shard", "part"))
            .applyInPandas(_probe, "doc_id long, key long"))


def _without_lines():
    def run(batch):
        out = {"_row": batch["_row"], "text": [], "n_lines": [], "n_dropped": []}
        for text, drop in zip(text_bytes(batch["_text"]), batch["_drop"].to_pylist()):
            lines = (text or b"").split(b"\n")
            gone = set(drop or ())
            kept = [line for line in lines if line_key(line) not in gone] if gone else lines
            out["text"].append(None if text is None else b"\n".join(kept).decode())
            out["n_lines"].append(len(lines))
            out["n_dropped"].append(len(lines) - len(kept))
        return out
    return run


def drop_shared_lines(docs: DataFrame) -> DataFrame:
    """Keep a line that several documents share only in the smallest ``doc_id``.

    Returns the columns of ``docs`` other than ``text`` as a struct ``_row``,
    the new ``text``, ``n_lines`` (before) and ``n_dropped``.  A null or empty
    text is one empty line, and a null text stays null.  Repeats inside one
    document stay, as do all rows that repeat the keeping ``doc_id``.
    """
    keys = save(map_rows(docs.where("doc_id is not null").select("doc_id", "text"), "doc_id long, key long", _keys),
                "line-keys")
    drops = save(repeated_keys(keys).groupBy("doc_id").agg(F.collect_set("key").alias("_drop")), "line-drops")
    rest = [c for c in docs.columns if c != "text"]
    # Texts are always joined by a shuffle, so the plan is the same at every size.
    joined = docs.select(F.struct(*rest).alias("_row"), F.col("text").alias("_text"), F.col("doc_id").alias("_id")
                         ).join(drops.withColumnRenamed("doc_id", "_id").hint("merge"), "_id", "left").drop("_id")
    row = joined.schema["_row"].dataType.simpleString()
    return map_rows(joined, f"_row {row}, text string, n_lines long, n_dropped long", _without_lines)


def deduplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Drop shared lines from all documents; return counts and a digest of the rest."""
    kept = drop_shared_lines(documents(spark, root, "doc_id", "text"))
    return kept.select("_row.doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
