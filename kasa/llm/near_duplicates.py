"""Near-duplicate documents: circulant MinHash, banding and exact verification.

A document's set is its distinct five-word shingles.  Two fixed permutations
give every signature coordinate: the first shuffles the shingles, the second is
shifted by one place more for each coordinate.  Documents that agree on a band
of coordinates are compared on their full sets with the band's first and last
member, and the confirmed links are followed to connected components.  Members
of a band that are then still apart are compared wherever they share one of
their rarest shingles, which similar sets always do.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from kasa.llm.components import connected_components
from kasa.llm.tables import documents, map_rows, save, text_bytes
from kasa.llm.words import NOT_SPACE, word_hashes, mix, word_spans, window_hashes

SHINGLE = 5
PERCENT = 75
#: At a similarity of 0.75, a pair agrees on none of the bands once in 500,000.
BANDS, ROWS = 24, 3
_CELLS = 1 << 17


def shingles(text: bytes) -> np.ndarray:
    """Distinct hashes of all five-word runs; a shorter text is one shingle."""
    starts, ends = word_spans(text, NOT_SPACE)
    found = word_hashes(text, starts, ends, lower=True)
    return np.unique(window_hashes(found, min(SHINGLE, len(found)))) if len(found) else found


def _permuted(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers."""
    x = x * np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x27D4EB2F)
    x ^= x >> np.uint32(15)
    return x


_SHIFTS = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None]


def bands(found: np.ndarray) -> np.ndarray:
    """One 64-bit value for each band of the signature of a non-empty set."""
    first = _permuted((found >> np.uint64(32)).astype(np.uint32))
    signature = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    step = max(1, _CELLS // len(signature))
    for at in range(0, len(first), step):
        np.minimum(signature, _permuted(first[at:at + step] + _SHIFTS).min(axis=1), out=signature)
    rows = signature.reshape(BANDS, ROWS).astype(np.uint64)
    out = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + rows[:, k])
    return out.view(np.int64)


def _sketches():
    def run(batch):
        out = {"doc_id": batch["doc_id"], "n_shingles": [], "same": [], "bands": []}
        for text in text_bytes(batch["text"]):
            found = shingles(text or b"")
            out["n_shingles"].append(len(found))
            out["same"].append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            out["bands"].append(bands(found) if len(found) else [])
        return out
    return run


def _held():
    def run(batch):
        found = [shingles(text) for text in text_bytes(batch["text"])]
        sizes = [len(x) for x in found]
        return {"id": np.repeat(batch["doc_id"].to_numpy(), sizes), "size": np.repeat(sizes, sizes),
                "shingle": np.concatenate(found).view(np.int64)}
    return run


def _rarest(texts: DataFrame) -> DataFrame:
    """(id, shingle, size, rest) of each text's rarest shingles, as many as two
    similar sets need to share one.

    Shingles are ordered by the number of ``texts`` that hold them, then by value.
    Those that no other text holds come first and are left out, since nothing
    meets there.  ``rest`` counts the text's shingles from this one on.
    """
    held = save(map_rows(texts.select("doc_id", "text"), "id long, size long, shingle long", _held), "near-shingles")
    shared = save(held.groupBy("shingle").agg(F.count("*").alias("_n")).where("_n > 1"), "near-shared")
    own = Window.partitionBy("id")
    placed = held.join(shared, "shingle").select(
        "id", "shingle", "size", (F.count("*").over(own) - F.row_number().over(own.orderBy("_n", "shingle")) + 1).alias("rest"))
    return save(placed.where(100 * F.col("rest") >= PERCENT * F.col("size")), "near-rare")


def _verified():
    known: dict[str, tuple] = {}

    def side(name: str, text: bytes) -> np.ndarray:
        if known.get(name, (None,))[0] != text:
            known[name] = (text, shingles(text))
        return known[name][1]

    def run(batch):
        linked = []
        for a, b in zip(text_bytes(batch["text_a"]), text_bytes(batch["text_b"])):
            a, b = side("a", a), side("b", b)
            both = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(100 * both >= PERCENT * (len(a) + len(b) - both))
        mask = np.array(linked, bool)
        return {"a": batch["a"].filter(mask), "b": batch["b"].filter(mask)}
    return run


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``n_shingles`` and ``component_id`` for every row of ``docs`` (doc_id, text).

    Linked are documents with at least 75 percent of their shingles in common;
    ``component_id`` is the smallest id that links lead to.  Equal sets are
    compared as one, so copies cost nothing more.  A null or empty text, or one
    of white space, has no shingles and is linked with nothing.  A row without an
    id gets the component of its copies, if there are any.
    """
    sketches = save(map_rows(docs.select("doc_id", "text"),
                             "doc_id long, n_shingles long, same binary, bands array<long>", _sketches), "sketches")
    first = F.min(F.struct("doc_id", "bands"))
    sets = save(sketches.where("same is not null and doc_id is not null").groupBy("same").agg(first.alias("_first"))
                .select("same", "_first.*"), "shingle-sets")
    components = _components(docs, sets)
    members = sets.select("same", F.col("doc_id").alias("id"))
    found = save(members.join(components, "id", "left")
                 .select("same", F.coalesce("component", "id").alias("component_id")), "near-components")
    return (sketches.drop("bands").join(found, "same", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _components(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """(id, component) of the linked documents among the first of each set.

    Every document is compared with the first and last member of its bands.
    This gathers most groups, and ``_joined`` finds the links that are left.
    """
    banded = sets.select("doc_id", F.explode("bands").alias("band"))
    shared = save(banded.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                  .where("low < high"), "near-bands")
    banded = save(banded.join(shared, "band"), "near-members")
    # Texts are always joined by a shuffle, so the plan is the same at every size.
    wanted = banded.select("doc_id").distinct().hint("merge")
    texts = save(docs.select("doc_id", "text").join(wanted, "doc_id"), "near-texts")
    pair = F.explode(F.array(F.struct(F.col("low").alias("a"), F.col("doc_id").alias("b")),
                             F.struct(F.col("doc_id").alias("a"), F.col("high").alias("b"))))
    pairs = save(banded.select(pair.alias("p")).select("p.*").where("a < b").distinct(), "near-pairs")
    components = connected_components(_confirmed(pairs, texts))
    apart = _in_several(banded.select("band", F.col("doc_id").alias("id")), "band", components)
    apart = apart.select(F.col("id").alias("doc_id")).distinct().hint("merge")
    return _joined(components, save(texts.join(apart, "doc_id"), "near-apart"), texts)


def _in_several(members: DataFrame, bucket: str, components: DataFrame) -> DataFrame:
    """``members`` of the buckets that hold several components, with their
    component, stored."""
    named = save(members.join(components, "id", "left")
                 .select(*members.columns, F.coalesce("component", "id").alias("component")), "near-named")
    several = (named.groupBy(bucket).agg(F.min("component").alias("_least"), F.max("component").alias("_most"))
               .where("_least < _most").select(bucket))
    return save(named.join(several, bucket), "near-several")


def _joined(components: DataFrame, apart: DataFrame, texts: DataFrame) -> DataFrame:
    """``components`` joined by all links among the documents ``apart``.

    Documents meet in a bucket for each of their rarest shingles.  While that
    finds links, they are compared with one member of each bucket, drawn anew in
    each pass, so that large groups are gathered at little cost.  At last all
    members of a bucket are compared that are still in different components.
    """
    rare, turn, found = _rarest(apart), 0, True
    while True:
        members = _in_several(rare.select("id", "shingle", "size", "rest"), "shingle", components)
        if found:
            drawn = F.min_by(F.struct(*members.columns), F.xxhash64("id", "shingle", F.lit(turn)))
            others = members.groupBy("shingle").agg(drawn.alias("_drawn")).select("_drawn.*")
            one = members
        else:
            # Members of a bucket's largest component need no comparison among themselves.
            largest = members.groupBy("shingle").agg(F.mode("component").alias("_largest"))
            one, others = members.join(largest, "shingle").where("component != _largest"), members
        x, y = one.alias("x"), others.alias("y")
        # All common shingles come after the first one, so the shorter rest bounds their number.
        enough = ((100 + PERCENT) * F.least("x.rest", "y.rest") >= PERCENT * (F.col("x.size") + F.col("y.size")))
        pairs = save(x.join(y, (F.col("x.shingle") == F.col("y.shingle"))
                            & (F.col("x.component") != F.col("y.component")) & enough)
                     .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct(),
                     "near-pairs")
        more = _confirmed(pairs, texts)
        last, found = not found, not more.isEmpty()
        if found:
            # A component is as well described by links to its smallest id.
            known = components.select(F.col("id").alias("a"), F.col("component").alias("b"))
            components = connected_components(known.union(more))
        if last:
            return components
        rare, turn = members, turn + 1


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar on their full sets, stored."""
    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return save(map_rows(pairs.join(b, "b").join(a, "a"), "a long, b long", _verified), "near-links")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the near-duplicates of a document with a smaller id."""
    gone = save(near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct(), "near-copies")
    return docs.join(gone.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document, and whether it is kept."""
    return near_duplicates(documents(spark, root, "doc_id", "text")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
