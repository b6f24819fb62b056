"""Near-duplicate embeddings, by tiles of exact comparisons that stop early.

The vectors of a tile are turned to their principal axes, which hold most of
their length in the first coordinates.  The product of the leading coordinates
plus the product of the remaining lengths bounds a cosine from above; only pairs
whose bound reaches the threshold are followed along further coordinates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from kasa.llm.components import connected_components
from kasa.llm.tables import save
from kasa.llm.tiles import tiles
from kasa.sources.tables import read_table

COSINE = 0.9
#: Numbers in a block of vectors: 32,768 vectors of 64 coordinates.
BLOCK_NUMBERS = 1 << 21
#: Vectors of each side that are compared at once.
_STEP = 1024
#: Above this share of pairs still open, their whole products are cheaper.
_DENSE = 1 / 32
#: Rounding of a bound, far below what the last comparison decides by.
_SLACK = 1e-9


class _Tile:
    """Unit vectors with what is needed to bound their products."""

    def __init__(self, values: np.ndarray):
        values = values / np.abs(values).max(axis=1, keepdims=True)
        self.units = values / np.linalg.norm(values, axis=1, keepdims=True)
        axes = np.linalg.eigh(self.units.T @ self.units)[1][:, ::-1]
        self.turned = self.units @ axes
        n = self.units.shape[1]
        self.stops = [max(1, n // 4), max(1, n // 2)]
        self.rest = {k: np.linalg.norm(self.turned[:, k:], axis=1) for k in self.stops}
        # With the remaining length as one more coordinate, a product is a bound.
        k = self.stops[0]
        self.leading = np.column_stack([self.turned[:, :k], self.rest[k]])

    def near(self, a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of one row of ``a`` and one of ``b`` that reach ``cosine``."""
        i, j = np.nonzero(self.leading[a] @ self.leading[b].T >= cosine - _SLACK)
        if len(i) > _DENSE * len(a) * len(b):
            i, j = np.nonzero(self.units[a] @ self.units[b].T >= cosine)
            return a[i], b[j]
        i, j = a[i], b[j]
        done, product = 0, np.zeros(len(i))
        for k in self.stops:
            product = product + np.einsum("ij,ij->i", self.turned[i, done:k], self.turned[j, done:k])
            open_ = product + self.rest[k][i] * self.rest[k][j] >= cosine - _SLACK
            i, j, product, done = i[open_], j[open_], product[open_], k
        linked = np.einsum("ij,ij->i", self.units[i], self.units[j]) >= cosine
        return i[linked], j[linked]


def _join(first: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Let linked rows point to the first row that their links lead to."""
    while True:
        a, b = first[i], first[j]
        apart = a != b
        if not apart.any():
            return
        np.minimum.at(first, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (further := first[first]).tobytes() != first.tobytes():
            first[:] = further


def _links(cosine: float):
    def run(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("vec_id")
        ids, found = tile["vec_id"].to_numpy(), []
        lengths = tile["_length"].to_numpy()
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            part = tile.take(pa.array(rows))
            values = part["_values"].combine_chunks().flatten().to_numpy().reshape(len(rows), length)
            vectors = _Tile(values.astype(np.float64))
            sides = part["_side"].to_numpy(zero_copy_only=False)
            one = part["_side"].null_count > 0
            left, right = [np.arange(len(rows))] * 2 if one else [np.flatnonzero(sides == s) for s in (0, 1)]
            first, links = np.arange(len(rows)), np.zeros(len(rows), np.int64)
            for a in range(0, len(left), _STEP):
                for b in range(a if one else 0, len(right), _STEP):
                    i, j = vectors.near(left[a:a + _STEP], right[b:b + _STEP], cosine)
                    if one:
                        i, j = i[i < j], j[i < j]
                    links += np.bincount(i, minlength=len(rows)) + np.bincount(j, minlength=len(rows))
                    _join(first, i, j)
            linked = np.flatnonzero(links)
            found.append(pa.table({"vec_id": ids[rows[linked]], "n_links": links[linked],
                                   "first": ids[rows[first[linked]]]}))
        return pa.concat_tables(found)
    return run


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``n_links`` and ``component_id`` for every id of ``vectors`` (vec_id, embedding).

    Linked are vectors whose cosine, in double precision, is at least ``cosine``;
    all pairs are compared.  ``component_id`` is the smallest id that links lead
    to.  Linked with nothing are: null, empty and zero vectors, those with a null
    or non-finite component, vectors of different lengths, and rows without an
    id.  Rows repeated with one id are one vector, the smallest of them.
    """
    named = save(vectors.groupBy("vec_id").agg(F.min("embedding").alias("_values")), "vectors")
    finite = F.forall("_values", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = named.where(F.col("vec_id").isNotNull() & finite & F.exists("_values", lambda x: x != 0)).withColumn(
        "_length", F.size("_values"))
    dealt = tiles(usable, ["_length"], "vec_id", F.greatest(F.lit(BLOCK_NUMBERS) / F.col("_length"), F.lit(2)))
    found = save(dealt.groupBy("_tile").applyInArrow(_links(cosine), "vec_id long, n_links long, first long"),
                 "vector-links")
    components = connected_components(found.select(F.col("first").alias("a"), F.col("vec_id").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    return (named.select("vec_id").join(counts, "vec_id", "left")
            .join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id")))


def find_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The number of links and the component of every vector, and whether it is kept."""
    found = near_vectors(read_table(spark, root, "embeddings", "vec_id", "embedding"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
