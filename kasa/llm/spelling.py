"""Spelling variants: words that differ from a much more frequent one by one edit.

Words are compared as matrices of code points, one tile of words against
another: where the common beginning and the common end of two words together
reach the length of the longer one less one, a single edit separates them.  Such
words agree in their first or in their last half, so only words that share a half
meet in a tile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from kasa.llm.tables import documents, save
from kasa.llm.tiles import tiles

SHORTEST = 7
#: A word is taken as a variant if its near word is so many times as frequent.
TIMES = 10
#: One of so many words of a text loses a letter, which gives misspellings to find.
DAMAGED = 31
#: Letters in a block of words: 20,000 words of ten letters.
BLOCK_LETTERS = 200_000
#: Words of each side that are compared at once.
_STEP = 256
_FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near", pa.string()), ("near_n", pa.int64())])
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(docs: DataFrame, shortest: int = SHORTEST, damaged: int = DAMAGED) -> DataFrame:
    """(word, n) of all words with at least ``shortest`` letters in ``docs``
    (doc_id, text), one of ``damaged`` with a letter missing.

    Words are runs of Latin letters, with A to Z in lower case.  Whether a word
    loses a letter, and which, follows from the word and the id of its text; a
    missing id counts as empty.  Null texts have no words.
    """
    found = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{shortest},}}"), 0)
    runs = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id"), F.explode(found).alias("_run"))
    runs = runs.select("_id", F.translate("_run", _UPPER, _LOWER).alias("_run"))
    drawn = runs.withColumn("_h", F.crc32(F.concat("_id", F.lit(":"), "_run").cast("binary")))
    at = (F.col("_h") % F.length("_run")).cast("int")
    without = F.concat(F.substring("_run", F.lit(1), at), F.substring("_run", at + 2, F.length("_run")))
    word = F.when(F.col("_h") % damaged == 0, without).otherwise(F.col("_run"))
    return drawn.select(word.alias("word")).where(F.length("word") >= shortest).groupBy("word").agg(
        F.count("*").alias("n"))


def _one_edit(a: np.ndarray, b: np.ndarray, longer: int) -> np.ndarray:
    """Whether a word of ``a`` and one of ``b`` are a single edit apart.

    Both hold, per word, its code points from the start and from the end, padded
    by different values; ``longer`` is the length of the longer word.
    """
    common = np.zeros((a.shape[1], b.shape[1]), np.min_scalar_type(2 * longer))
    for x, y in zip(a, b):  # from the start, then from the end
        same = np.ones(common.shape, bool)
        for k in range(longer):
            same &= x[:, k, None] == y[None, :, k]
            if not same.any():
                break
            common += same
    return common + 1 >= longer


def _padded(words: np.ndarray, longer: int, pad: int) -> np.ndarray:
    """Code points of each word from the start, and from the end."""
    points = words.view(np.uint32).reshape(len(words), longer)
    size, at = np.char.str_len(words)[:, None], np.arange(longer)
    back = np.take_along_axis(points, np.where(at < size, size - 1 - at, 0), axis=1)
    both = np.stack([np.where(at < size, points, pad), np.where(at < size, back, pad)])
    return both.astype(np.uint8 if both.max() < 256 else np.uint32)


def _near(tile: pa.Table) -> pa.Table:
    """Near words of a tile, whose words of one ``longer`` length are compared."""
    lengths = tile["longer"].to_numpy()
    return pa.concat_tables([_near_of_length(tile.filter(pa.array(lengths == k)), int(k)) for k in np.unique(lengths)])


def _near_of_length(tile: pa.Table, longer: int) -> pa.Table:
    tile = tile.sort_by("half")
    words = np.array(tile["word"].to_pylist(), dtype=f"U{longer}")
    n, half, tail = (tile[c].to_numpy() for c in ("n", "half", "tail"))
    # No word holds the code points 0 and 1.
    left, right = _padded(words, longer, 0), _padded(words, longer, 1)
    order = np.lexsort((words, -n))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    count, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    one = tile["_side"].null_count > 0
    sides = tile["_side"].to_numpy()
    ours, theirs = [np.arange(len(words))] * 2 if one else [np.flatnonzero(sides == s) for s in (0, 1)]
    for a in range(0, len(ours), _STEP):
        i = ours[a:a + _STEP]
        for b in range(a if one else 0, len(theirs), _STEP):
            j = theirs[b:b + _STEP]
            if one and half[j[0]] > half[i[-1]]:
                break
            x, y = np.nonzero(_one_edit(left[:, i], right[:, j], longer) & (half[i][:, None] == half[j]))
            x, y = i[x], j[y]
            # Words that share both halves are counted where they share the first.
            first = left[0, :, :longer // 2]
            new = (words[x] != words[y]) & (~tail[x] | (first[x] != first[y]).any(axis=1))
            if one:
                new &= x < y
            for u, v in ((x[new], y[new]), (y[new], x[new])):
                count += np.bincount(u, minlength=len(words))
                np.minimum.at(best, u, rank[v])
    found = np.flatnonzero(count)
    near = order[best[found]]
    return pa.table({"word": words[found].tolist(), "n_near": count[found], "near": words[near].tolist(),
                     "near_n": n[near]}, schema=_FOUND)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n) of all ``words`` (word, n) with near words.

    Near is a word that differs by exactly one inserted, deleted or replaced code
    point; ``near`` is the most frequent of them (ties: the smallest).  ``words``
    holds distinct words of at least two letters and is read twice.
    """
    length = F.length("word")
    # A word meets words of its own length and shorter ones, then longer ones.
    halves = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("longer")).select(
        "*", F.explode(F.array(F.lit(False), F.lit(True))).alias("tail"))
    size = F.floor(F.col("longer") / 2).cast("int")
    part = F.when(F.col("tail"), F.substring("word", -size, size)).otherwise(F.substring("word", F.lit(1), size))
    dealt = tiles(halves.withColumn("half", F.xxhash64("longer", "tail", part)), ["longer", "half"], "word",
                  F.greatest(F.lit(BLOCK_LETTERS) / F.col("longer"), F.lit(2)))
    found = dealt.groupBy("_tile").applyInArrow(_near, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("_n"), "near", "near_n"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("_best")).select(
        "word", "n_near", "_best.near", "_best.near_n")


def spelling_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """Every word of ``words`` (word, n) with its more usual spelling, if it has one.

    ``form`` is the most frequent near word, if it is at least ``times`` as
    frequent as the word; ``root`` is the last word that forms lead to.  ``words``
    must be a stored table of distinct words.
    """
    near = near_words(words)
    usual = F.col("near_n") >= times * F.col("n")
    found = save(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("near_n")).alias("form_n")), "spelling")
    # Each pass doubles the steps taken; a form is far more frequent, so paths are short.
    steps = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = save(steps.join(ahead, "root", "left").select("word", F.coalesce("_next", "root").alias("root"),
                                                              F.col("_next").isNotNull().alias("_moved")), "roots")
        steps = moved.drop("_moved")
        if moved.where("_moved").isEmpty():
            break
    return found.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def group_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among all words that the documents hold at least twice."""
    words = save(count_words(documents(spark, root, "doc_id", "text")).where("n >= 2"), "words")
    return spelling_variants(words)
