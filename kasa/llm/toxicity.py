"""Toxicity scores from a sparse linear model over hashed word n-grams.

The model is logistic regression trained with FTRL-proximal: every weight has a
learning rate of its own, and weights with little evidence stay exactly zero.
Features are words, pairs of neighbours and pairs that skip one word, and the
beginnings of longer words, which inflected and compound forms share.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from kasa.llm.tables import documents, in_training, map_rows, text_bytes, training_sample
from kasa.llm.words import ALPHANUMERIC, mix, word_hashes, word_spans
from kasa.sources.tables import read_table

#: Weights; the model takes at most 4 bytes for each.
CELLS = 1 << 20
TRAINING_ROWS = 12_000
EPOCHS = 4
THRESHOLD = 0.7
#: Bytes of a word's beginning.
STEM = 5


def features(text: bytes) -> np.ndarray:
    """Cells of all n-grams and word beginnings of a text, repeats included; cell 0
    is always there."""
    starts, ends = word_spans(text, ALPHANUMERIC)
    words = word_hashes(text, starts, ends, lower=True)
    longer = starts[ends - starts > STEM]
    stems = mix(word_hashes(text, longer, longer + STEM, lower=True) + np.uint64(STEM))
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    skips = mix(words[:-2] * np.uint64(5) + words[2:])
    found = np.concatenate([words, pairs, skips, stems]) >> np.uint64(64 - 20)
    return np.append(found.astype(np.int64), 0)


def train(sample: list[tuple[bytes, int]], rate: float = 3.0, l1: float = 3.0, l2: float = 0.0) -> np.ndarray:
    """Weights from (text, 0 or 1) pairs, visited in the given order."""
    z, n = np.zeros(CELLS), np.zeros(CELLS)

    def weights(at):
        step = (1 + np.sqrt(n[at])) / rate + l2
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0) / step

    cells = [(np.unique(features(text)), label) for text, label in sample]
    for _ in range(EPOCHS):
        for at, label in cells:
            w = weights(at)
            gradient = _probability(w.sum()) - label
            more = np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])
            z[at] += gradient - more / rate * w
            n[at] += gradient**2
    return weights(slice(None)).astype(np.float32)


def _probability(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def score(weights: np.ndarray, text: bytes) -> float:
    found = features(text)
    return _probability(weights[np.unique(found[weights[found] != 0])].sum())


def _scores(weights):
    w = np.zeros(CELLS, np.float32)
    w[weights.value[0]] = weights.value[1]

    def run(batch):
        return {"doc_id": batch["doc_id"], "score": [score(w, t or b"") for t in text_bytes(batch["text"])]}
    return run


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) for every row of ``docs``, repeated rows included.

    Texts of any length are scored whole; a null or empty text gets the model's
    score for no words.
    """
    used = np.flatnonzero(weights)
    sparse = docs.sparkSession.sparkContext.broadcast((used, weights[used]))
    return map_rows(docs.select("doc_id", "text"), "doc_id long, score double", partial(_scores, sparse))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a model of a bounded sample of labelled ones.

    A third of the ids is never learnt from (``held_out``).
    """
    docs, labels = documents(spark, root, "doc_id", "text"), read_table(spark, root, "labels", "doc_id", "toxic")
    learnt = in_training("doc_id", 3, 1)
    weights = train(training_sample(docs, labels.where(learnt), "toxic", TRAINING_ROWS))
    return score_toxicity(docs, weights).select(
        "doc_id", (~learnt).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
