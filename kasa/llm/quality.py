"""Quality scores from a small convolutional network over bytes.

Bytes are looked up in a learned embedding, learned filters slide over the whole
text in overlapping chunks, each filter's strongest answer in every stretch of
256 bytes is kept, and the mean of these answers gives one probability.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from kasa.llm.tables import documents, in_training, map_rows, text_bytes, training_sample
from kasa.sources.tables import read_table

TRAINING_ROWS = 6_000
EPOCHS = 4
THRESHOLD = 0.5
WIDTH, STEP, STRETCH = 8, 4, 256
EMBEDDING, FILTERS = 4, 16
#: Texts are taken together up to this many bytes; a longer one is taken in parts.
_BLOCK = 1 << 19


def _padded(text: bytes) -> bytes:
    """A text in whole stretches with zeros at both ends, so that no chunk holds
    bytes of two texts."""
    edge = WIDTH - STEP
    size = -(-(len(text) + 2 * edge) // STRETCH) * STRETCH
    return bytes(edge) + text + bytes(size - edge - len(text))


def _chunks(data: bytes) -> np.ndarray:
    """Bytes of every chunk of padded texts: (chunks, WIDTH)."""
    values = np.frombuffer(data + bytes(WIDTH - STEP), np.uint8)
    return np.lib.stride_tricks.sliding_window_view(values, WIDTH)[::STEP]


def _answers(model: dict, chunks: np.ndarray) -> np.ndarray:
    """(stretches, chunks in a stretch, filters)"""
    seen = model["bytes"][chunks].reshape(len(chunks), -1) @ model["filters"] + model["offsets"]
    return seen.reshape(-1, STRETCH // STEP, FILTERS)


def _logits(model: dict, means: np.ndarray) -> np.ndarray:
    return means @ model["weights"] + model["bias"]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(sample: list[tuple[bytes, int]], batch: int = 32, rate: float = 0.01) -> dict:
    """Fit the network to (text, 0 or 1) pairs with Adam."""
    random = np.random.Generator(np.random.PCG64(5))
    model = {"bytes": random.normal(0, 0.5, (256, EMBEDDING)), "filters": random.normal(0, 0.2, (WIDTH * EMBEDDING, FILTERS)),
             "offsets": np.zeros(FILTERS), "weights": random.normal(0, 0.1, FILTERS), "bias": np.zeros(1)}
    model = {k: v.astype(np.float32) for k, v in model.items()}
    first, second = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    data, step = [(_padded(text), label) for text, label in sample], 0
    for _ in range(EPOCHS):
        order = random.permutation(len(data))
        for at in range(0, len(data), batch):
            chosen = [data[i] for i in order[at:at + batch]]
            gradients = _gradients(model, [text for text, _ in chosen], np.array([y for _, y in chosen], np.float32))
            step += 1
            for k, g in gradients.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                model[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-6)
    return model


def _gradients(model: dict, texts: list[bytes], labels: np.ndarray) -> dict:
    sizes = np.array([len(t) // STRETCH for t in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    chunks = _chunks(b"".join(texts))
    answers = _answers(model, chunks)
    best = answers.argmax(axis=1)
    top = np.maximum(np.take_along_axis(answers, best[:, None], 1)[:, 0], 0)
    means = np.add.reduceat(top, np.cumsum(sizes) - sizes) / sizes[:, None]
    error = (_sigmoid(_logits(model, means)) - labels) / len(texts)
    # Only the strongest chunk of each stretch and filter answers for the error.
    back = (error / sizes)[owner, None] * model["weights"] * (top > 0)
    used = chunks[best + np.arange(len(best))[:, None] * (STRETCH // STEP)]
    seen = model["bytes"][used].reshape(*best.shape, -1)
    into = (back[:, :, None] * model["filters"].T).reshape(-1, EMBEDDING)
    return {"bias": error.sum(keepdims=True), "weights": means.T @ error, "offsets": back.sum(axis=0),
            "filters": np.einsum("sf,sfd->df", back, seen),
            "bytes": np.stack([np.bincount(used.ravel(), into[:, k], 256) for k in range(EMBEDDING)], 1)}


def score(model: dict, texts: list[bytes]) -> np.ndarray:
    """Probability of label 1 for each text."""
    means, texts = np.zeros((len(texts), FILTERS)), [_padded(t) for t in texts]
    at = 0
    while at < len(texts):
        upto, size = at + 1, len(texts[at])
        while upto < len(texts) and size + len(texts[upto]) <= _BLOCK:
            size += len(texts[upto])
            upto += 1
        data, sizes = b"".join(texts[at:upto]), np.array([len(t) // STRETCH for t in texts[at:upto]])
        top = np.concatenate([np.maximum(_answers(model, _chunks_of(data, k)).max(axis=1), 0)
                              for k in range(0, len(data), _BLOCK)])
        means[at:upto] = np.add.reduceat(top, np.cumsum(sizes) - sizes) / sizes[:, None]
        at = upto
    return _sigmoid(_logits(model, means))


def _chunks_of(data: bytes, start: int) -> np.ndarray:
    """Chunks that begin in one block of ``data``; the last reaches into the next."""
    values = np.frombuffer(data[start:start + _BLOCK + WIDTH - STEP], np.uint8)
    if start + _BLOCK >= len(data):
        return _chunks(data[start:])
    return np.lib.stride_tricks.sliding_window_view(values, WIDTH)[::STEP]


def _scores(model):
    def run(batch):
        return {"_row": batch["_row"], "score": score(model, [t or b"" for t in text_bytes(batch["_text"])])}
    return run


def score_quality(docs: DataFrame, model: dict, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row as a struct ``_row``, and its ``score``.

    A null or empty text gets the network's score for no bytes.
    """
    rows = docs.select(F.struct(*keep).alias("_row"), F.col("text").alias("_text"))
    schema = f"_row {rows.schema['_row'].dataType.simpleString()}, score double"
    return map_rows(rows, schema, partial(_scores, model))


def trained_model(docs: DataFrame, labels: DataFrame) -> dict:
    """A model of a bounded sample of labelled documents; a third of the ids is
    never learnt from."""
    return train(training_sample(docs, labels.where(in_training("doc_id", 3, 1)), "quality", TRAINING_ROWS))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents for quality."""
    docs = documents(spark, root, "doc_id", "text")
    model = trained_model(docs, read_table(spark, root, "labels", "doc_id", "quality"))
    return score_quality(docs, model, ["doc_id"]).select("_row.doc_id", "score").select(
        "doc_id", (~in_training("doc_id", 3, 1)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
