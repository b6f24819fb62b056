"""Languages of mixed-language texts.

Every word gets a score for each language from its byte trigrams; languages that
do not use the word's script are ruled out first.  The Viterbi path through
these scores, with a penalty for each switch, labels stretches of words.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from kasa.llm.tables import documents, in_training, map_rows, text_bytes, training_sample
from kasa.llm.words import word_spans

TRAINING_ROWS = 8_000
SWITCH_PENALTY = 15.0
UNKNOWN = "und"
_RULED_OUT = -30.0
_CELLS = 1 << 16
_BYTES = np.arange(256)
_LETTERS = (_BYTES >= 128) | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, np.where(_LETTERS, _BYTES, 32)).astype(np.uint32)
#: First UTF-8 lead byte of each range of scripts after Latin: Greek, Cyrillic,
#: Hebrew and Armenian, Arabic, scripts of India and South-East Asia, Chinese
#: and Japanese, Korean, and what lies beyond the basic plane.
SCRIPTS = (0xCD, 0xD0, 0xD5, 0xD8, 0xE0, 0xE3, 0xEA, 0xF0)
_SCRIPT = np.searchsorted(SCRIPTS, _BYTES, side="right").astype(np.int8)


def _trigrams(text: bytes) -> np.ndarray:
    """Cell of the trigram that ends at each byte; words begin behind blanks."""
    b = np.concatenate([np.full(2, 32, np.uint32), _LOWER[np.frombuffer(text, np.uint8)]])
    mixed = (b[:-2] * np.uint32(0x9E3779B1)) ^ (b[1:-1] * np.uint32(0x85EBCA77)) ^ (b[2:] * np.uint32(0xC2B2AE3D))
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)


def _words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and script of every word."""
    starts, ends = word_spans(text, _LETTERS)
    scripts = _SCRIPT[np.frombuffer(text, np.uint8)]
    return starts, ends, np.maximum.reduceat(scripts, starts) if len(starts) else scripts[:0]


def train(sample: list[tuple[bytes, str]]) -> dict:
    """Trigram scores and scripts of each language in (text, language) pairs.

    Without any pair the model knows no language, and every text is ``und``.
    """
    names = sorted({language for _, language in sample})
    if not names:
        return {"names": names}
    counts = np.full((len(names), _CELLS), 0.5)
    scripts = np.zeros((len(names), len(SCRIPTS) + 1))
    for text, language in sample:
        k = names.index(language)
        counts[k] += np.bincount(_trigrams(text), minlength=_CELLS)
        scripts[k] += np.bincount(_words(text)[2], minlength=len(SCRIPTS) + 1)
    scores = np.log(counts / counts.sum(axis=1, keepdims=True))
    scores -= scores.mean(axis=0)
    return {"names": names, "scores": scores.T.astype(np.float32).copy(),
            "uses": (scripts > 0.001 * scripts.sum(axis=1, keepdims=True)).T.copy()}


def word_scores(model: dict, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and its score for each language."""
    starts, ends, scripts = _words(text)
    if not len(starts):
        return starts, ends, np.zeros((0, len(model["names"])))
    each = model["scores"][_trigrams(text)]
    bounds = np.stack([starts, ends], 1).ravel()
    if bounds[-1] == len(text):
        bounds = bounds[:-1]
    scores = np.add.reduceat(each, bounds, axis=0)[::2].astype(np.float64)
    uses = model["uses"][scripts]
    scores[~uses & uses.any(axis=1, keepdims=True)] = _RULED_OUT
    return starts, ends, scores


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of each word that maximises scores less switches.

    If no stretch of words gains more than one penalty over the best single
    language, no switch can pay, and that language is the answer.
    """
    single = int(scores.sum(axis=0).argmax())
    ahead = np.cumsum(scores - scores[:, [single]], axis=0)
    lowest = np.minimum(np.minimum.accumulate(ahead, axis=0), 0)
    if (ahead - lowest).max() <= penalty:
        return np.full(len(scores), single)
    value, came = scores[0].tolist(), []
    for row in scores[1:].tolist():
        top = max(value)
        best, switched = value.index(top), top - penalty
        came.append([best if v < switched else k for k, v in enumerate(value)])
        value = [max(v, switched) + s for v, s in zip(value, row)]
    path = [value.index(max(value))]
    for back in reversed(came):
        path.append(back[path[-1]])
    return np.array(path[::-1])


def label_spans(model: dict, text: bytes) -> list[tuple[int, int, str]]:
    """Stretches of one language as (start byte, end byte, language)."""
    if not model["names"]:
        return []
    starts, ends, scores = word_scores(model, text)
    if not len(starts):
        return []
    path = best_path(scores)
    first = np.flatnonzero(np.diff(path, prepend=-1))
    last = np.append(first[1:], len(path)) - 1
    return [(int(starts[a]), int(ends[b]), model["names"][path[a]]) for a, b in zip(first, last)]


def _has_letter(text: bytes) -> bool:
    return bool(re.search(rb"[A-Za-z]", text)) or any(c.isalpha() for c in text.decode())


def _languages(model):
    model = model.value

    def run(batch):
        out = {"doc_id": batch["doc_id"], "lang_pred": [], "score": [], "spans": []}
        for text in text_bytes(batch["text"]):
            spans = label_spans(model, text) if text and _has_letter(text) else []
            sizes: dict[str, int] = {}
            for a, b, name in spans:
                sizes[name] = sizes.get(name, 0) + b - a
            top = max(sizes, key=sizes.get, default=UNKNOWN)
            out["lang_pred"].append(top)
            out["score"].append(sizes[top] / sum(sizes.values()) if sizes else 0.0)
            out["spans"].append([{"start": a, "end": b, "lang": name} for a, b, name in spans])
        return out
    return run


def identify(docs: DataFrame, model: dict) -> DataFrame:
    """For every row, the language of most of its text (``lang_pred``), that
    language's share (``score``) and all stretches (``spans``, in UTF-8 bytes).

    A null text or one without letters is ``und`` with score 0, and so is every
    text if ``model`` was trained without any language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_rows(docs.select("doc_id", "text"), "doc_id long, lang_pred string, score double, "
                    "spans array<struct<start:long,end:long,lang:string>>", partial(_languages, shared))


def identify_documents(spark: SparkSession, root: str) -> DataFrame:
    """The language of all documents, learnt from a bounded sample of those with
    a known one; a quarter of the ids is never learnt from (``held_out``)."""
    docs = documents(spark, root, "doc_id", "text", "lang")
    learnt = in_training("doc_id", 4, 2)
    model = train(training_sample(docs, docs.where(learnt), "lang", TRAINING_ROWS))
    return identify(docs, model).select("doc_id", (~learnt).alias("held_out"), "lang_pred", "score", "spans")
