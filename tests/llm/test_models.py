"""Learned operators: accuracy on rows they have not seen, and odd rows."""

import os
import random
import re

import numpy as np
import pytest
import rows

from kasa.llm import language, quality, tables, toxicity


def test_toxicity_finds_words_it_has_learnt():
    rng = random.Random(1)
    # Stand-ins for insults, made up for the test.
    bad = ["grobble", "snarfle", "pludge"]

    def text(toxic):
        words = rows.prose(rng, 80).split()
        if toxic:
            words[rng.randrange(80)] = rng.choice(bad)
        return " ".join(words).encode()
    sample = [(text(k % 3 == 0), int(k % 3 == 0)) for k in range(1500)]
    weights = toxicity.train(sample)
    unseen = [(toxicity.score(weights, text(k % 2 == 0)) >= toxicity.THRESHOLD) == (k % 2 == 0) for k in range(200)]
    assert np.mean(unseen) > 0.95
    assert np.count_nonzero(weights) < 2000
    assert 0 <= toxicity.score(weights, b"") < toxicity.THRESHOLD


def test_toxicity_features_match_plain_ones():
    def plain(text):
        words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        stems = [w.encode()[:toxicity.STEM] for w in words if len(w.encode()) > toxicity.STEM]
        return ([(w,) for w in words] + list(zip(words, words[1:])) + [("skip", *p) for p in zip(words, words[2:])]
                + [("stem", s) for s in stems] + ["always"])
    texts = ["", "!?", "one", "Some words, some WORDS and wordsmiths", "été étéindre été", "x" * 70_000 + " end"]
    cells = {}
    for text in texts:
        found, expected = toxicity.features(text.encode()), plain(text)
        assert len(found) == len(expected)
        for cell, name in zip(found, expected):
            assert cells.setdefault(name, cell) == cell
    assert len(set(cells.values())) == len(cells)


def test_toxicity_finds_unseen_forms_of_words():
    rng = random.Random(4)
    # Made-up stand-ins for insults, with endings that the training texts lack.
    def text(toxic, endings):
        return f"{rows.prose(rng, 60)} {'grobbl' + rng.choice(endings) if toxic else 'plain'} {rows.prose(rng, 20)}".encode()
    weights = toxicity.train([(text(k % 3 == 0, ["e", "ing", "ers", "ish"]), int(k % 3 == 0)) for k in range(900)])
    unseen = [(toxicity.score(weights, text(k % 2 == 0, ["y", "est", "ed"])) >= toxicity.THRESHOLD) == (k % 2 == 0)
              for k in range(200)]
    assert np.mean(unseen) > 0.95


def test_quality_gradients_match_differences():
    rng = np.random.default_rng(2)
    texts = [quality._padded(rng.integers(32, 127, n, dtype=np.uint8).tobytes()) for n in (0, 5, 700)]
    labels = np.array([0, 1, 1], np.float64)
    model = {k: v.astype(np.float64) + 0.01 for k, v in quality.train([(b"a b c", 1), (b"x|y|z", 0)]).items()}

    def loss():
        p = quality.score(model, [t.strip(b"\0") for t in texts])
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))
    gradients = quality._gradients(model, texts, labels)
    for name, value in model.items():
        at = np.unravel_index(np.abs(gradients[name]).argmax(), value.shape)
        value[at] += 1e-5
        more = loss()
        value[at] -= 2e-5
        less = loss()
        value[at] += 1e-5
        assert gradients[name][at] == pytest.approx((more - less) / 2e-5, rel=1e-3)


def test_quality_scores_do_not_depend_on_blocks(monkeypatch):
    model = quality.train([(b"good words here " * 30, 1), (b"BAD!! " * 50, 0)] * 40)
    texts = [b"", b"x", b"good words here " * 2000, b"BAD!! " * 700, "é".encode() * 333]
    whole = quality.score(model, texts)
    monkeypatch.setattr(quality, "_BLOCK", 1024)
    assert quality.score(model, texts) == pytest.approx(whole)
    assert whole[2] > 0.9 and whole[3] < 0.1


def _best_by_trying(scores, penalty):
    from itertools import product
    return max(sum(s[k] for s, k in zip(scores, path)) - penalty * sum(a != b for a, b in zip(path, path[1:]))
               for path in product(range(scores.shape[1]), repeat=len(scores)))


def test_language_paths_are_best():
    rng = np.random.default_rng(3)
    for _ in range(200):
        scores = rng.normal(0, 3, (rng.integers(1, 7), 3))
        path = language.best_path(scores, 4.0)
        value = scores[np.arange(len(path)), path].sum() - 4.0 * np.count_nonzero(np.diff(path))
        assert value == pytest.approx(_best_by_trying(scores, 4.0))


def test_languages_of_mixed_texts(spark):
    rng = random.Random(5)
    model = language.train([(rows.prose(rng, 100, k).encode(), k) for k in rows.SYLLABLES for _ in range(30)])
    text = rows.prose(rng, 60, "en") + ". " + rows.prose(rng, 90, "fr") + " " + rows.prose(rng, 50, "ru")
    assert [name for _, _, name in language.label_spans(model, text.encode())] == ["en", "fr", "ru"]
    made = [(1, text), (2, None), (3, ""), (4, "12 + 4 = 16!"), (5, rows.prose(rng, 9, "ru")), (6, "— … 語")]
    found = {r["doc_id"]: r for r in language.identify(spark.createDataFrame(made, "doc_id long, text string"), model).collect()}
    assert [found[k]["lang_pred"] for k in (2, 3, 4, 5)] == ["und", "und", "und", "ru"]
    assert found[6]["lang_pred"] in rows.SYLLABLES and 0 <= found[6]["score"] <= 1


def test_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    found = language.identify(docs, language.train([])).collect()
    assert [(r["lang_pred"], r["score"], r["spans"]) for r in found] == [("und", 0.0, [])] * 2


def test_training_samples_are_bounded_by_their_bytes(spark, monkeypatch):
    docs = spark.createDataFrame([(k, "x" * (200_000 if k == 3 else 100)) for k in range(50)] + [(99, None)],
                                 "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "CASE WHEN doc_id != 7 THEN 1 END AS good")
    assert max(len(t) for t, _ in tables.training_sample(docs, labels, "good", 60)) == 200_000
    assert len(tables.training_sample(docs, labels, "good", 60)) == 49
    monkeypatch.setattr(tables, "TRAINING_BYTES", 1050)
    assert len(tables.training_sample(docs, labels, "good", 60)) == 10
    assert len(tables.training_sample(docs, labels, "good", 4)) <= 4


@pytest.mark.parametrize("job", [toxicity.score_documents, quality.score_documents, language.identify_documents])
def test_jobs_score_every_document(spark, data_dir, job):
    root = os.path.join(data_dir, "sf0.001")
    found = job(spark, root).collect()
    assert len(found) == spark.read.parquet(f"{root}/documents.parquet").count()
    assert all(0 <= r["score"] <= 1 for r in found)
