"""Spelling variants against a comparison of every pair of words."""

import random

import plain
import pytest
import rows

from kasa.llm import spelling
from kasa.llm.tables import save


def as_dict(found):
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in found.collect()}


@pytest.mark.parametrize("letters", [spelling.BLOCK_LETTERS, 300])
def test_variants_of_random_words(spark, monkeypatch, letters):
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", letters)
    monkeypatch.setattr(spelling, "_STEP", 16)
    rng = random.Random(2)
    n = {"".join(rng.choices("abcé", k=rng.randint(2, 8))): 10 ** rng.randint(0, 5) for _ in range(900)}
    # Long words, words outside Latin 1, and a path of ever more usual forms.
    n |= {"a" * 40_000: 30, "a" * 40_001: 3, "a" * 39_999 + "b": 3, "словарь": 50, "словарi": 2, "𝒳yzzy": 90, "𝒳yzz": 3}
    n |= {"pathaaa": 1, "pathaab": 10, "pathabb": 100, "pathbbb": 1000}
    words = save(spark.createDataFrame([*n.items()], "word string, n long"), "test-words")
    found = as_dict(spelling.spelling_variants(words))
    assert found == plain.variants(n)
    assert found["pathaaa"][1] == "pathbbb"


def test_words_of_documents(spark):
    made = [(row[0], row[1]) for row in rows.documents()]
    made += [(900 + k, "Internationale Zusammenarbeit, déjà-vu naïveté " * 20) for k in range(60)] + [(None, "Internationale")]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    words = save(spelling.count_words(docs).where("n > 1"), "test-words")
    found = as_dict(spelling.spelling_variants(words))
    assert found == plain.spellings(made)
    assert any(form == "internationale" for form, *_ in found.values())
    assert spelling.spelling_variants(words.limit(0)).count() == 0
