"""Packing: token ids, the plan for given lengths, and a round trip."""

import os
import random
from collections import Counter

import pytest
import rows
from tokenizers import Tokenizer

from kasa.llm import packing
from kasa.llm.tables import save
from kasa.llm.tokens import Encoder


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_those_of_the_tokenizer(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    encoder = Encoder(vocabulary)
    rng = random.Random(2)
    parts = ["don't", " ", "  ", "\n", "\t", " ", "\x85", "\x1c", "12", "a", "É", "!?", "<|endoftext|>", "語"]
    for text in ["".join(rng.choices(parts, k=12)) for _ in range(2000)] + [r[1][:5000] for r in rows.documents() if r[1]]:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def best_fit(counts, capacity):
    """Sequences that best fit needs when it takes the pieces one by one, longest first."""
    rooms, used = Counter(), 0
    for length in sorted(Counter(counts).elements(), reverse=True):
        room = min((r for r in rooms if r >= length), default=capacity)
        used += room not in rooms
        rooms[room] -= room in rooms
        rooms[room - length] += 1
        rooms = +rooms
    return used


@pytest.mark.parametrize("seed", range(30))
def test_plans_place_every_piece_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 64, 1024])
    counts = {rng.randint(1, capacity): rng.choice([1, 2, 3, 50, 200]) for _ in range(rng.randint(1, 60))}
    stretches = sorted(packing.Plan(counts, capacity).stretches)
    filled = {}
    for (length, start, first, offset), after in zip(stretches, [*stretches[1:], (0, 0, 0, 0)]):
        end = after[1] if after[0] == length else counts[length]
        for k in range(end - start):
            filled.setdefault(first + k, []).append((offset, length))
    assert sum(map(len, filled.values())) == sum(counts.values())
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    # The fixed sequences are optimal, but best fit may then do worse by chance.
    assert len(filled) <= 1.01 * best_fit(counts, capacity)


def test_sequences_hold_the_tokens_of_all_documents(spark, vocabulary):
    made = [r for r in rows.documents() if len(r[1] or "") < 50_000]
    docs = spark.createDataFrame(made, rows.SCHEMA)
    placed = save(packing.pack_table(docs, 64, vocabulary), "placed")
    sequences = {r["sequence_id"]: r["ids"] for r in packing.packed_sequences(docs, placed, vocabulary).collect()}
    assert max(map(len, sequences.values())) <= 64
    encoder = Encoder(vocabulary)
    pieces = {}
    for r in placed.collect():
        pieces.setdefault(r["doc_id"], []).append(r)
    for doc, text, *_ in made:
        ids = []
        for r in sorted(pieces[doc], key=lambda r: r["piece"]):
            assert r["start"] == len(ids)
            ids += sequences[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]]
        assert ids == [*encoder.encode(text or ""), packing.END_OF_DOCUMENT]
    assert packing.pack_table(docs.limit(0), 64, vocabulary).count() == 0
