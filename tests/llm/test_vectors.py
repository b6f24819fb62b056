"""Near-duplicate vectors against a comparison of every pair."""

import random

import plain
import pytest

from kasa.llm import vectors

SCHEMA = "vec_id long, embedding array<double>, label int, component_id string"


def made(seed=3):
    """Random vectors, chains and groups of near ones, copies and odd rows."""
    rng = random.Random(seed)

    def near(v, by):
        return [x + rng.gauss(0, by) for x in v]
    out = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(150)]
    step = out[0]
    for _ in range(25):
        step = near(step, 0.25)
        out.append(step)
    out += [near(out[1], 0.1) for _ in range(60)] + [out[2]] * 40 + [[5 * x for x in out[2]], [-x for x in out[2]]]
    out += [[rng.gauss(0, 1) for _ in range(3)] for _ in range(20)] + [[1.0], [2.0], [-1.0], [1e200, 0.0], [1e-200, 0.0]]
    out += [None, [], [0.0] * 12, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [1.0] * 11]
    rng.shuffle(out)
    return [(7 * k % 1009, v) for k, v in enumerate(out)]


@pytest.mark.parametrize("numbers", [vectors.BLOCK_NUMBERS, 600])
def test_links_and_components(spark, monkeypatch, numbers):
    monkeypatch.setattr(vectors, "BLOCK_NUMBERS", numbers)
    monkeypatch.setattr(vectors, "_STEP", 32)
    rows = made()
    table = spark.createDataFrame([(i, v, 0, "clashing") for i, v in rows + rows[:9] + [(None, [1.0] * 12)]], SCHEMA)
    found = vectors.near_vectors(table.repartition(4)).collect()
    # Infinite products of the plain version are avoided by leaving out its largest numbers.
    expected = plain.near_vectors([(i, [x / 1e200 for x in v] if v and v[0] == 1e200 else
                                    [x * 1e200 for x in v] if v and v[0] == 1e-200 else v) for i, v in rows])
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == expected | {None: (0, None)}
    assert len(found) == len(expected) + 1
    assert max(n for n, _ in expected.values()) > 50


def test_no_vectors(spark):
    assert vectors.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert vectors.near_vectors(spark.createDataFrame([(3, None, 0, "")], SCHEMA)).collect() == [(3, 0, 3)]
