"""Operators against plain versions of themselves, on rows with many odd cases."""

import random
from collections import Counter, defaultdict

import plain
import pytest
import rows
from pyspark.sql import functions as F

from kasa.llm import (components, decontamination, lines, near_duplicates, numbering, personal_data, quality_rules,
                      sharding)
from kasa.llm.tables import save


@pytest.fixture(scope="module")
def made():
    return rows.documents()


@pytest.fixture(scope="module")
def docs(spark, made):
    return spark.createDataFrame(made, rows.SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], rows.SCHEMA)


def texts(made):
    return [(row[0], row[1]) for row in made]


def test_shared_lines_stay_in_the_first_document(docs, made, none):
    found = {r["doc_id"]: (r["n_lines"], r["n_dropped"], plain.digest(r["text"] or ""))
             for r in lines.drop_shared_lines(docs).select("_row.doc_id", "n_lines", "n_dropped", "text").collect()}
    assert found == plain.shared_lines(texts(made))
    assert sum(dropped for _, dropped, _ in found.values()) > 10
    assert lines.drop_shared_lines(none).count() == 0


def test_a_common_line_is_looked_up_in_small_groups(spark, monkeypatch):
    probe = lines._probe

    def small(probes, index):
        assert len(probes) < 1000
        return probe(probes, index)
    monkeypatch.setattr(lines, "_probe", small)
    monkeypatch.setattr(lines, "SHARD_KEYS", 500)
    keys = save(spark.range(6000).selectExpr("id AS doc_id", "explode(array(-1L, id div 2)) AS key"), "keys")
    found = {(r["doc_id"], r["key"]) for r in lines.repeated_keys(keys).collect()}
    assert found == {(k, -1) for k in range(1, 6000)} | {(k, k // 2) for k in range(1, 6000, 2)}


def test_perfect_hash_numbers_every_key_once():
    import numpy as np
    keys = np.unique(np.random.default_rng(3).integers(0, 2**63, 20_000, dtype=np.uint64))
    table = lines.PerfectHash.build(keys)
    assert sorted(table.number(keys)) == list(range(len(keys)))
    assert len(lines.PerfectHash.build(keys[:0]).number(keys)) == len(keys)


def test_measures_and_host_verdicts(docs, made, none):
    found = {r["doc_id"]: r for r in quality_rules.judge(docs).collect()}
    assert {k: tuple(r[m] for m in quality_rules.MEASURES) for k, r in found.items()} == \
        {k: plain.measures(t) for k, t in texts(made)}
    assert not any(r["kept"] for r in found.values() if r["base_failed"])
    assert quality_rules.judge(none).count() == 0


def test_repeated_lines_count_against_their_host(spark):
    # On one host more than half of the lines repeat, but few of the words.
    rng = random.Random(5)
    menu = "home page\nread more\n" * 4
    made = [(k, (menu if k < 20 else "") + "\n".join(rows.prose(rng, 30) for _ in range(3)), "menus" if k < 20 else "plain")
            for k in range(40)]
    judged = quality_rules.judge(spark.createDataFrame(made, "doc_id long, text string, source string")).collect()
    assert not any(r["base_failed"] for r in judged)
    assert {r["doc_id"] for r in judged if r["kept"]} == set(range(20, 40))


def test_host_rates_shrink_small_hosts(spark):
    counts = {"large": (200, 20), "bad": (200, 190), "tiny": (1, 1), "other": (300, 30)}
    rows_ = [(host, k < bad) for host, (n, bad) in counts.items() for k in range(n)]
    rates = {r["host"]: r["host_rate"] for r in quality_rules.host_rates(
        spark.createDataFrame(rows_, "host string, failed boolean")).collect()}
    assert rates["bad"] > 0.9 and rates["large"] < 0.15 and rates["tiny"] < 0.9


def test_benchmark_passages(spark, docs, made, none, monkeypatch):
    long = max((t or "" for _, t in texts(made)), key=lambda t: len(t.split())).split()
    items = [(1, " ".join(long[50:75])), (2, " ".join(long[60:90]).upper()), (10, "a b"), (3, None), (4, "!"),
             (None, " ".join(long[200:215])), (7, "words that no document holds in this order at all, not one")]
    table = spark.createDataFrame(items, "item_id long, text string")
    expected = plain.passages(texts(made), [(i, t) for i, t in items if i is not None])
    for size in (decontamination.BLOCK_BYTES, 100):  # one block, and several
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        found = decontamination.find_passages(docs, table, ["doc_id", "n_words"]).collect()
        for r in found:
            n, hit, names, _ = expected[r["_row"]["doc_id"]]
            here = sum(s["end"] - s["start"] for s in r["spans"])
            unnamed = 15 if n == 40_000 else 0
            assert (r["n_words"], here, len(r["items"])) == (n, hit + unnamed, names)
    clean = decontamination.remove_contaminated(docs, table)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {k for k, v in expected.items() if not v[1]}
    assert decontamination.find_passages(none, table, ["doc_id"]).count() == 0
    assert decontamination.remove_contaminated(docs, table.limit(0)).count() == docs.count()


def test_near_duplicates(docs, made, none):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(docs).collect()}
    expected = plain.components(texts(made))
    assert found == expected
    assert max(Counter(c for _, c in found.values()).values()) > 10
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {c for _, c in expected.values()}
    assert near_duplicates.near_duplicates(none).count() == 0


def test_copies_of_a_row_without_id(spark):
    made = [(None, "one two three four five six"), (4, "one two three four five six"), (9, "One two three four five six")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {None: 4, 4: 4, 9: 4}


def test_near_pairs_among_pages_of_one_template(spark):
    # Different pages have 67 % in common, the two versions of a page 76 to 79 %.
    rng = random.Random(6)
    template = rows.prose(rng, 160)
    made, expected = [], {}
    for k in range(0, 8000, 2):
        own = [f"{k}w{n}" for n in range(40)]
        made.append((k, f"{template} {' '.join(own)}"))
        expected[k] = k
        if k < 800:
            changed = own[:rng.choice([14, 16])] + [f"{k}c{n}" for n in range(26)]
            made.append((k + 1, f"{template} {' '.join(changed)}"))
            expected[k + 1] = k
    for k in range(0, 40, 2):
        assert {doc: c for doc, (_, c) in plain.components(made[k:k + 4]).items()} == {k + n: k + n // 2 * 2 for n in range(4)}
    found = near_duplicates.near_duplicates(spark.createDataFrame(made, "doc_id long, text string").repartition(8))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == expected


def test_components_of_a_long_path(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, 7), (5, 900), (900, 6)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r["id"]: r["component"] for r in found.collect()} == \
        {k: 100 for k in range(100, 141)} | {5: 5, 6: 5, 900: 5}


@pytest.mark.parametrize("shards", [1, 7, 24])
def test_shards_are_even_and_keep_groups(docs, none, shards):
    linked = docs.select("doc_id", F.xxhash64("text").alias("link")).where("doc_id is not null")
    found = sharding.balanced_shards(linked, shards).collect()
    members, groups = defaultdict(list), defaultdict(set)
    for r in found:
        members[r["shard"]].append(r["slot"])
        groups[r["link"]].add(r["shard"])
    assert len(found) == docs.count() and len(members) == shards
    sizes = [len(v) for v in members.values()]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in members.values())
    if shards == 7:
        assert all(len(s) == 1 for s in groups.values())
    assert sharding.balanced_shards(none.withColumn("link", F.lit(1)), shards).count() == 0


def test_shards_beside_a_group_larger_than_a_shard(spark):
    # A third of the rows share one link, a tenth come in pairs.
    link = "CASE WHEN id % 3 = 0 THEN -1 WHEN id < 9000 THEN id div 3 END AS link"
    found = sharding.balanced_shards(spark.range(60_000).selectExpr("id AS doc_id", link), 24)
    spread = {r["link"]: r["n"] for r in found.where("link is not null").groupBy("link").agg(
        F.countDistinct("shard").alias("n")).collect()}
    assert spread.pop(-1) <= 9
    assert len(spread) == 3000 and set(spread.values()) == {1}


def test_rows_are_numbered_without_gaps(spark):
    df = spark.range(5000).selectExpr("id % 50 AS doc_id", "CASE WHEN id < 4000 THEN 'hot' ELSE 'cold' END AS part")
    numbers = defaultdict(list)
    for r in numbering.number_rows(df, "part", 4000, "n").collect():
        numbers[r["part"]].append(r["n"])
    assert {k: sorted(v) for k, v in numbers.items()} == {"hot": list(range(4000)), "cold": list(range(1000))}


def test_long_credentials_are_candidates():
    # The credential is made up for the test.
    text = "words 12 " + "token=" + "ab1" * 2000 + " more"
    assert [(a, b) for a, _, b, _ in personal_data.candidates(text, [])] == [(15, 6015)]


def test_fixed_patterns_match_their_definition(made):
    rng = random.Random(4)
    parts = ["a.b@c.d", "@", ".", "1.2.3.4", "256.1.1.1", "+1 (222) 555-0100", "4111 1111 1111 1111", " ", "-", "x", "é",
             "a@b", "9", "+", "(", "mail@x.example.com", "0001.2.3.4.5.6.7.8", "4111111111111111"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        assert personal_data.base_spans(text) == plain.personal_data(text), text
    for _, text in texts(made):
        if text and len(text) < 10_000:
            assert personal_data.base_spans(text) == plain.personal_data(text)


def test_personal_data_is_counted_by_kind_wherever_it_stands(spark, tmp_path):
    # The addresses and numbers are made up for the test.
    made = [(1, "4111 1111 1111 1111"), (2, "1.2.3.4 5.6.7.8 a@b.example"), (3, "a@b.example c@d.example +1 (222) 555-0100"),
            (4, None)]
    spark.createDataFrame(made, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = personal_data.find_in_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r)[:5] for r in found] == [(1, 0, 0, 1, 0), (2, 1, 2, 0, 0), (3, 2, 0, 0, 1), (4, 0, 0, 0, 0)]


def test_labelers_agree_on_credentials(spark, none):
    # The credentials, addresses and numbers here are made up for the test.
    rng = random.Random(8)
    made = []
    for k in range(200):
        secret = "".join(rng.choices("0123456789abcdef", k=20)) + "a1"
        made.append((2 * k, f"é {rows.prose(rng, 9)} password={secret} mail me@x.example"))
        made.append((2 * k + 1, f"{rows.prose(rng, 9)} 20{rng.randint(100000, 999999)} {rows.prose(rng, 9)}"))
    found = personal_data.find_personal_data(spark.createDataFrame(made, "doc_id long, text string")).collect()
    for r in found:
        text = made[r["doc_id"]][1]
        added = [text[s["start"]:s["end"]] for s in r["added"]]
        assert added == ([text.split("password=")[1].split()[0]] if r["doc_id"] % 2 == 0 else [])
        assert [text[s["start"]:s["end"]] for s in r["base"]] == (["me@x.example"] if r["doc_id"] % 2 == 0 else [])
    assert personal_data.find_personal_data(none).count() == 0
