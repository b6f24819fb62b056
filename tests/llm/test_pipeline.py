"""Small documents followed through all stages of the corpus pipeline."""

import random

import rows

import corpus_pipeline


def test_each_stage_removes_what_it_should(spark, tmp_path):
    rng = random.Random(12)
    good = {k: rows.prose(rng, 120) for k in range(0, 400, 2)}
    bad = {k: "|".join("#$%&*!" for _ in range(60)) for k in range(1, 200, 2)}
    texts = good | {k: f"{text} {k}" for k, text in bad.items()}
    shared = rows.prose(rng, 12)
    texts[0] += f"\n{shared}"
    texts[2] += f"\n{shared.upper()}"
    texts[1000] = texts[4]  # copies are emptied by the line stage
    near = texts[6].split()
    near[60] = "changed"
    texts[1002] = " ".join(near)
    passage = " ".join(texts[8].split()[20:40])
    texts[1004] = None
    docs = [(k, t, "en", "a.example", None if t is None else len(t)) for k, t in texts.items()]
    folder = str(tmp_path)
    tables = {"documents": spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": spark.createDataFrame([(k, int(k in good)) for k in texts if k < 400], "doc_id long, quality int"),
              "benchmark": spark.createDataFrame([(1, passage)], "item_id long, text string")}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")

    kept, docs = {}, spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.save(stage(spark, docs, folder), "test-stage")
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
        if name == "line dedup":
            left = {r["doc_id"]: r["text"] for r in docs.collect()}
    clean = set(good)
    assert clean <= kept["quality classifier"] and not kept["quality classifier"] & set(bad)
    assert left[0] == texts[0] and left[2] == texts[2].split("\n")[0]
    assert 1000 not in kept["line dedup"] and clean | {1002} <= kept["line dedup"]
    assert kept["near-duplicates"] == kept["line dedup"] - {1002}
    assert kept["benchmark decontamination"] == kept["near-duplicates"] - {8}
    assert kept["best-fit packing"] == kept["benchmark decontamination"]
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()} == kept["best-fit packing"]
