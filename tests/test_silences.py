"""Silent instruments, however the stream of price loads is cut."""

import datetime as dt
import os
import random

from compare import compare_frames, duckdb_tables

from kasa.session import new_run_folder
from kasa.sources.store import TableStore
from kasa.streaming import silence_stream

DAY = dt.timedelta(days=1)
START = dt.datetime(2021, 3, 1, 12)
KEY = ["instrument", "silent_from"]


def test_alerts_of_the_stored_loads(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    expected = duckdb_tables(root, ["daily_rates"]).execute(silence_stream.SILENT_INSTRUMENTS_SQL).df()
    assert len(expected) > 10
    assert compare_frames(silence_stream.stream_silent_instruments(spark, root).toPandas(), expected, KEY) == []


def test_cuts_and_order_of_files_do_not_matter(spark):
    rng = random.Random(3)
    rows = [(i, (START + n * DAY / 2).date(), START + rng.choice([0, 1, 1.5, 5, 6, 20]) * DAY + n * 3 * DAY)
            for i in ("gold", "euro", "Gold") for n in range(0, 30, rng.choice([1, 2, 5]))]
    rows += [("edge", START.date(), START), ("edge", START.date(), START + 5 * DAY),
             ("edge", START.date(), START + 10 * DAY + dt.timedelta(microseconds=1))]
    schema = "instrument string, date date, loaded_at timestamp"
    results = []
    for files in (1, 6):
        folder = new_run_folder(spark, "test-silence")
        rng.shuffle(rows)
        for k in range(files):
            spark.createDataFrame(rows[k::files], schema).coalesce(1).write.mode("append").parquet(f"{folder}/daily_rates.parquet")
        store = TableStore(spark, new_run_folder(spark, "test-silence-store"))
        found = silence_stream.stream_silent_instruments(spark, folder, store=store, max_files=1)
        results.append(sorted(map(tuple, found.collect()), key=str))
        again = silence_stream.stream_silent_instruments(spark, folder, store=store, max_files=1)
        assert sorted(map(tuple, again.collect()), key=str) == results[-1]
    assert results[0] == results[1]
    edge = [r[1:] for r in results[0] if r[0] == "edge"]
    assert edge[-1] == (START + 5 * DAY, START.date(), START + 10 * DAY + dt.timedelta(microseconds=1)) and len(edge) == 2


def test_a_silence_is_reported_while_it_lasts(spark):
    folder = new_run_folder(spark, "test-silence")
    store = TableStore(spark, new_run_folder(spark, "test-silence-store"))
    schema = "instrument string, date date, loaded_at timestamp"
    reported = []
    for loads in ([("gold", 0), ("euro", 0)], [("euro", 9)], [("gold", 12)], [("euro", 13)]):
        spark.createDataFrame([(i, START.date(), START + n * DAY) for i, n in loads], schema).coalesce(1).write.mode(
            "append").parquet(f"{folder}/daily_rates.parquet")
        silence_stream.stream_silent_instruments(spark, folder, store=store)
        new = store.read("alerts").collect()
        reported.append(sorted((r["instrument"], r["resumed_at"] and (r["resumed_at"] - START).days) for r in new))
    assert reported == [[], [("euro", 9), ("gold", None)], [("gold", 12)], []]
