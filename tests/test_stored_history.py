"""The stored price history: what a batch writes, and what a reader gets."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from kasa.plans.stored_history import CHANGES, WHOLE, apply_batch, current_history
from kasa.session import new_run_folder
from kasa.sources.store import TableStore

SCHEMA = "instrument string, date date, buying_price decimal(18,4)"


@pytest.fixture
def store(spark):
    return TableStore(spark, new_run_folder(spark, "test-history"))


def prices(spark, rows):
    return spark.createDataFrame([(i, dt.date(2022, 1, d), None if p is None else D(p)) for i, d, p in rows], SCHEMA)


def as_dict(df):
    rows = df.collect()
    found = {(r["instrument"], r["date"].day): r["buying_price"] for r in rows}
    assert len(found) == len(rows)
    return found


def test_a_batch_writes_only_what_it_changes(spark, store):
    start = prices(spark, [("dollar", 3, "13"), ("dollar", 4, "14"), ("euro", 4, None)])
    assert current_history(store) is None
    apply_batch(store, prices(spark, [("dollar", 5, "15")]), start)
    batch = prices(spark, [("dollar", 4, "14"), ("dollar", 5, None), ("euro", 4, None), ("euro", 5, "16"), ("euro", 5, "16")])
    after = as_dict(apply_batch(store, batch, start))
    assert after == {("dollar", 3): 13, ("dollar", 4): 14, ("dollar", 5): None, ("euro", 4): None, ("euro", 5): 16}
    assert as_dict(store.read(CHANGES)) == {("dollar", 5): None, ("euro", 5): 16}
    assert as_dict(apply_batch(store, batch, start)) == after
    assert as_dict(apply_batch(store, batch.limit(0), start)) == after
    assert [store.count(CHANGES, label) for label in store.labels(CHANGES)] == [2, 0, 0]


def test_any_order_of_batches_gives_the_last_price(spark, store):
    rng = random.Random(3)
    want = {("dollar", day): D(day) for day in range(1, 20)}
    start = prices(spark, [(*key, price) for key, price in want.items()])
    for _ in range(7):
        batch = {(rng.choice(["dollar", "euro"]), rng.randint(1, 28)): rng.choice([None, D(1), D(2)]) for _ in range(9)}
        want |= batch
        history = apply_batch(store, prices(spark, [(*key, price) for key, price in batch.items()]), start, combine_after=3)
    assert as_dict(history) == want
    assert (len(store.labels(WHOLE)), len(store.labels(CHANGES))) == (2, 5)


def as_rows(df):
    return sorted(tuple(r) for r in df.collect())
