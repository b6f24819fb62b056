"""Wild prices, against exact medians of the days around them."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal
from statistics import median

from kasa.plans import ingest, screening
from kasa.session import new_run_folder
from kasa.sources.store import TableStore


def wild(history, reach, limit):
    series, out = defaultdict(list), {}
    for instrument, day, price in history:
        if price is not None:
            series[instrument].append((day, price))
    for instrument, rows in series.items():
        rows.sort()
        for k, (day, price) in enumerate(rows):
            near = [p for _, p in rows[max(0, k - reach):k + reach + 1]]
            middle = median(near)
            spread = median(abs(p - middle) for p in near)
            if abs(price - middle) > limit * spread:
                out[instrument, day] = (price, middle, spread)
    return out


def test_random_prices(spark):
    rng = random.Random(7)
    made = [(i, dt.date(2021, 1, 1) + dt.timedelta(k), rng.choice([None, Decimal(rng.randint(90_000, 110_000)) / 10_000,
             Decimal(rng.randint(-10, 900))]) if rng.random() < 0.2 else Decimal(100_000 + k * 7 + rng.randint(0, 90)) / 10_000)
            for i in ("gold", "euro") for k in range(0, 200, rng.choice([1, 3]))] + [("one", dt.date(2021, 1, 1), Decimal(5))]
    table = spark.createDataFrame(made, "instrument string, date date, buying_price decimal(18,4)")
    for reach, limit in ((10, 10), (2, 3)):
        found = {(r[0], r[1]): tuple(r)[2:5] for r in screening.screen(table, reach, limit).where("wild").collect()}
        assert found == wild(made, reach, limit) and len(found) > 5


def test_stored_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    store = TableStore(spark, new_run_folder(spark, "test-screen"))
    found = {(r[0], r[1]): tuple(r)[2:] for r in screening.screen_price_history(spark, root, store=store).collect()}
    history = [tuple(r) for r in ingest.load_quote_feed(spark, root).select("instrument", "date", "buying_price").collect()]
    assert found == wild(history, 10, 10)
    kept = {(r[0], r[1]) for r in store.read("screened_history").collect()}
    assert kept == {(i, d) for i, d, p in history if p is not None} - set(found)
