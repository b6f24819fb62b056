"""Prices known when an entry was made, from recent loads and from older ones."""

import datetime as dt
from decimal import Decimal

from kasa.plans import audit


def _at(day, hour=12):
    return dt.datetime(2021, 1, 1, hour) + dt.timedelta(day)


def _rates(spark, loads):
    rows = [("gold", _at(day).date(), None if price is None else Decimal(price), loaded) for day, price, loaded in loads]
    return spark.createDataFrame(rows, "instrument string, date date, buying_price decimal(18,4), loaded_at timestamp")


def test_each_price_date_remembers_the_last_loads(spark):
    rates = _rates(spark, [(k, k, _at(k + 1)) for k in range(20)] + [(18, 7, _at(30))])
    near = {r.date: [(x.date.day, int(x.buying_price)) for x in r.near] for r in audit.with_near_loads(rates).collect()}
    assert near[_at(0).date()] == [(1, 0)]
    assert near[_at(19).date()] == [(20, 19), (19, 7), (19, 18), (18, 17), (17, 16), (16, 15)]


def test_entries_older_than_all_recent_loads_are_looked_up_by_both_times(spark):
    # Days 0 to 9 were loaded the day after; days 10 to 19 all at once, much later.
    rates = _rates(spark, [(k, k, _at(k + 1)) for k in range(10)] + [(k, k, _at(90)) for k in range(10, 20)] + [(9, None, _at(15))])
    entries = [(1, 5, 5), (2, 19, 14), (3, 19, 19), (4, 19, 95), (5, 0, 0)]
    found = audit.prices_as_known(spark.createDataFrame(
        [(k, 1, "gold", _at(day).date(), Decimal(1), Decimal(3), _at(seen, 13)) for k, day, seen in entries],
        "entry_id long, portfolio_id long, instrument string, date date, buy_amount decimal(18,4), "
        "paid_amount_in_tl decimal(18,4), recorded_at timestamp"), rates)
    days = {r.entry_id: (r.known_date and (r.known_date - _at(0).date()).days, r.known_price, r.final_price) for r in found.collect()}
    assert days == {1: (4, 4, 5), 2: (9, 9, 19), 3: (9, None, 19), 4: (19, 19, 19), 5: (None, None, 0)}
