"""Sales matched to purchases, against a plain queue of purchases."""

import datetime as dt
import os
import random
from collections import defaultdict, deque
from fractions import Fraction

import pytest

from kasa.plans import gains

SCHEMA = ("book string, entry_id long, portfolio_id long, instrument string, date date, "
          "buy_amount decimal(18,4), paid_amount_in_tl decimal(18,4)")


def first_in_first_out(entries):
    """{(book, entry_id): (matched units, cost, proceeds)}"""
    series, out = defaultdict(list), {}
    for row in set(entries):
        series[row[2], row[3]].append(row)
    for rows in series.values():
        order = sorted(rows, key=lambda r: (r[4], r[1], r[0]))
        waiting = deque(r for r in order if r[5] > 0)
        lots = deque()
        for book, entry, _, _, day, units, paid in (r for r in order if r[5] < 0):
            while waiting and waiting[0][4] <= day:
                bought = waiting.popleft()
                lots.append([Fraction(bought[5]), Fraction(bought[6]) / Fraction(bought[5])])
            left, cost = Fraction(-units), Fraction(0)
            while left and lots:
                taken = min(left, lots[0][0])
                cost += taken * lots[0][1]
                left -= taken
                lots[0][0] -= taken
                if not lots[0][0]:
                    lots.popleft()
            matched = Fraction(-units) - left
            out[book, entry] = (float(matched), float(cost), float(-Fraction(paid) * matched / -Fraction(units)))
    return out


def check(found, expected):
    assert len(found) == len(expected)
    for r in found:
        want = expected[r["book"], r["entry_id"]]
        assert (float(r["matched_units"]), r["cost"], r["proceeds"]) == pytest.approx(want, abs=1e-3)
        assert r["gain"] == pytest.approx(want[2] - want[1], abs=2e-3)


def test_random_trades(spark):
    from decimal import Decimal
    rng = random.Random(4)
    made = []
    for k in range(1500):
        units = Decimal(rng.randint(-60, 60) or 1) / rng.choice([1, 8])
        made.append((rng.choice(["ledger", "trades"]), k if rng.random() < 0.9 else rng.randrange(1500) + 2000,
                     rng.randrange(12), rng.choice(["gold", "euro"]), dt.date(2021, 1, 1) + dt.timedelta(rng.randrange(40)),
                     units, units * rng.randint(-2, 90)))
    made = list({(row[0], row[1]): row for row in made}.values())
    check(gains.match_sales(spark.createDataFrame(made, SCHEMA).repartition(5)).collect(), first_in_first_out(made))


def test_units_sold_before_they_were_bought_stay_unmatched(spark):
    from decimal import Decimal as D
    day = [dt.date(2021, 5, k) for k in range(1, 6)]
    made = [("ledger", 1, 1, "gold", day[0], D(-5), D(-50)), ("ledger", 2, 1, "gold", day[1], D(10), D(100)),
            # A purchase counts for all sales of its day, whatever its id.
            ("ledger", 3, 1, "gold", day[2], D(-12), D(-180)), ("ledger", 4, 1, "gold", day[2], D(4), D(60)),
            ("trades", 4, 1, "gold", day[3], D(-4), D(-80))]
    found = {(r["book"], r["entry_id"]): (r["matched_units"], r["cost"], r["gain"])
             for r in gains.match_sales(spark.createDataFrame(made, SCHEMA)).collect()}
    assert found == {("ledger", 1): (0, 0, 0), ("ledger", 3): (12, 130, 50), ("trades", 4): (2, 30, 10)}
    assert gains.match_sales(spark.createDataFrame([], SCHEMA)).count() == 0


def test_stored_books(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    entries = [tuple(r) for r in gains.booked_entries(spark, root).collect()]
    assert len({row[:2] for row in entries}) == len(entries)
    check(gains.realized_gains(spark, root).collect(), first_in_first_out(entries))
