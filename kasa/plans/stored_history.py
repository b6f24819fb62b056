"""The price history that batch jobs keep in a store.

The first batch writes the whole history.  Every later one adds a version with
only the rows it changed, so what it writes follows the batch, not the history;
applying a batch again writes no row.  Readers lay the changes over the whole
version before them.  Now and then a batch writes the whole history again, which
bounds how many versions a reader has to put together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kasa.operators.upsert import changed_rows, merge
from kasa.sources.store import TableStore

KEYS = ["instrument", "date"]
WHOLE, CHANGES = "price_history", "price_changes"


def apply_in_order(history: DataFrame, steps: list[DataFrame]) -> DataFrame:
    """``history`` after the quotes of all ``steps``, later ones winning.

    However many steps there are, one aggregation puts the result together; each
    table holds at most one row per instrument and date.
    """
    numbered = [df.select(*KEYS, F.struct(F.lit(k).alias("step"), "buying_price").alias("_quote"))
                for k, df in enumerate([history, *steps])]
    return reduce(DataFrame.unionByName, numbered).groupBy(*KEYS).agg(
        F.max("_quote")["buying_price"].alias("buying_price"))


def changes_since_whole(store: TableStore) -> list[str]:
    """Labels of the changes that the newest whole version doesn't hold yet."""
    whole = store.latest(WHOLE)
    return [label for label in store.labels(CHANGES) if whole is not None and label > whole]


def current_history(store: TableStore) -> DataFrame | None:
    """The stored history after all batches so far; None before the first one."""
    whole = store.read(WHOLE)
    changes = [store.read(CHANGES, label) for label in changes_since_whole(store)]
    if whole is None or not changes:
        return whole
    return merge(whole, apply_in_order(changes[0], changes[1:]), KEYS)


def apply_batch(store: TableStore, quotes: DataFrame, start: DataFrame, combine_after: int = 30) -> DataFrame:
    """Upsert ``quotes`` into the stored history and return it.

    Each quote replaces the price of its instrument and date, even by NULL; other
    rows stay.  ``start`` is the history to begin with where none is stored yet.
    After ``combine_after`` versions of changes the whole history is written again.
    Batches count in the order in which they are applied; a stopped one leaves no
    version and is simply applied again.
    """
    applied = max([*store.labels(WHOLE), *store.labels(CHANGES)], default="0")
    label = f"{int(applied) + 1:010d}"
    history = current_history(store)
    if history is None or len(changes_since_whole(store)) >= combine_after:
        store.write(WHOLE, label, merge(start if history is None else history, quotes, KEYS))
    else:
        store.write(CHANGES, label, changed_rows(history, quotes, KEYS))
    return current_history(store)
