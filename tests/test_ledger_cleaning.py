"""Instrument codes put right, and entries held back."""

import os

from kasa.plans import ledger_cleaning
from kasa.session import new_run_folder
from kasa.sources import tables
from kasa.sources.store import TableStore


def test_codes(spark):
    listed = spark.createDataFrame([("dollar",), ("gold",), ("Fund",), ("fund ",), ("altın",)], "instrument string")
    expected = {"dollar": "dollar", "DOLLAR": "dollar", " dollar": "dollar", "gold\t": "gold", " Gold \n": "gold",
                "Fund": "Fund", "fund ": "fund ", "FUND": "several_codes_fit", "altin": "not_listed", "ALTıN": "altın",
                "silver": "not_listed", "go ld": "not_listed", "": "not_listed", None: "no_code"}
    entries = spark.createDataFrame([(code,) for code in expected], "instrument string")
    found = ledger_cleaning.match_codes(entries, listed)
    assert {r["stored_instrument"]: r["instrument"] or r["reason"] for r in found.collect()} == expected


def test_stored_ledger(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    store = TableStore(spark, new_run_folder(spark, "test-clean"))
    clean = ledger_cleaning.clean_ledger(spark, root, store)
    held = store.read("quarantine_entries")
    listed = {r[0] for r in tables.instruments(spark, root).select("instrument").collect()}
    rows = {r["entry_id"]: r for r in clean.collect()}
    stored = {r["entry_id"]: r for r in tables.read_table(spark, root, "ledger").collect()}
    assert len(rows) == clean.count() and rows.keys() | {r[0] for r in held.collect()} == stored.keys()
    assert len(rows) + held.count() == len(stored)
    assert any(r["instrument"] != r["stored_instrument"] for r in rows.values())
    for key, r in rows.items():
        assert r["instrument"] in listed and r["stored_instrument"] == stored[key]["instrument"]
        assert all(r[c] == stored[key][c] for c in ("date", "buy_amount", "paid_amount_in_tl", "memo"))
        assert r["instrument"] == r["stored_instrument"] or r["stored_instrument"] not in listed
