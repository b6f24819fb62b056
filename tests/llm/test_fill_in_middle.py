"""Fill-in-the-middle texts: exact round trips, and the query against its SQL."""

import os

import pytest
import rows
from compare import compare_frames, duckdb_tables
from pyspark.sql import functions as F

from kasa.llm import fill_in_middle

ODD = [(1, "a\n" * 300_000), (2, "x" * 1_000_000), (3, "\n" * 100_000 + "é"), (None, "a\nb"), (4, "a <P> b"), (5, None),
       (6, ""), (7, "$1\\2 <S\n>\r\n \x85\u2028🙂\n"), (7, "same id\nother text"), (8, "<M"), (8, "<M")]


def test_texts_are_restored_exactly(spark):
    docs = spark.createDataFrame(rows.documents() + [(*row, None, None, None, "x") for row in ODD], rows.SCHEMA)
    docs = docs.withColumn("form", F.lit("a clashing name"))
    made = fill_in_middle.fill_in_middle(docs).withColumn("again", fill_in_middle.restored()).collect()
    assert len(made) == docs.count()
    for r in made:
        text = r["_row"]["text"] or ""
        assert r["again"] == text and r["_row"]["form"] == "a clashing name"
        assert (r["form"] == "plain") == (text in ("", "a <P> b"))
        if r["form"] != "plain":
            prefix, rest = text[:r["prefix_chars"]], text[r["prefix_chars"]:]
            middle, suffix = rest[:r["middle_chars"]], rest[r["middle_chars"]:]
            assert all(before == "" or before.endswith("\n") or after == ""
                       for before, after in [(prefix, middle + suffix), (middle, suffix)])
            assert r["output"] == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r["form"] == "psm"
                                   else f"<S>{suffix}<P>{prefix}<M>{middle}")
    assert {r["form"] for r in made} == {"plain", "psm", "spm"}


def test_shares_of_forms(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'one\ntwo\nthree' AS text")
    found = {r["form"]: r["count"] for r in fill_in_middle.fill_in_middle(docs, percent=50, suffix_first=20).groupBy(
        "form").count().collect()}
    assert 1850 < found["plain"] < 2150 and 320 < found["spm"] < 480
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_documents_against_sql(spark, data_dir, size):
    root = os.path.join(data_dir, size)
    expected = duckdb_tables(root, ["documents"]).execute(fill_in_middle.FILL_IN_MIDDLE_SQL).df()
    assert compare_frames(fill_in_middle.transform_documents(spark, root).toPandas(), expected, ["doc_id"]) == []
