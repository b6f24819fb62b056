"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root): the documents its predecessor kept and the
folder of the input tables.  All stages but the last return the columns of
``docs``.  Between stages the documents are written to shared storage and read
again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from kasa.llm import decontamination, lines, near_duplicates, packing, quality
from kasa.llm.tables import documents, save
from kasa.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.trained_model(docs, read_table(spark, root, "labels", "doc_id", "quality"))
    scored = quality.score_quality(docs, model, docs.columns)
    return scored.where(F.col("score") >= quality.THRESHOLD).select("_row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep lines that several documents share only in the first of them, and
    drop documents of which no word is left."""
    kept = lines.drop_shared_lines(docs).where(~((F.col("n_dropped") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")))
    return kept.select([F.col("text") if c == "text" else F.col(f"_row.{c}") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    return decontamination.remove_contaminated(docs, read_table(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the tokens of all remaining documents in sequences of 1024."""
    return packing.pack_table(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = save(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
