"""Reading text tables, writing intermediate tables and walking texts in tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from kasa.session import new_run_folder
from kasa.sources.tables import read_table

#: Bytes of text in a training sample at most, so that it fits beside a model.
TRAINING_BYTES = 128 << 20


def save(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to shared storage and return the stored rows.

    Later stages read the files, so a lost executor costs a reread and never
    the work that produced them.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return read_table(spark, root, "documents", *columns)


def map_rows(df: DataFrame, schema: str,
             make: Callable[[], Callable[[pa.RecordBatch], dict]]) -> DataFrame:
    """Turn ``df`` into rows of ``schema``, one Arrow batch at a time.

    ``make`` runs once per task and returns the function that turns a batch
    into a dict of columns; large constants are loaded there.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    target = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                columns = function(batch.slice(start, 2000))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[f.name], type=f.type) for f in target], schema=target)

    return df.mapInArrow(run, schema)


def text_bytes(column: pa.Array) -> list[bytes | None]:
    """UTF-8 bytes of each text, without decoding."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def in_training(id_column: str, parts: int, held_out: int):
    """Whether a row may be learnt from: crc32 of its id as text, modulo
    ``parts``, is not ``held_out``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % parts != held_out


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> list[tuple[bytes, object]]:
    """At most ``rows`` labelled texts in a repeatable pseudo-random order.

    ``labels`` holds (doc_id, ``label``).  The ids are drawn first, from the
    narrow table, then as many of them as TRAINING_BYTES allow, and only their
    texts are read.  Texts of any length take part; null texts and null labels
    are passed over.
    """
    drawn = (labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("_label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sized = docs.select("doc_id", F.octet_length("text").cast("long").alias("_bytes")).where(
        f"_bytes <= {TRAINING_BYTES}").join(F.broadcast(drawn), "doc_id")
    # One window over the drawn rows, of which there are never more than ``rows``.
    so_far = Window.orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fitting = sized.withColumn("_sum", F.sum("_bytes").over(so_far)).where(f"_sum <= {TRAINING_BYTES}")
    chosen = fitting.select("doc_id", "_label").distinct()
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    found = texts.orderBy(F.xxhash64("doc_id"), "doc_id", "text", "_label").limit(rows).toArrow()
    return list(zip(text_bytes(found["text"].combine_chunks()), found["_label"].to_pylist()))
