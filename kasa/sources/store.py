"""Stored tables: Parquet folders written once and never modified in place.

Each write of a stored table goes to a new version folder
``<root>/<table>/v=<label>``; a version counts once Spark's commit has left its
``_SUCCESS`` marker.  Readers take the greatest committed label.  Because a
job never overwrites what it reads, an upsert can read the current version
and write the next one, a job stopped half way leaves no partial table
behind, and running a step again rewrites the same version with the same
rows.  Labels are chosen by the jobs so that they sort in application order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def together(df: DataFrame, *columns: str) -> DataFrame:
    """Rows of equal ``columns`` in one task, over all cores.

    Otherwise every task of a partitioned write leaves a file in every folder.  The
    number of tasks is fixed, as opening files takes the time and not their size.
    """
    return df.repartition(2 * df.sparkSession.sparkContext.defaultParallelism, *columns)


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    def path(self, table: str, label: str) -> str:
        return f"{self.root}/{table}/v={label}"

    def committed(self, table: str, label: str) -> bool:
        return self._fs.exists(self._Path(self.path(table, label) + "/_SUCCESS"))

    def labels(self, table: str) -> list[str]:
        base = self._Path(f"{self.root}/{table}")
        if not self._fs.exists(base):
            return []
        out = []
        for status in self._fs.listStatus(base):
            name = status.getPath().getName()
            if name.startswith("v=") and self._fs.exists(
                    self._Path(status.getPath().toString() + "/_SUCCESS")):
                out.append(name[2:])
        return sorted(out)

    def latest(self, table: str, before: str | None = None) -> str | None:
        labels = [x for x in self.labels(table) if before is None or x < before]
        return labels[-1] if labels else None

    def read(self, table: str, label: str | None = None) -> DataFrame | None:
        label = label or self.latest(table)
        if label is None:
            return None
        return self.spark.read.parquet(self.path(table, label))

    def read_all(self, table: str, before: str | None = None) -> DataFrame:
        """The rows of all committed versions (with a label less than ``before``),
        for tables whose versions each hold only what one step added."""
        labels = [label for label in self.labels(table) if before is None or label < before]
        return self.spark.read.parquet(*[self.path(table, label) for label in labels])

    def write(self, table: str, label: str, df: DataFrame,
              partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as version ``label`` (replacing an uncommitted attempt)
        and return the committed rows."""
        if partition_by:
            df = together(df, *partition_by)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table, label))
        return self.read(table, label)

    def count(self, table: str, label: str | None = None) -> int:
        df = self.read(table, label)
        return 0 if df is None else df.count()
