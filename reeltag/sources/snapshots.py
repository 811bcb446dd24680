"""Tables kept as numbered snapshot folders with atomic commits.

A table lives under one root folder as ``v=<n>`` sub-folders.  A snapshot is
committed when Spark's output committer has written its ``_SUCCESS`` marker,
which happens only after every task has committed, so readers never see a
half-written snapshot.  The current snapshot is the highest committed one.  A
job that dies while writing version ``n + 1`` leaves it without a marker; the
rerun overwrites that folder and commits it, giving the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        """Committed versions, ascending."""
        fs, jvm = _fs(self.spark, self.root)
        statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(self.root + "/v=*/_SUCCESS"))
        found = []
        for st in statuses or []:
            name = st.getPath().getParent().getName()
            found.append(int(name.split("=", 1)[1]))
        return sorted(found)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def read(self, version: int | None = None) -> DataFrame:
        v = self.current_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no committed snapshot under {self.root}")
        return self.spark.read.parquet(self.path(v))

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number."""
        current = self.current_version()
        nxt = 1 if current is None else current + 1
        df.write.mode("overwrite").parquet(self.path(nxt))
        return nxt
