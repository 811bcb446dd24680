"""Tables that small batches update by key without being rewritten whole.

Rows are dealt to parts by a hash of their key.  An update writes new files for
the parts that it touches and then commits a new list of the parts with their
current folders.  The list is a snapshot table, so readers see either all of an
update or nothing of it, and an update that stopped half way is done anew.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltag.session import checkpoint_root
from reeltag.sources.snapshots import SnapshotTable

PARTS = 64


class KeyedTable:
    """A table below ``root`` with unique ``keys``.  The number of parts is fixed when the table is made."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], parts: int = PARTS):
        self.spark, self.root, self.keys = spark, root.rstrip("/"), list(keys)
        self._list = SnapshotTable(spark, self.root + "/parts")
        self._new_parts = parts

    def exists(self) -> bool:
        return self._list.current_version() is not None

    def _state(self) -> tuple[int, StructType, dict[int, int]]:
        """Number of parts, columns, and the version in which each part that has rows was last written."""
        rows = self._list.read().collect()
        return (rows[0]["n_parts"], StructType.fromJson(json.loads(rows[0]["columns"])),
                {r["part"]: r["version"] for r in rows if r["part"] is not None})

    def _part(self, n_parts: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(n_parts)).cast("int")

    def _folder(self, version: int) -> str:
        return f"{self.root}/rows/v={version}"

    def _rows(self, columns: StructType, versions: dict[int, int]) -> DataFrame:
        paths = [f"{self._folder(v)}/_part={p}" for p, v in sorted(versions.items())]
        return self.spark.read.schema(columns).parquet(*paths) if paths else self.spark.createDataFrame([], columns)

    def read(self) -> DataFrame:
        _, columns, versions = self._state()
        return self._rows(columns, versions)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """The parts in which the keys of ``rows`` lie, or would lie."""
        n_parts, columns, versions = self._state()
        asked = {r[0] for r in rows.select(self._part(n_parts)).distinct().collect()}
        return self._rows(columns, {p: v for p, v in versions.items() if p in asked})

    def upsert(self, updates: DataFrame) -> None:
        """Replace or insert rows by key.  Doing an update twice gives the same table as doing it once."""
        checkpoint_root(self.spark)
        n_parts, columns, versions = self._state() if self.exists() else (self._new_parts, updates.schema, {})
        updates = updates.withColumn("_part", self._part(n_parts)).checkpoint()
        touched = {r["_part"] for r in updates.select("_part").distinct().collect()}
        before = self._rows(columns, {p: v for p, v in versions.items() if p in touched})
        merged = (before.join(updates.select(*self.keys), self.keys, "left_anti").withColumn("_part", self._part(n_parts))
                  .unionByName(updates))
        version = (self._list.current_version() or 0) + 1
        # a part becomes one file, or several if it is large
        merged.hint("rebalance", "_part").write.mode("overwrite").partitionBy("_part").parquet(self._folder(version))
        listed = [(None, None), *{**versions, **dict.fromkeys(touched, version)}.items()]
        self._list.commit(self.spark.createDataFrame(
            [(p, v, n_parts, columns.json()) for p, v in listed], "part int, version long, n_parts int, columns string").coalesce(1))
