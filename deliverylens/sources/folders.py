"""Growing tables in folders by key and batch, for jobs that look up a small part of a long history.

Rows lie in ``<key>=<value>/batch=<id>``.  A reader names the key's values that it
needs and opens their folders alone, without listing the others.  A batch that is
written again replaces its own folders, so repeating one after a failure changes
nothing.  When a value has gathered many batches, they are merged into one folder.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``; none if there is no such path."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in system.listStatus(place) if s.isDirectory()] if system.exists(place) else []


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files at or below ``path``."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(place).getLength()


class FolderTable:
    """A table below ``path`` with the columns of ``schema``, among them ``key`` (a date or whole number).

    ``fold`` may turn the rows of several batches into fewer rows that say the same,
    such as sums; it is applied when batches are merged.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | T.StructType, key: str,
                 fold: Callable[[DataFrame], DataFrame] | None = None, most_batches: int = 50):
        self.spark, self.path, self.key, self.fold, self.most_batches = spark, path, key, fold, most_batches
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.merged = f"{path}_merged"

    def write(self, rows: DataFrame, batch: int) -> None:
        """Store a batch's rows; rows without a key are left out."""
        self._write(rows.where(F.col(self.key).isNotNull()), self.path, batch)

    def _write(self, rows: DataFrame, path: str, batch: int) -> None:
        """Few files for each value of the key, but several tasks for a value with many rows."""
        (rows.select(*self.schema.names, F.lit(batch).cast("long").alias("batch")).hint("rebalance", self.key).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(self.key, "batch").parquet(path))

    def _batches(self, path: str, value: object) -> list[int]:
        return [int(name.removeprefix("batch=")) for name in folder_names(self.spark, os.path.join(path, f"{self.key}={value}"))]

    def _folders(self, value: object, before: int | None) -> list[str]:
        """The folders that hold a value's rows: the newest merged one, if any, and later batches."""
        def known(path: str) -> list[int]:
            return [b for b in self._batches(path, value) if before is None or b < before]

        newest = max(known(self.merged), default=-1)
        loose = [f"{self.path}/{self.key}={value}/batch={b}" for b in sorted(known(self.path)) if b > newest]
        return ([f"{self.merged}/{self.key}={value}/batch={newest}"] if newest >= 0 else []) + loose

    def read(self, values: Iterable, before: int | None = None) -> DataFrame:
        """Rows whose key is among ``values``, optionally only those of batches before ``before``."""
        return self._rows([f for value in values for f in self._folders(value, before)])

    def read_batch(self, values: Iterable, batch: int) -> DataFrame:
        """Rows of one batch alone whose key is among ``values``, as long as it is not merged."""
        return self._rows([f"{self.path}/{self.key}={value}/batch={batch}" for value in values if batch in self._batches(self.path, value)])

    def _rows(self, folders: list[str]) -> DataFrame:
        # The optimizer knows that this has no rows and leaves out joins and shuffles of it.
        found = self.spark.range(1).where("false").select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema])
        for path in (self.path, self.merged):
            if here := [f for f in folders if f.startswith(f"{path}/")]:
                rows = self.spark.read.schema(self.schema).option("basePath", path).parquet(*here)
                found = found.unionByName(rows.select(self.schema.names))
        return found

    def tidy(self, values: Iterable, batch: int) -> None:
        """Merge the batches before ``batch`` of those ``values`` that have gathered more than ``most_batches``.

        The batch itself stays apart, as it may yet be repeated.
        """
        crowded = [v for v in values if len(self._folders(v, batch)) > self.most_batches]
        if crowded:
            rows = self.read(crowded, batch)
            self._write(self.fold(rows) if self.fold else rows, self.merged, batch - 1)
