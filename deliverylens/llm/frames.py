"""Shared plumbing of the text operators: batch functions, stored tables, samples and count tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deliverylens.session import work_folder

ROWS_AT_ONCE = 500


def read_texts(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """``<folder>/<name>.parquet``, with Arrow batches kept small because texts can be long."""
    if spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", None) in (None, "10000"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the cluster's shared folder and return it reread.

    This cuts the lineage: a lost executor costs only the tasks that read the table.
    """
    spark = df.sparkSession
    path = os.path.join(work_folder(spark), "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sample_rows(df: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows of ``df`` (all, if fewer), chosen by the hash of ``key`` and never more than twice as many."""
    share = min(1.0, size / max(df.count(), 1))
    return df.where(F.xxhash64(key).cast("double") <= (share - 0.5) * 2.0 ** 64).limit(2 * size)


def slices(batch: pa.RecordBatch, rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def with_computed(df: DataFrame, inputs: Sequence[str], compute: Callable[..., list], fields: str,
                  keep: Sequence[str] | None = None) -> DataFrame:
    """Append columns computed in Python from ``inputs``, a slice of rows at a time.

    ``compute`` gets one Python list per input column and returns one list or
    Arrow array per column of ``fields`` (a DDL string).  ``keep`` names the
    columns passed through (all by default); a column of ``df`` with the name of
    a computed one is replaced.
    """
    new = T.StructType.fromDDL(fields)
    kept = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    source = df.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*kept, *inputs])])
    schema = T.StructType([source.schema[c] for c in kept] + list(new.fields))
    from pyspark.sql.pandas.types import to_arrow_type
    types = [to_arrow_type(f.dataType) for f in new.fields]

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                made = compute(*[part.column(part.schema.get_field_index(c)).to_pylist() for c in inputs])
                arrays = [part.column(part.schema.get_field_index(c)) for c in kept]
                arrays += [a if isinstance(a, pa.Array) else pa.array(a, t) for a, t in zip(made, types)]
                yield pa.RecordBatch.from_arrays(arrays, kept + new.names)

    return source.mapInArrow(run, schema)


TABLE = "slice long, counts binary"


def table_batch(counts: np.ndarray, parts: int = 64, kind: type = np.int64) -> pa.RecordBatch:
    """A task's table of numbers (length divisible by ``parts``) as rows of :data:`TABLE`."""
    rows = counts.astype(kind, copy=False).reshape(parts, -1)
    return pa.RecordBatch.from_arrays([pa.array(range(parts)), pa.array([r.tobytes() for r in rows])], ["slice", "counts"])


def add_up(tables: DataFrame, size: int, kind: type = np.int64) -> np.ndarray:
    """The sum of all tasks' tables, each of ``size`` numbers: added slice by slice on the cluster."""
    def add(key: tuple, rows: pa.Table) -> pa.Table:
        total = 0
        for raw in rows.column("counts"):
            total = total + np.frombuffer(raw.as_py(), kind)
        return pa.table({"slice": [key[0].as_py()], "counts": [total.tobytes()]})

    rows = sorted(tables.groupBy("slice").applyInArrow(add, TABLE).collect())
    return np.frombuffer(b"".join(r["counts"] for r in rows), kind) if rows else np.zeros(size, kind)
