"""Token-id tables with every document compressed on its own under one shared dictionary.

The table has one row per block of neighbouring documents: their ids, an offset
index and a payload of concatenated zstandard frames.  A zstandard dictionary,
trained on the serialized ids of a bounded sample of short documents and stored
beside the blocks, lets short documents compress well without their neighbours,
so one of them is read by slicing its frame out of one block.  Blocks name the
dictionary by its hash.  Spark writes the files, so a lost task leaves nothing.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import sample_rows, slices
from .tokens import encoder

BLOCK_BYTES = 4 << 20
SAMPLE_DOCS, SAMPLE_CHARS = 2000, 4000  # bounds of the dictionary's training sample
BLOCKS = ("part int, block int, start long, n_tokens long, dictionary string, id_bytes int, doc_ids array<long>, "
          "lengths array<long>, offsets array<long>, payload binary")


def _serialize(ids: bytes, width: int) -> bytes:
    return ids if width == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes()


def train_dictionary(docs: DataFrame, tokenizer: str, size: int = 64 << 10) -> bytes:
    """A dictionary from about 2,000 documents of at most 4,000 characters, chosen by hash.

    Empty if there is too little text to train on; documents are then compressed without one.
    """
    sample = sample_rows(docs.where(F.length("text").between(1, SAMPLE_CHARS)), "doc_id", SAMPLE_DOCS).collect()
    encode = encoder(tokenizer)
    width = 2 if encode.size <= 1 << 16 else 4
    parts = [_serialize(encode.encode(row["text"]), width) for row in sample]
    if len(parts) < 50:
        return b""
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, parts)) // 8), parts).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, level: int = 3) -> None:
    """Encode ``docs`` (``doc_id, text``) and write the blocks below ``path`` in ascending ``doc_id`` order.

    A null text counts as empty: its document has the end id alone.  Rows without
    a ``doc_id`` come first; repeated rows are written each.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    trained = train_dictionary(docs, tokenizer)
    name = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(name, trained)], "dictionary string, content binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def run(batches):
        encode, end, part = encoder(tokenizer), end_id.to_bytes(4, "little"), TaskContext.get().partitionId()
        width = 2 if max(encode.size, end_id + 1) <= 1 << 16 else 4
        shared = zstandard.ZstdCompressionDict(trained) if trained else None
        if shared:
            shared.precompute_compress(level=level)  # once, not for every document
        compress = zstandard.ZstdCompressor(level=level, dict_data=shared).compress
        block, start, size, held = 0, 0, 0, []

        def close():
            frames, offsets = [f for _, _, f in held], np.cumsum([0] + [len(f) for _, _, f in held])
            total = sum(n for _, n, _ in held)
            row = [part, block, start, total, name, width, [d for d, _, _ in held], [n for _, n, _ in held],
                   offsets.tolist(), b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names), total

        for batch in batches:
            for rows in slices(batch):
                for doc, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                    ids = encode.encode(text) + end
                    held.append((doc, len(ids) // 4, compress(_serialize(ids, width))))
                    size += len(held[-1][2])
                    if size >= BLOCK_BYTES:
                        out, total = close()
                        yield out
                        block, start, size, held = block + 1, start + total, 0, []
        if held:
            yield close()[0]

    names = [f.split()[0] for f in BLOCKS.split(", ")]
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.int32(), *[pa.list_(pa.int64())] * 3, pa.binary()]
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


@lru_cache(maxsize=4)
def _decompressor(content: bytes):
    shared = zstandard.ZstdCompressionDict(content) if content else None
    return zstandard.ZstdDecompressor(dict_data=shared).decompress


def _dictionary(spark: SparkSession, path: str) -> bytes:
    """The dictionary's content; refused if it is not the one that its hash names."""
    row = spark.read.parquet(f"{path}/dictionary").first()
    if hashlib.sha256(row["content"]).hexdigest() != row["dictionary"]:
        raise ValueError(f"the dictionary in {path} is damaged")
    return bytes(row["content"])


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None, convert=None,
                fields: str = "ids binary") -> DataFrame:
    """``doc_id, start, n_tokens`` and the ids of each document, as unsigned 32-bit numbers in ``ids``.

    ``start`` counts the ids of all documents before it.  With ``doc_ids`` only
    these documents' frames are decompressed.  ``convert`` may turn the ids of a
    document into another value, described by ``fields``.
    """
    content = _dictionary(spark, path)
    name = hashlib.sha256(content).hexdigest()
    table = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # One row per written part: as many numbers as the write had tasks.
    totals = {r["part"]: r["n"] for r in table.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}
    bases, total = {}, 0
    for part in sorted(totals):
        bases[part], total = total, total + totals[part]
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        table = table.where(F.arrays_overlap("doc_ids", F.array(*[F.lit(d).cast("long") for d in wanted])))

    def run(batches):
        decompress = _decompressor(content)
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != name:
                    raise ValueError("a block was written with another dictionary")
                start, payload, out = bases[row["part"]] + row["start"], memoryview(row["payload"]), []
                for i, (doc, n) in enumerate(zip(row["doc_ids"], row["lengths"])):
                    if wanted is None or doc in wanted:
                        raw = decompress(payload[row["offsets"][i]:row["offsets"][i + 1]])
                        ids = raw if row["id_bytes"] == 4 else np.frombuffer(raw, "<u2").astype("<u4").tobytes()
                        out.append((doc, start, n, convert(ids) if convert else ids))
                    start += n
                for i in range(0, len(out), 1000):
                    columns = list(zip(*out[i:i + 1000]))
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                     ["doc_id", "start", "n_tokens", fields.split()[0]])

    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import StructType
    types = [pa.int64()] * 3 + [to_arrow_type(StructType.fromDDL(fields)[0].dataType)]
    return table.mapInArrow(run, f"doc_id long, start long, n_tokens long, {fields}")
