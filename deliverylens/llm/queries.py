"""The text operators applied to the ``documents`` and ``pages`` tables of a folder.

Every function takes ``(spark, folder)``, runs its operator over the whole
table and returns one row per document, page or piece; texts are given as
digests, so that results stay small.
"""

from __future__ import annotations

import os
import uuid
import zlib
from functools import lru_cache
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.session import work_folder

from . import (bpe, decontaminate, html_text, importance, line_dedup, merkle, packing, quality_rules, repeats, search,
               simhash, token_files)
from .frames import read_texts, with_computed


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of every document and whether it passes the base rules and the current web policy."""
    entries = quality_rules.ledger(read_texts(spark, folder).select("doc_id", "text"), keep=["doc_id"])
    base = quality_rules.passes("base")
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          (~base).alias("base_failed"), (base & quality_rules.passes("web-v3")).alias("kept"), "failures")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token ids and returns each one's place, length and checksum, read from the files."""
    path = os.path.join(work_folder(spark), "llm", f"tokens-{uuid.uuid4().hex}")
    token_files.write_tokens(read_texts(spark, folder), path, tokenizer_file("word_bpe_49k.json"))
    return token_files.read_tokens(spark, path, convert=zlib.crc32, fields="ids_crc32 long")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the smallest document of its near-duplicate group."""
    groups = simhash.near_duplicates(read_texts(spark, folder))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 1,024 tokens."""
    return packing.pack(read_texts(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark passage, a few substituted words allowed."""
    return decontaminate.overlaps(read_texts(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document has and loses, and a digest of what remains."""
    cleaned = line_dedup.drop_shared_lines(read_texts(spark, folder).select("doc_id", "text"))
    return with_computed(cleaned, ["text"], lambda texts: [[line_dedup.text_digest(t) for t in texts]],
                         "kept_sha256 string", ["doc_id", "n_lines", "n_dropped"])


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract(read_texts(spark, folder, "pages"), keep=["page_id", "url"])


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's importance weight and whether it was drawn among the good ones."""
    return importance.resample(read_texts(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier documents already have, and a digest of the rest."""
    kept = repeats.remove_repeats(read_texts(spark, folder))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


@lru_cache(maxsize=1)
def _decimals(size: int) -> list[str]:
    return list(map(str, range(size)))


def _id_digests(codec: bpe.Codec, ids: bytes) -> tuple[int, str, str]:
    numbers = " ".join(map(_decimals(len(codec.tokens)).__getitem__, memoryview(ids).cast("I")))
    return len(ids) // 4, sha256(numbers.encode()).hexdigest(), sha256(codec.decode(ids).encode("utf-8", "surrogatepass")).hexdigest()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many token ids every document has, a digest of the ids and one of the text decoded from them."""
    return bpe.encode(read_texts(spark, folder), tokenizer_file("word_bpe_49k.json"), convert=_id_digests,
                      fields="n_tokens long, ids_sha256 string, decoded_sha256 string", keep=["doc_id"])


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the table's Merkle manifest, checked with the text in lower case for a third of them.

    These stand for tampered documents: their proofs lead to the root only if the text had no capital letter.
    """
    docs = read_texts(spark, folder)
    others = ["doc_id", "source", "lang", "n_chars"]
    capitals = "".join(map(chr, range(65, 91)))
    leaf, changed = merkle.row_digest(*others, "text"), merkle.row_digest(*others, F.translate("text", capitals, capitals.lower()))
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.lit(False))
    rows = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(tampered, changed).alias("presented"))
    proved, root = merkle.manifest(rows, "lang", "doc_id")
    checked = proved.select("doc_id", "leaf", "subroot", F.lit(root).cast("string").alias("root"),
                            merkle.proof_digest("proof").alias("proof_sha256"),
                            merkle.folded(F.coalesce("presented", "leaf"), "proof").alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(read_texts(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
