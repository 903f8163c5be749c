"""Choosing documents that resemble good ones, by importance resampling.

Two generative models of hashed words and word pairs are counted: one over the
whole corpus, one over a bounded sample of documents labelled good.  A
document's log importance weight has two parts: the sum of those log ratios of
target to raw probability that tell against it beyond chance, and the mean of all
its features' smoothed log ratios, by which a document that resembles the good
ones gains.  Features count once per document, so repetition earns nothing, and
neither does length.  Documents are then drawn without replacement by Gumbel
top-k: each weight gets Gumbel noise and the largest win.

Every feature is counted in two tables under independent hashes and takes the
milder of its two ratios, so a harmless word does not suffer from sharing a
bucket with a telling one.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import TABLE, add_up, sample_rows, slices, stored, table_batch, with_computed

BITS = 19  # of a bucket number
BUCKETS = 1 << BITS
MOST_TARGETS = 20_000  # about so many labelled documents fit the target model
LEAST_RATIO, DEVIATIONS = 0.3, 4.0  # what a log ratio must exceed, and by how many standard deviations
SMOOTHING, RESEMBLANCE = 2.0, 10.0  # documents added to every count of the smoothed ratios, and what their mean weighs
SHARPNESS = 8.0  # power applied to the weights before drawing


def features(text: str | None) -> np.ndarray:
    """Buckets of the text's distinct lower-case words and pairs of neighbours, one row per table."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    one = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    two = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]
    found = np.unique(np.concatenate((one, two)) * np.uint64(0xD6E8FEB86659FD93))
    return np.stack((found >> np.uint64(64 - BITS), found >> np.uint64(64 - 2 * BITS) & np.uint64(BUCKETS - 1))).astype(np.int64)


def count_features(docs: DataFrame, targets: set) -> tuple[np.ndarray, np.ndarray]:
    """Documents per bucket: over all documents, and over those whose ``doc_id`` is in ``targets``."""
    def count(batches):
        counts = np.zeros((2, 2, BUCKETS), np.int64)
        for batch in batches:
            for part in slices(batch):
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    for table, found in enumerate(features(text)):
                        counts[0, table, found] += 1
                        if doc in targets:
                            counts[1, table, found] += 1
        yield table_batch(counts.ravel())

    tables = docs.select("doc_id", "text").mapInArrow(count, TABLE)
    raw, good = add_up(tables, 4 * BUCKETS).reshape(2, 2, BUCKETS)
    return raw, good


def log_ratios(raw: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log of target to raw probability per table and bucket: where it is negative beyond chance (else zero), and smoothed."""
    share = good.sum() / max(raw.sum(), 1)
    expected = (raw + 1.0) * share
    ratio = np.log((good + 1) / (expected + 1))
    telling = (ratio < -LEAST_RATIO) & (expected - good > DEVIATIONS * np.sqrt(expected))
    smoothed = np.log((good + SMOOTHING) / (raw * share + SMOOTHING))
    return np.where(telling, ratio, 0).astype(np.float32), smoothed.astype(np.float32)


def log_weight(text: str | None, ratios: tuple[np.ndarray, np.ndarray]) -> float:
    first, second = features(text)
    if not len(first):
        return 0.0
    against, smoothed = ratios
    a, b = smoothed[0][first], smoothed[1][second]
    mild = np.where(np.abs(a) < np.abs(b), a, b)
    return float(np.maximum(against[0][first], against[1][second]).sum() + RESEMBLANCE * mild.mean())


def gumbel(key: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends on the key and the seed alone."""
    uniform = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The exact ``k``-th largest value of a column of finite doubles, by counting in ever finer bins."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    value = F.col(column)
    while low < high:
        width = (high - low) / 1000
        inside = df.where(value.between(low, high))
        bins = inside.groupBy(F.floor((value - low) / width).alias("bin")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(bins.collect(), key=lambda r: -r["bin"]):
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return low


def resample(docs: DataFrame, labels: DataFrame, size: int | None = None, seed: int = 42) -> DataFrame:
    """``doc_id, log_weight, kept`` for every row of ``docs``.

    ``labels`` has ``doc_id, quality, toxic``; good documents are those of quality
    1 that are not toxic.  ``size`` documents are kept, by default the same share of
    all as good ones have among the labelled.
    Null and wordless texts weigh one; ties at the threshold are all kept;
    without good labels every weight is one.
    """
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
    targets = {row["doc_id"] for row in sample_rows(good, "doc_id", MOST_TARGETS).collect()}
    ratios = log_ratios(*count_features(docs, targets))

    weighed = with_computed(docs, ["text"], lambda texts: [[log_weight(t, ratios) for t in texts]],
                            "log_weight double", ["doc_id"])
    sharp = SHARPNESS * F.col("log_weight")
    keyed = stored(weighed.withColumn("key", sharp + gumbel(F.col("doc_id"), seed)), "weights")
    if size is None:
        labelled = labels.where("doc_id is not null").select("doc_id").distinct().count()
        size = round(keyed.count() * good.count() / labelled) if targets else keyed.count()
    least = kth_largest(keyed, "key", size) if size and not keyed.isEmpty() else float("inf")
    return keyed.select("doc_id", "log_weight", (F.col("key") >= least).alias("kept"))
