"""Encoding, the Merkle manifest and the search against plain single-machine versions; all rows are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from deliverylens.llm import bpe, merkle, queries, search

from .helpers import texts

TOKENIZERS = ("word_bpe_49k.json", "byte_bpe_50k.json")
PARTS = ["a", "b", "'", "l", "s", "t", "re", " ", "  ", "\n", "1", "!", "-", "é", "xxxxx", "don't", "we'll", "漢", "🙂", "é", "\xa0", "İ"]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def write(spark, scratch, docs, benchmark=()):
    """A folder of tables as the queries read them; ``docs`` are (doc_id, text, lang)."""
    rows = [(d, t, lang, None if d is None or d % 5 == 0 else "web", None if t is None else len(t)) for d, t, lang in docs]
    (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
     .repartition(3).write.parquet(f"{scratch}/documents.parquet"))
    spark.createDataFrame(list(benchmark), "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


# Encoding
@pytest.mark.parametrize("name", TOKENIZERS)
def test_joined_pieces_have_the_ids_of_the_whole_text(name, monkeypatch):
    monkeypatch.setattr(bpe, "WINDOW", 3)
    codec, rng = bpe.codec(path(name)), random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 60)))
        want = codec.library.encode(text, add_special_tokens=False).ids
        normal, size = codec.normal(text), rng.randrange(1, 12)
        pieces = [codec.leaf(normal[i:i + size], i) for i in range(0, len(normal), size)]
        assert list(memoryview(codec.concatenate(normal, pieces)).cast("I")) == want, (text, size)
        assert codec.decode(codec.encode(text)) == codec.library.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_tables_are_encoded_like_the_library_does(spark, name):
    library = bpe.codec(path(name)).library
    rows = [(i, t, "x", 1) for i, t in texts()] + [(None, "no id", None, 2), (3, "again", "x", 1), (3, "again", "x", 1),
                                                   (999, "said <|endoftext|> twice " * 40, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, begin int").repartition(3)
    found = bpe.encode(docs, path(name), piece=300)
    assert found.columns == ["doc_id", "text", "row", "begin", "ids"]
    got = [(r["doc_id"], r["row"], r["begin"], list(memoryview(r["ids"]).cast("I"))) for r in found.drop("text").collect()]
    want = [(d, row, begin, library.encode(t or "", add_special_tokens=False).ids) for d, t, row, begin in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert bpe.encode(docs.limit(0), path(name)).count() == 0


def test_encoded_documents(spark, scratch):
    rows = [(i, t, "en") for i, t in texts()] + [(500, "a longer text, isn't it? " * 3000, "en")]
    library = bpe.codec(path(TOKENIZERS[0])).library
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.encoded_documents(spark, write(spark, scratch, rows)).collect()}
    for doc, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[doc] == (len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))


# Merkle manifest
def plain_tree(nodes: list[str]) -> tuple[str, list]:
    """The root of a list of digests, and for each the siblings and its place among them on every level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            run = nodes[i // 8 * 8:i // 8 * 8 + 8]
            way.append((run[:i % 8], run[i % 8 + 1:]))
        nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], ways


def plain_leaf(row, text) -> str:
    values = [*row, text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def test_document_proofs(spark, scratch):
    rng = random.Random(2)
    docs = [(i, rng.choice([None, "", "plain text", f"Text {i} É", "漢字 A"]), rng.choice([None, "en", "en", "en", "de", "é"])) for i in range(1300)]
    docs += [(2000, "Alone", "zz")]
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.document_proofs(spark, write(spark, scratch, docs)).collect()}
    rows = {d: (d, None if d % 5 == 0 else "web", lang, None if t is None else len(t)) for d, t, lang in docs}
    trees = {}
    for lang in sorted({x for _, _, x in docs}, key=lambda x: (x is not None, (x or "").encode())):
        own = [(d, t) for d, t, x in docs if x == lang]
        trees[lang] = own, *plain_tree([plain_leaf(rows[d], t) for d, t in own])
    root, tops = plain_tree([t[1] for t in trees.values()])
    for (own, subroot, ways), top in zip(trees.values(), tops):
        for (doc, text), way in zip(own, ways):
            way = way + top
            leaf = plain_leaf(rows[doc], text)
            tampered = text is not None and zlib.crc32(str(doc).encode()) % 3 == 0
            node = plain_leaf(rows[doc], re.sub("[A-Z]", lambda m: m[0].lower(), text)) if tampered else leaf
            for before, after in way:
                node = digest("".join([*before, node, *after]))
            proof = digest("".join("".join(before + after) for before, after in way))
            assert got.pop(doc) == (leaf, subroot, root, proof, node, node == root)
    assert not got


def test_manifest_of_odd_rows(spark):
    schema = "doc_id long, lang string, leaf string, size int, place string, proof int"
    rows = [(1, "en", "b", 1, "p", 1), (1, "en", "a", 2, "q", 1), (1, "en", "a", 2, "q", 1), (None, "en", "c", 3, None, 1)]
    proved, root = merkle.manifest(spark.createDataFrame(rows, schema), "lang", "doc_id")
    assert root == digest("caab") and proved.columns == ["doc_id", "lang", "leaf", "size", "place", "subroot", "proof"]
    assert {r[0] for r in proved.select(merkle.folded("leaf", "proof")).collect()} == {root} and proved.count() == 4
    nothing, root = merkle.manifest(spark.createDataFrame([], schema), "lang", "doc_id")
    assert root is None and nothing.count() == 0


# Search
def plain_search(docs, items, k=10):
    words = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def split(text):
        return words.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = [(d, Counter(split(t))) for d, t, *_ in docs]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    for item, text in items:
        scores = []
        for doc, tf in counts:
            m = 100 - 75 + 75 * sum(tf.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10 ** 9 * tf[t] // (1000 * tf[t] + 8 * m))
                        for t in split(text))
            scores.append((-score, doc))
        for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0])[:k], 1):
            yield item, rank, doc, -score


ITEMS = [(1, "The BRIDGE river river"), (2, "漢字 naïve œuvre"), (3, None), (4, "nowhere-found"), (5, "one"), (6, "x" * 5000 + " ab ab")]


def test_benchmark_search(spark, scratch):
    docs = [(i, t, "en") for i, t in texts()]
    found = queries.benchmark_search(spark, write(spark, scratch, docs, ITEMS))
    assert sorted(tuple(r) for r in found.collect()) == sorted(plain_search(docs, ITEMS))


def test_search_in_small_tiles_and_passes(spark, monkeypatch):
    for name, value in (("VOCABULARY_TILE", 2), ("DOCUMENT_TILE", 7), ("ITEM_BYTES", 3000)):
        monkeypatch.setattr(search, name, value)
    docs = [(i % 50, t) for i, t in texts()]
    found = search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                          spark.createDataFrame(ITEMS, "item_id long, text string"), k=4)
    assert sorted(tuple(r) for r in found.collect()) == sorted(plain_search(docs, ITEMS, 4))
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert search.search(empty, spark.createDataFrame(ITEMS, "item_id long, text string")).count() == 0
    assert search.search(empty, empty.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_products_stay_exact_beyond_double_precision():
    rng = np.random.default_rng(1)
    weights, impacts = rng.integers(0, 2 ** 40, (3, 5)), rng.integers(0, 10 ** 6, (5, 4))
    assert (search.exact_product(weights, impacts.astype(float)) == weights @ impacts).all()
