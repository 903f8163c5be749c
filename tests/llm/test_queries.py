"""The text queries and the pipeline, called on whole tables as users call them; all rows are made up."""

from __future__ import annotations

import hashlib
import os
import tempfile
import zlib
from array import array
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from deliverylens.llm import importance, queries

from .helpers import sentence, texts
from .test_text_operators import WORD, brute_components, brute_fingerprint, brute_lines

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
LONG = ("The council met by the river. " * 5 + "\n") * 400


def ids_of(name: str, text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def crc(ids: list[int]) -> int:
    return zlib.crc32(array("I", ids).tobytes())


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


ROWS = [*texts(), (900, LONG), (901, LONG + "one more line")]


@pytest.fixture(scope="module")
def folder(spark):
    import random
    rng, path = random.Random(8), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good = [(1000 + i, " ".join(f"{w}{i}" if k % 7 == 0 else w for k, w in enumerate(sentence(rng, 120).split()))) for i in range(20)]
    passage = sentence(rng, 30)
    good.append((1100, f"{good[0][1]}\n{passage}"))
    docs = [(i, t, "en", None, None if t is None else len(t)) for i, t in [*ROWS, *good]]
    spark.createDataFrame(docs, COLUMNS).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(7, passage), (8, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    pages = [(1, "u", "<body><nav><a href=/>Home</a></nav><article><p>Stone bridges last for hundreds of years, they say.</p></article>"), (2, "u", None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_quality_verdicts(spark, folder, documents):
    for r in queries.quality_verdicts(spark, folder).collect():
        words = WORD.findall(documents[r["doc_id"]] or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r["kept"] and r["base_failed"])


def test_token_digests(spark, folder, documents):
    start, found = 0, {r["doc_id"]: r for r in queries.token_digests(spark, folder).collect()}
    for doc in sorted(documents):
        ids = ids_of("word_bpe_49k.json", documents[doc])
        assert (found[doc]["start"], found[doc]["n_tokens"], found[doc]["ids_crc32"]) == (start, len(ids), crc(ids))
        start += len(ids)


def test_near_duplicate_groups(spark, folder, documents):
    prints = {doc: brute_fingerprint(text) for doc, text in documents.items()}
    groups = brute_components(prints)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in queries.near_duplicate_groups(spark, folder).collect()}
    assert found == {doc: (f"{prints[doc]:016x}", groups[doc]) for doc in documents}


def test_packed_pieces(spark, folder, documents):
    pieces, sequences = {}, {}
    for r in queries.packed_pieces(spark, folder).collect():
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert pieces.keys() == documents.keys()
    for doc, rows in pieces.items():
        ids, at = ids_of("byte_bpe_50k.json", documents[doc]), 0
        for number, r in enumerate(sorted(rows, key=lambda r: r["piece"])):
            assert (r["piece"], r["start"], r["ids_crc32"]) == (number, at, crc(ids[at:at + r["length"]]))
            assert len(rows) == 1 or number == 0 or r["length"] == 1024
            at += r["length"]
        assert at == len(ids)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024


def test_shared_line_removal(spark, folder, documents):
    want = {doc: (n, dropped, sha(text)) for doc, (n, dropped, text) in brute_lines(list(documents.items()))}
    assert {r["doc_id"]: tuple(r)[1:] for r in queries.shared_line_removal(spark, folder).collect()} == want


def test_page_texts_and_benchmark_overlaps(spark, folder):
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in queries.page_texts(spark, folder).collect()}
    assert found == {1: ("Stone bridges last for hundreds of years, they say.", 51), 2: ("", 0)}
    assert [(r["doc_id"], r["item_id"]) for r in queries.benchmark_overlaps(spark, folder).collect()] == [(1100, 7)]


def test_pipeline_stages_take_effect(spark, folder, documents):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = set(documents)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert [(f.name, f.dataType) for f in docs.schema] == [(f.name, f.dataType) for f in spark.read.parquet(f"{folder}/documents.parquet").schema]
        left = {r["doc_id"]: (r["text"], r["n_chars"]) for r in docs.collect()}
        assert left.keys() <= kept and all(n == len(text) for text, n in left.values())
        kept = set(left)
        if name == "quality rules":
            assert {1000, 1019, 1100} <= kept and not {900, 901} & kept
    assert kept >= set(range(1000, 1020)) and 1100 not in kept
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == kept


def test_pipeline_stages_of_odd_tables(spark, folder):
    nothing = spark.createDataFrame([], COLUMNS)
    text = " ".join(f"word{i} and" for i in range(60))
    odd = spark.createDataFrame([(None, text, None, None, None), (1, text, "en", "a", 1), (1, text, "en", "a", 1), (2, None, None, None, None)], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, folder).count() == 0
        assert stage(spark, odd, folder).count() > 0


def test_weights_tell_documents_of_a_small_table_apart(spark):
    import random
    rng = random.Random(3)
    rows = [(i, sentence(rng, 40) if i % 4 else " ".join(f"junk{rng.randrange(40)}" for _ in range(40))) for i in range(240)]
    labels = [(i, int(i % 4 > 0), 0) for i, _ in rows if i % 3]
    found = importance.resample(spark.createDataFrame(rows, "doc_id long, text string"),
                                spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    held_out = [r for r in found if r["doc_id"] % 3 == 0]
    good, bad = ([r["kept"] for r in held_out if (r["doc_id"] % 4 > 0) == kind] for kind in (True, False))
    assert sum(good) / len(good) > 0.9 > 0.3 > sum(bad) / len(bad)
