"""The text operators against plain single-machine versions, on small rows with odd cases."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from deliverylens.llm import (decontaminate, html_text, importance, line_dedup, packing, quality_rules, simhash,
                              token_files, tokens)

from .helpers import sentence, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


# Quality rules
def test_measurements(docs):
    rows = {r["doc_id"]: r for r in quality_rules.ledger(docs).collect()}
    for doc, text in texts():
        text = text or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        r = rows[doc]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert r["n_dup_lines"] == sum(x in lines[:i] for i, x in enumerate(lines))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))


def test_policies_and_ablation_read_the_ledger(docs):
    entries = quality_rules.ledger(docs).cache()
    kept = entries.where(quality_rules.passes("web-v1")).count()
    for row in quality_rules.ablation(entries, "web-v1").collect():
        without = quality_rules.mask("web-v1") & ~(1 << list(quality_rules.RULES).index(row["rule"]))
        assert entries.where(f"failures & {without} = 0").count() == kept + row["only_this"]


def test_insults_are_judged_by_their_share_of_the_words(spark):
    # Made-up texts: one insult repeated, one German insult, and three different ones in a long text.
    plain = [f"word{i}" for i in range(1000)]
    rows = [(1, " ".join(plain[:60] + ["Idiot!", "idiots"])), (2, " ".join(plain[:60] + ["Trottel"])),
            (3, " ".join(plain + ["trash", "ugly", "garbage"])), (4, " ".join(plain[:60]))]
    kept = quality_rules.keep_good(spark.createDataFrame(rows, DOCS))
    assert {r["doc_id"] for r in kept.collect()} == {3, 4}


def test_quality_keeps_columns(spark):
    good = " ".join(f"plain{i} words" for i in range(60))
    rows = spark.createDataFrame([(1, good, "a", 5), (2, "short", "b", None), (None, good, None, 1), (1, good, "a", 5)],
                                 "doc_id long, text string, failures string, n_words int")
    kept = quality_rules.keep_good(rows)
    assert kept.columns == rows.columns
    assert sorted((r["doc_id"] or 0, r["failures"] or "") for r in kept.collect()) == [(0, ""), (1, "a"), (1, "a")]


# Line dedup
def brute_lines(rows, min_chars=20, min_docs=3):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[line_dedup.line_key(line)].add(doc)
    for doc, text in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if len(k := line_dedup.line_key(x)) < min_chars or len(holders[k]) < min_docs or max(holders[k]) == doc]
        yield doc, (len(lines), len(lines) - len(left), "\n".join(left))


@pytest.mark.parametrize("batches", [1, 9])
def test_shared_lines(docs, batches):
    found = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"] or "")
             for r in line_dedup.drop_shared_lines(docs, batches=batches).collect()}
    assert found == dict(brute_lines(texts()))
    assert sum(x[1] for x in found.values()) > 5


def test_line_dedup_edge_tables(spark, empty):
    assert line_dedup.drop_shared_lines(empty).count() == 0
    line = "this line is in every document"
    rows = spark.createDataFrame([(1, line, 7), (2, line, 8), (3, line, 9), (3, line, 9), (None, line, 1)],
                                 DOCS + ", n_dropped int")
    out = [(r["doc_id"], r["text"], r["n_dropped"]) for r in line_dedup.drop_shared_lines(rows).collect()]
    assert sorted(out, key=str) == sorted([(1, "", 1), (2, "", 1), (3, line, 0), (3, line, 0), (None, line, 0)], key=str)


# SimHash
def brute_fingerprint(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(words)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    votes = [0] * 64
    for s in shingles:
        h = xxhash.xxh64_intdigest(s.encode(), 42)
        for b in range(64):
            votes[b] += h >> b & 1
    return sum(1 << b for b in range(64) if 2 * votes[b] > len(shingles))


def brute_components(prints, bits=4):
    root = {doc: doc for doc in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= bits:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {doc: find(doc) for doc in prints}


def test_near_duplicates(docs):
    prints = {doc: brute_fingerprint(text) for doc, text in texts()}
    rows = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in rows} == prints
    assert {r["doc_id"]: r["component_id"] for r in rows} == brute_components(prints)


@pytest.mark.parametrize("block", [5, 4096])
def test_links_of_crowded_anchors(spark, block):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 64, 4, np.uint64)
    values = {int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for c in centres for _ in range(60)}
    prints = dict(enumerate(sorted(values)))
    table = spark.createDataFrame([(v - (v >> 63 << 64), n) for n, v in prints.items()], "fingerprint long, node long")
    from deliverylens.llm.components import components
    found = {r["node"]: r["root"] for r in components(simhash.near_links(table, 4, block)).collect()}
    assert {n: found.get(n, n) for n in prints} == brute_components(prints)


def test_one_document_of_each_group_stays(spark, docs, empty):
    groups = brute_components({doc: brute_fingerprint(text) for doc, text in texts()})
    assert {r["doc_id"] for r in simhash.keep_one_of_each(docs).collect()} == set(groups.values())
    assert simhash.near_duplicates(empty).count() == 0
    odd = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (2, None)], DOCS)
    assert sorted(r["doc_id"] or 0 for r in simhash.keep_one_of_each(odd).collect()) == [0, 1, 2]


# Token ids
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_library(name):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer(name))
    plain.encode_special_tokens = True
    mine = tokens.Encoder(tokenizer(name))
    latin = "".join(map(chr, range(256)))
    for text in [t for _, t in texts() if t] + [latin, latin[::-1], "<|endoftext|> 'S 'll''re  ''  x ", "\n \n  a\t\tb\r\n"]:
        assert np.frombuffer(mine.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text[:40]


def test_token_files_round_trip(spark, docs, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_BYTES", 500)
    path, name = f"{scratch}/tokens", tokenizer("word_bpe_49k.json")
    token_files.write_tokens(docs, path, name)
    mine, start = tokens.Encoder(name), 0
    rows = {r["doc_id"]: r for r in token_files.read_tokens(spark, path).collect()}
    for doc, text in texts():
        ids = mine.encode(text) + (2).to_bytes(4, "little")
        assert (rows[doc]["start"], rows[doc]["n_tokens"], bytes(rows[doc]["ids"])) == (start, len(ids) // 4, ids)
        start += len(ids) // 4
    some = token_files.read_tokens(spark, path, doc_ids=[3, 70]).collect()
    assert sorted(some) == sorted([rows[3], rows[70]])


def test_token_files_of_an_empty_table(spark, empty, scratch):
    token_files.write_tokens(empty, f"{scratch}/none", tokenizer("word_bpe_49k.json"))
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0


# Packing
def test_packing(docs, empty):
    name, capacity = tokenizer("byte_bpe_50k.json"), 128
    rows = packing.pack(docs, name, capacity=capacity, with_ids=True).collect()
    mine = tokens.Encoder(name)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc, text in texts():
        own = sorted(pieces[doc], key=lambda r: r["piece"])
        ids = mine.encode(text) + (2).to_bytes(4, "little")
        assert b"".join(bytes(r["ids"]) for r in own) == ids
        assert [r["piece"] for r in own] == list(range(len(own))) and all(r["length"] == capacity for r in own[1:])
        assert all(zlib.crc32(bytes(r["ids"])) == r["ids_crc32"] for r in own)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    least = max(sum(2 * r["length"] > capacity for r in rows), -(-sum(r["length"] for r in rows) // capacity))
    assert len(sequences) <= 1.05 * least + 1
    assert packing.pack(empty, name).count() == 0


def test_plans_are_complete_and_near_the_bound():
    rng = np.random.default_rng(5)
    for capacity, n in ((10, 50), (100, 1000), (1024, 5000)):
        counts = Counter(rng.integers(1, capacity + 1, n).tolist())
        plan = packing.plan_sequences(counts, capacity)
        packed = Counter()
        for lengths, times in plan:
            assert sum(lengths) <= capacity and times > 0
            for x in lengths:
                packed[x] += times
        assert packed == counts
        big = sum(c for x, c in counts.items() if 2 * x > capacity)
        least = max(big, -(-sum(x * c for x, c in counts.items()) // capacity))
        assert sum(times for _, times in plan) <= least * 1.02 + 1


# Benchmark passages
def test_planted_passages_are_found(spark, empty):
    import random
    rng = random.Random(9)
    items = [sentence(rng, n) for n in (15, 40, 25, 5)] + [None, "..."]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    changed = items[1].split()
    changed[14] = changed[20] = "other"
    cases = [sentence(rng, 50) + " " + items[0].upper().replace(" ", ", ") + " " + sentence(rng, 9), " ".join(changed[10:25]),
             items[3], sentence(rng, 400), None, "", items[2] + ". " + items[0], " ".join(items[3].split()[:4])]
    docs = spark.createDataFrame(list(enumerate(cases)), DOCS)
    for most_words in (20, 10_000):
        found = decontaminate.overlaps(docs, benchmark, most_words).select("doc_id", "item_id").collect()
        assert sorted(map(tuple, found)) == [(0, 0), (1, 1), (2, 3), (6, 0), (6, 2)]
        kept = decontaminate.drop_contaminated(docs, benchmark, most_words)
        assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5, 7]
    assert decontaminate.overlaps(docs, benchmark.limit(0)).count() == 0
    assert decontaminate.overlaps(empty, benchmark).count() == 0


def test_short_items_match_whole_lines_only(spark):
    benchmark = spark.createDataFrame([(1, "True"), (2, "the answer is four")], "item_id long, text string")
    cases = ["It is true that stone is hard.", "Question one:\n TRUE.\nnext", "so the answer is four", "The answer is: four", None]
    docs = spark.createDataFrame(list(enumerate(cases)), DOCS)
    found = decontaminate.overlaps(docs, benchmark).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 1, 1), (3, 2, 0, 4, 4)]
    assert {r["doc_id"] for r in decontaminate.drop_contaminated(docs, benchmark).collect()} == {0, 2, 4}


def test_masks_find_every_two_substitutions():
    from itertools import combinations
    for changed in combinations(range(decontaminate.SPAN), decontaminate.MOST_CHANGED):
        assert any(not {at + i for i in mask} & set(changed)
                   for mask in decontaminate.MASKS for at in range(decontaminate.SPAN - mask[-1]))


# Pages
def test_labelled_pages_are_read_back():
    from deliverylens.llm.labelled_pages import PAGES
    wrong = total = 0
    for left_out in PAGES:
        model = html_text.TreeModel([p for p in PAGES if p is not left_out])
        blocks, runs = html_text.parse(left_out)
        for block in blocks:
            if block.label is None:
                block.label = blocks[block.parent].label if block.parent >= 0 else 0
        likely = model.marginals(blocks)
        wrong += sum((likely[i] > 0.5) != bool(blocks[i].label) for i, _ in runs)
        total += len(runs)
    assert wrong / total < 0.15


def test_marginals_equal_enumeration():
    from itertools import product
    model = html_text.default_model()
    blocks, _ = html_text.parse("<nav><a href=x>menu</a></nav><div><p>Some text, long enough to be read.</p><p>More</p></div>")
    weights = []
    for labels in product((0, 1), repeat=len(blocks) - 1):
        labels, weight = (0, *labels), 1.0
        for i, block in enumerate(blocks):
            if i:
                weight *= model.step[block.tag in html_text.CONTAINERS][labels[block.parent]][labels[i]]
                for feature in html_text.observe(block):
                    weight *= model.ratio.get(feature, (1.0, 1.0))[labels[i]]
        weights.append((labels, weight))
    total = sum(w for _, w in weights)
    exact = [sum(w for labels, w in weights if labels[i]) / total for i in range(len(blocks))]
    assert np.allclose(model.marginals(blocks), exact)


def test_page_texts(spark):
    page = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li><a href="/a">A</a></ul></nav>
    <article><h1>Tea &amp; cake</h1><p><b>First  line<br>goes on.<br><p>Second&#33;<!-- x --></p><p> </p></article>
    <footer>&copy; us</footer></body></html>"""
    rows = spark.createDataFrame([(1, "u", page, 3), (2, None, None, 3), (3, "u", "", 3), (4, "u", "<p", None)],
                                 "page_id long, url string, html string, text int")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in html_text.extract(rows).collect()}
    assert found[1] == ("Tea & cake\nFirst line goes on.\nSecond!", 38)
    assert found[2] == found[3] == ("", 0)


def test_broken_markup_costs_no_text(spark):
    article = "<p title=don't>Stone bridges last for hundreds of years, they say.</p><p>Wooden ones burn now and then, says the council.</p>"
    pages = {1: article, 2: f"<div><svg><path d=1></div>{article}", 3: f"<div>{article}<object></div><p>The ferry stops at seven, winter and summer.</p>",
             4: f"{article}<script>var a = '<p>no text</p>'", 5: f"<iframe src='x'>{article}"}
    rows = spark.createDataFrame([(i, "u", f"<body><article>{x}") for i, x in pages.items()], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract(rows).collect()}
    text = "Stone bridges last for hundreds of years, they say.\nWooden ones burn now and then, says the council."
    assert found == {1: text, 2: text, 3: text + "\nThe ferry stops at seven, winter and summer.", 4: text, 5: text}


# Importance resampling
def test_resampling_prefers_documents_like_the_good_ones(spark, empty):
    import random
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(1500):
        bad = i % 5 == 0
        rows.append((i, sentence(rng, 60) + (" buy cheap pills now" * 3 if bad else "")))
        if i % 3:
            labels.append((i, 0 if bad else 1, 0))
    docs = spark.createDataFrame(rows, DOCS)
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    kept = {r["doc_id"]: r["kept"] for r in importance.resample(docs, table).collect()}
    held_out = [i for i in range(0, 1500, 3)]
    right = sum(kept[i] != (i % 5 == 0) for i in held_out)
    assert len(kept) == 1500 and right / len(held_out) > 0.95
    assert importance.resample(empty, table).count() == 0
    odd = spark.createDataFrame([(1, None), (1, None), (None, ""), (2, "x")], DOCS)
    assert [r["kept"] for r in importance.resample(odd, table.limit(0)).collect()] == [True] * 4
    assert importance.resample(docs, table, size=100).where("kept").count() == 100


def test_kth_largest(spark):
    values = [float(x) for x in np.random.default_rng(1).normal(size=500)] + [2.5] * 20 + [-7e5]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 15, 300, len(values)):
        assert importance.kth_largest(df, "v", k) == sorted(values, reverse=True)[k - 1]


# Repeats
def test_suffix_arrays():
    import random

    from deliverylens.llm.suffixes import common_prefixes, suffix_array
    rng = random.Random(6)
    for _ in range(500):
        text = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(40))]
        order = suffix_array(text)
        assert order == sorted(range(len(text)), key=lambda i: text[i:])
        for (a, b), n in zip(zip(order, order[1:]), common_prefixes(text, order)[1:]):
            assert text[a:a + n] == text[b:b + n] and text[a:a + n + 1] != text[b:b + n + 1]


@pytest.mark.parametrize("crowded", [2, 5000])
def test_repeats(spark, crowded, monkeypatch):
    from deliverylens.llm import repeats
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    rows = texts() + [(200, texts()[0][1][5:90]), (201, "y" + texts()[0][1][5:54]), (202, "y" + texts()[0][1][5:55] + "z"), (203, "ab" * 40)]
    found = {r["doc_id"]: r for r in repeats.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    first: dict[bytes, int] = {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        own = [data[i:i + 50] for i in range(len(data) - 49)]
        for i, string in enumerate(own):
            if first.setdefault(string, doc) < doc:
                gone[i:i + 50] = b"\1" * 50
        r = found[doc]
        assert bytes(r["kept"]) == bytes(b for b, g in zip(data, gone) if not g), doc
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(data), sum(gone), len(re.findall(b"\1+", gone)))


def test_repeats_of_odd_tables(spark, empty):
    from deliverylens.llm import repeats
    assert repeats.remove_repeats(empty).count() == 0
    text = "a passage of more than fifty bytes that stands in several rows"
    odd = spark.createDataFrame([(1, text, 0), (1, text, 0), (2, text, 0), (None, text, 0), (3, None, 0)], DOCS + ", kept int")
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in repeats.remove_repeats(odd).collect()) == [
        (0, 0), (1, 0), (1, 0), (2, len(text)), (3, 0)]


def test_only_what_may_repeat_is_sent_and_compared():
    import random

    import pyarrow as pa

    from deliverylens.llm import repeats
    rng = random.Random(3)
    text = "".join(rng.choices("abcdefgh ", k=100_000))  # made up for the test
    block = pa.table({"doc_id": pa.array([1], pa.int64()), "text": [text]})
    assert 0 < sum(map(len, repeats._anchors((pa.scalar(0),), block).column("hashes").to_pylist())) < len(text) / 3
    anchor = b"an anchor of 24 bytes..."
    one, two, other = (26, b"x" * 26 + anchor + b"y" * 26), (26, b"z" * 6 + b"x" * 20 + anchor + b"y" * 26), (0, anchor + b"w" * 26)
    assert repeats.repeated_spans([{one: 1, two: 2, other: 3}]) == {two: [(6, 76)]}
