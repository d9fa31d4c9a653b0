"""Benchmark leaks against a plain comparison of all documents and items, on made-up texts."""

import random
import re

import pytest

from casepanel.llm import decontamination as dc


def split_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(text):
    """All word sequences of a text up to five words long."""
    words = split_words(text)
    return {tuple(words[k:k + n]) for n in range(1, 6) for k in range(len(words) - n + 1)}


def item_shingles(text):
    """Those of five words, or the whole text if it is shorter."""
    n = min(5, len(split_words(text)))
    return {s for s in shingles(text) if len(s) == n}


def made_up():
    rng = random.Random(6)
    word = lambda: f"w{rng.randrange(900)}ß"
    items = [(i, " ".join(word() for _ in range(n))) for i, n in
             enumerate([5, 6, 7, 9, 12, 13, 15, 20, 21, 30, 36, 37, 50, 60, 68, 69, 90, 150, 260] * 3)]
    items += [(900, None), (901, ""), (902, "only four words here"), (903, "Tiny item!"), (904, "tiny  item"), (905, "solo"), (None, " ".join(word() for _ in range(25))), items[3]]
    docs = []
    for i in range(300):
        text = [word() for _ in range(rng.choice([0, 3, 40, 300, 2500]))]
        for _ in range(rng.choice([0, 0, 1, 3])):
            item = (rng.choice(items)[1] or "").split()
            if item and rng.random() < 0.3:
                item[rng.randrange(len(item))] = "changed"
            at = rng.randrange(len(text) + 1)
            text[at:at] = [w.upper() if i % 3 else w for w in item]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(text)))
    return docs + [(400, None), (401, ""), (None, items[5][1]), docs[1], (2, items[9][1])], items


@pytest.mark.parametrize("block_chars", [dc.BLOCK_CHARS, 3000])
def test_leaks_match_all_pairs(spark, monkeypatch, block_chars):
    monkeypatch.setattr(dc, "BLOCK_CHARS", block_chars)
    docs, items = made_up()
    bags = {i: item_shingles(t) for i, t in items}
    want = sorted(((d, i, round(len(bag & own) / len(bag), 9)) for d, t in docs for own in [shingles(t)]
                   for i, bag in bags.items() if bag and len(bag & own) >= 0.8 * len(bag)), key=str)
    frame = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, item_id int")
    tests = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    got = dc.benchmark_leaks(frame, tests).collect()
    assert sorted(((r.doc_id, r.item_id, round(r.containment, 9)) for r in got), key=str) == want
    clean = dc.without_leaks(frame, tests)
    dirty = {d for d, t in docs for own in [shingles(t)] for bag in bags.values() if bag and len(bag & own) >= 0.8 * len(bag)}
    assert clean.columns == frame.columns
    assert {r.doc_id for r in clean.collect()} | {2} == {d for d, _ in docs} - dirty | {2}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert dc.benchmark_leaks(docs, none).count() == 0
    assert dc.benchmark_leaks(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
