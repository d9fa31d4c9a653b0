"""Near-duplicate groups against all pairwise similarities, on texts made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from casepanel.llm import minhash_dedup as md


def made_up_rows():
    rng = random.Random(4)
    vocabulary = [f"w{i}é" for i in range(3000)]
    rows, i = [], 0
    for size, copies in ((120, 40), (300, 12), (60, 5), (8, 3), (500, 2)) * 3:
        base = [rng.choice(vocabulary) for _ in range(size)]
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.choice([0, 1, 2, 6])):
                text[rng.randrange(size)] = rng.choice(vocabulary)
            rows.append((i, rng.choice([" ", "\n", ", "]).join(text)))
            i += 1
    rows += [(i + k, " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(1, 90)))) for k in range(60)]
    rng.shuffle(rows)
    return rows + [(9000, None), (9001, ""), (9002, "..."), (9003, "One two"), (9004, "one, TWO."), (None, "one two"),
                   (9005, "x " * 5000), (9006, "x " * 5000), rows[0], (rows[1][0], "another text with this very id")]


def by_hand(rows, weights, threshold):
    """(doc_id, text) -> group_id, from the similarity of every pair."""
    bags = []
    for i, text in rows:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        bags.append(Counter(" ".join(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words and i is not None else None)
    group = list(range(len(rows)))
    for x in range(len(rows)):
        for y in range(x):
            a, b = bags[x], bags[y]
            if a and b and group[x] != group[y] and a.keys() & b.keys():
                w = lambda s: weights[s]
                low = sum(min(a[s], b[s]) * w(s) for s in a.keys() & b.keys())
                high = sum(max(a[s], b[s]) * w(s) for s in a.keys() | b.keys())
                if low / high >= threshold:
                    old, new = group[x], group[y]
                    group = [new if g == old else g for g in group]
    first = {}
    for (i, _), g in zip(rows, group):
        if i is not None:
            first[g] = min(first.get(g, i), i)
    return {(i, t): first.get(g) for (i, t), g in zip(rows, group)}


class Weights(dict):
    def __init__(self, table):
        super().__init__()
        self.table = table

    def __missing__(self, shingle):
        _, hashes, _, _ = md._shingles(pa.array([shingle], pa.large_string()))
        self[shingle] = self.table.of(hashes[:1])[0]
        return self[shingle]


def test_groups_match_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 1, "b") for i, t in rows], "doc_id long, text string, content int, bands string")
    weights = md.shingle_weights(docs.selectExpr("doc_id", "lower(text) AS text"))
    want = by_hand(rows, Weights(weights), 0.8)
    texts = {(r.doc_id, r.text_id): r.text for r in docs.selectExpr("doc_id", "xxhash64(text) AS text_id", "text").collect()}
    got = md.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    wrong = [(r.doc_id, r.group_id, want[r.doc_id, texts[r.doc_id, r.text_id]]) for r in got
             if r.group_id != want[r.doc_id, texts[r.doc_id, r.text_id]]]
    assert not wrong
    kept = md.first_of_each_group(docs)
    assert kept.columns == docs.columns
    expected = {(i, t) for (i, t), g in want.items() if i is None or i == g}
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(expected, key=str)


def test_weights_follow_exact_counts(spark):
    rng = random.Random(3)
    rare = [" ".join(f"{rng.randrange(10**9)}" for _ in range(1000)) for _ in range(400)]
    texts = [f"{t} all rights reserved by us{' see also the next page' * (i % 4 == 0)}" for i, t in enumerate(rare)]
    weights = md.shingle_weights(spark.createDataFrame([(t,) for t in [*texts, "", None]], "text string"))
    of = lambda text: weights.of(md._shingles(pa.array([text], pa.large_string()))[1])
    assert all((of(t) == 2).all() for t in rare)
    assert of("all rights reserved by us") == 1
    assert np.allclose(of("see also the next page"), 1 + np.log(4) / np.log(100))


def test_samples_agree_as_often_as_texts_are_similar():
    rng = np.random.default_rng(1)
    shingles = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    a, b = rng.choice([1.0, 1.5, 3.0], 300), rng.choice([1.0, 1.5, 3.0], 300)
    a[:60], b[240:] = 0, 0
    draw = lambda w: md.WeightedSampler(3000).draw(np.array([0]), shingles[w > 0], w[w > 0])[:, 0]
    assert abs((draw(a) == draw(b)).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.035


def test_empty_table(spark):
    assert md.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similarities_match_a_plain_count():
    rng = np.random.default_rng(5)
    weights = md.ShingleWeights(np.arange(0, 40, 2, dtype=np.uint64), rng.uniform(1, 2, 20))
    for n, kinds in ((2, 30), (25, 60), (40, 9000)):
        texts = [np.sort(rng.integers(0, kinds, rng.integers(1, 400)).astype(np.uint64)) for _ in range(n)]
        bags = [Counter(t.tolist()) for t in texts]
        weight = {c: weights.of(np.array([c], np.uint64))[0] for b in bags for c in b}
        total = lambda bag: sum(weight[c] * k for c, k in bag.items())
        want = [[total(a & b) / total(a | b) for b in bags] for a in bags]
        got = md.similarities(texts, weights)
        apart = ~np.eye(n, dtype=bool)
        assert np.allclose(got[apart], np.array(want)[apart])


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(md, "BLOCK", 7)
    test_groups_match_all_pairs(spark)
