"""Linked vectors against all pairwise cosines, on vectors made up for the tests."""

import math

import numpy as np
import pytest

from casepanel.llm import embedding_dedup as ed


def by_hand(rows, threshold):
    good = lambda v: bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)
    links = {i: set() for i, _, _ in rows if i is not None}
    usable = [(i, np.array(v, float), y) for i, v, y in rows if i is not None and y is not None and good(v)]
    for i, v, y in usable:
        for j, w, z in usable:
            if i != j and y == z and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= threshold:
                links[i].add(j)
    component = {}
    for i in sorted(links):
        todo = [i]
        while todo:
            if (node := todo.pop()) not in component:
                component[node] = i
                todo += links[node]
    return {(i, len(links[i]), component[i]) for i in links}


@pytest.mark.parametrize("block", [ed.BLOCK, 7])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ed, "BLOCK", block)
    rng = np.random.default_rng(2)
    rows, i = [], 0
    for size, spread in ((60, 0.012), (25, 0.02), (9, 0.03), (1, 0), (1, 0)) * 3:
        centre, label = rng.normal(size=48), int(rng.integers(3))
        centre /= np.linalg.norm(centre)
        for _ in range(size):
            vector = (centre + spread * rng.normal(size=48)).astype(np.float32) * np.float32(rng.uniform(0.5, 3))
            rows += [(i + k, vector.tolist(), label) for k in range(int(rng.integers(1, 3)))]
            i += 2
    one = rows[0][1]
    rows += [(9000, None, 1), (9001, [], 1), (9002, [0.0] * 48, 1), (9003, one, None), (9004, [None, *one[1:]], rows[0][2]),
             (9005, [float("nan"), *one[1:]], rows[0][2]), (9006, [float("inf"), *one[1:]], rows[0][2]), (9007, one[:16], rows[0][2]),
             (None, one, rows[0][2]), rows[0], (9008, [2.0], 1), (9009, [5.0], 1)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, node int")
    got = ed.linked_vectors(table, 0.98).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got if r.vec_id is not None} == by_hand(rows, 0.98)


def test_empty_table(spark):
    assert ed.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
