"""The quality classifier on texts made up for the tests: held-out accuracy and odd rows."""

import random

import pyarrow as pa
import pytest

from casepanel.llm import quality


def made_up(n, seed=1):
    rng = random.Random(seed)
    syllables = "an be con der est fin gar hol ist".split()
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(rng.randrange(5, 200))]
        kind = rng.randrange(6)
        if kind == 0:
            words = [w + rng.choice(["***", "%%%"]) for w in words]
        if kind == 1:
            words = [w for w in words[:30] for _ in range(7)]
        rows.append((i, " ".join(words), int(kind > 1)))
    return rows


@pytest.fixture(scope="module")
def model():
    rows = made_up(700)
    return quality.train([t for _, t, _ in rows], [y for _, _, y in rows], slots=1 << 14)


def test_held_out_accuracy(model):
    rows = made_up(400, seed=2)
    score = model.score(pa.array([t for _, t, _ in rows], pa.large_string()))
    assert sum((s >= 0.5) == y for s, (_, _, y) in zip(score, rows)) / len(rows) > 0.95


def test_scores_do_not_depend_on_neighbours(model):
    texts = ["a", "", "ab cd", "x" * 50, " ", "con der est", "é"]
    together = model.score(pa.array(texts, pa.large_string()))
    alone = [model.score(pa.array([t], pa.large_string()))[0] for t in texts]
    assert together == pytest.approx(alone)


def test_table_with_odd_rows(spark, model):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (None, "con der", "c"), (2, "con " * 9000, "d")],
                                 "doc_id long, text string, quality_score string")
    rows = quality.with_quality_score(docs, model).collect()
    assert len(rows) == 4 and all(0 <= r.quality_score <= 1 for r in rows)
    assert rows[0].quality_score == rows[1].quality_score


def test_sample_leaves_out_conflicting_and_missing_labels(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(6)] + [(None, "none")], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (3, 0), (None, 1), (9, 1)],
                                   "doc_id long, quality int")
    texts, marks = quality.labelled_sample(docs, labels)
    assert sorted(zip(texts, marks)) == [("text 0", 1), ("text 3", 0)]
    assert quality.labelled_sample(docs.limit(0), labels) == ([], [])
    assert (quality.train([], []).score(pa.array(["a"], pa.large_string())) - 0.5).round(9) == 0


def test_sample_leaves_out_only_texts_that_are_too_long(spark, monkeypatch):
    monkeypatch.setattr(quality, "SAMPLE_CHARS", 1000)
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")
    for size in (5000, 990):
        for long in range(0, 20, 7):
            docs = spark.createDataFrame([(i, "x" * size if i == long else f"text {i}") for i in range(20)], "doc_id long, text string")
            texts, marks = quality.labelled_sample(docs, labels)
            assert sorted(zip(texts, marks)) == sorted((f"text {i}", i % 2) for i in range(20) if i != long)
