"""Runs of repeated words against a search over all periods, on texts made up for the tests."""

import hashlib
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from casepanel.llm.word_runs import collapse_runs, find_runs, run_report


def by_hand(words):
    """All runs, by trying every period at every place."""
    found = {}
    n = len(words)
    for period in range(1, n // 4 + 1):
        at = 0
        while at < n - period:
            end = at
            while end < n - period and words[end] == words[end + period]:
                end += 1
            if end > at and end - at + period >= max(6, 4 * period):
                found.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def random_words(rng):
    words = []
    for _ in range(rng.randrange(1, 7)):
        part = [rng.choice("abc") for _ in range(rng.randrange(1, 14))]
        words += part * rng.choice([1, 1, 3, 4, 5, 9]) + part[:rng.randrange(len(part))]
    return words


def test_runs_match_a_search_over_all_periods():
    rng = random.Random(5)
    for _ in range(150):
        texts = [random_words(rng) if rng.random() < 0.9 else [] for _ in range(rng.randrange(1, 6))]
        starts = np.cumsum([0] + [len(t) for t in texts])
        codes = np.array([ord(w) for t in texts for w in t], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        runs = find_runs(codes, np.repeat(np.arange(len(texts)), np.diff(starts)), starts)
        want = [(at + start, length, period) for at, t in zip(starts, texts) for start, period, length in by_hand(t)]
        assert [tuple(r) for r in runs.tolist()] == want


def test_long_runs_take_no_longer_than_long_texts():
    codes = np.full(300_000, 7, np.uint64)
    codes[200_000:] = np.tile(np.arange(1000, dtype=np.uint64), 100)
    runs = find_runs(codes, np.zeros(len(codes), np.int64), np.array([0, len(codes)]))
    assert runs.tolist() == [[0, 200_000, 1], [200_000, 100_000, 1000]]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    rows = [(i, rng.choice([" ", "\n\t"]).join(random_words(rng))) for i in range(60)]
    return rows + [(60, None), (61, ""), (62, " \n "), (63, "é x " * 50), (64, "only once"), (None, "a b " * 9),
                   (3, rows[3][1]), (3, rows[4][1]), (65, "word " * 40_000)]


def test_report_matches_hand_counts(spark, texts):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts], "doc_id long, text string, runs int, row string")
    want = []
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 1, 40_000)] if i == 65 else by_hand(words)
        gone = {k for start, period, length in runs for k in range(start + period, start + length)}
        listed = "".join(f"{start},{length},{period}\n" for start, period, length in runs)
        best = max(runs, key=lambda r: (Fraction(r[2], r[1]), -r[0], -r[1]), default=None)
        want.append((i, len(runs), *((best[0], best[2], best[1], 1000 * best[2] // best[1]) if best else (None,) * 4),
                     hashlib.sha256(listed.encode()).hexdigest(),
                     hashlib.sha256(" ".join(w for k, w in enumerate(words) if k not in gone).encode()).hexdigest()))
    got = [tuple(r) for r in run_report(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert collapse_runs(docs).select("row.*").columns == docs.columns


def test_empty_table(spark):
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
