"""Passage removal against a plain search over all windows, on texts made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from casepanel.llm.substring_dedup import SuffixAutomaton, remove_repeated_passages, without_repeated_passages

from casepanel.llm.text_arrays import Words

WINDOW = 25


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def by_hand(rows, window):
    split = [(i, split_words(t)) for i, t in rows]
    first = {}
    for i, words in split:
        if i is not None:
            for at in range(len(words) - window + 1):
                key = tuple(words[at:at + window])
                first[key] = min(first.get(key, i), i)
    out = []
    for i, words in split:
        gone = set()
        for at in range(len(words) - window + 1):
            if i is not None and first[tuple(words[at:at + window])] < i:
                gone.update(range(at, at + window))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=str)


def odd_texts():
    rng = random.Random(8)
    word = lambda: rng.choice("a b c d é fg hij klm".split()) + str(rng.randrange(40))
    passage = [[word() for _ in range(rng.randrange(20, 120))] for _ in range(6)]
    rows = []
    for i in range(80):
        text = []
        for _ in range(rng.randrange(0, 5)):
            part = list(rng.choice(passage)) if rng.random() < 0.6 else [word() for _ in range(rng.randrange(60))]
            if rng.random() < 0.5:
                part = part[rng.randrange(10):]
            text += part
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(text)))
    rows += [(100, None), (101, ""), (102, "  \n"), (103, "same " * 300), (104, "same " * 90), (None, rows[3][1]),
             (7, rows[7][1]), (8, rows[9][1]), (105, " ".join(["x"] * 60)), (-5, rows[20][1])]
    return rows


@pytest.mark.parametrize("shard_words", [100_000, 400])
def test_removed_words_match_a_plain_search(spark, monkeypatch, shard_words):
    monkeypatch.setattr("casepanel.llm.substring_dedup.SHARD_WORDS", shard_words)
    rows = odd_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, found string, key int")
    got = remove_repeated_passages(docs, WINDOW).collect()
    assert sorted(((r.row.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got), key=str) == by_hand(rows, WINDOW)
    kept = without_repeated_passages(docs, WINDOW)
    assert kept.columns == docs.columns
    assert (sorted(((r.doc_id, " ".join(split_words(r.text))) for r in kept.collect()), key=str)
            == sorted(((i, t) for i, _, _, t in by_hand(rows, WINDOW)), key=str))


def test_words_that_share_half_their_hash_stay_apart(spark):
    """Texts that differ in one word share no window over it, however close the words' hashes are."""
    made_up = [f"w{i}" for i in range(300_000)]
    low = Words(pa.array([" ".join(made_up)], pa.large_string())).hashes().astype(np.uint32)
    order = np.argsort(low, kind="stable")
    close = np.flatnonzero(low[order][1:] == low[order][:-1])
    assert len(close)
    rows = []
    for k, at in enumerate(close[:8]):
        for i in (0, 1):
            words = [f"t{k}x{j}" for j in range(WINDOW)]
            words[0] = made_up[order[at + i]]
            rows.append((2 * k + i, " ".join(words)))
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), WINDOW).collect()
    assert {r.n_removed for r in got} == {0}


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_automaton_finds_the_smallest_owner():
    rng = random.Random(2)
    texts = [([rng.randrange(3) for _ in range(rng.randrange(1, 30))], rng.randrange(100)) for _ in range(40)]
    automaton = SuffixAutomaton(texts)
    for words, _ in texts + [([rng.randrange(4) for _ in range(50)], 0) for _ in range(20)]:
        want = [min((o for t, o in texts for k in range(len(t) - 4) if t[k:k + 5] == words[i:i + 5]), default=None)
                for i in range(len(words) - 4)]
        assert automaton.first_owners(words, 5) == want
