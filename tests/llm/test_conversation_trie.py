"""The conversation trie against dictionaries of all beginnings, on turns made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from casepanel.llm import conversation_trie as trie


def by_hand(conversations):
    """All nodes from a dictionary of conversations (id: list of role and text)."""
    members, children = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        leaves, saved = int(node not in children), (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        for child in children.get(node, []):
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    len(children.get(node, [])), *below(node), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up(n, seed):
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "é", "hi", "go on", "why?" * 9, str(rng.random())]))
    found = {0: [], 5: []}
    for i in range(1, n):
        kind = rng.random()
        turns = list(rng.choice(list(found.values())))
        if kind < 0.5:
            turns = turns[:rng.randrange(len(turns) + 1)] + [turn() for _ in range(rng.randrange(4))]
        found[i * 7 - 40] = turns
    return found


@pytest.mark.parametrize("shard_turns", [500_000, 20])
def test_nodes_match_a_dictionary(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(trie, "SHARD_TURNS", shard_turns)
    conversations = made_up(600, seed=shard_turns) | {100_000 + i: [("user", "hello")] for i in range(200)}
    rows = [(c, k if k else None, role or None, text or None, 1) for c, turns in conversations.items()
            for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "x", 1)],
                                  "conv_id long, turn int, role string, text string, path int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    small = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5" if shard_turns == 20 else small)
    try:
        got = [tuple(r) for r in trie.conversation_trie(turns, ids).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", small)
    assert sorted(got, key=str) == by_hand(conversations)


def test_packed_trie_finds_each_sequence_and_no_other():
    rng = np.random.default_rng(2)
    for size in (1, 5, 400):
        parts = [rng.integers(0, size, rng.integers(0, 8)) for _ in range(300)]
        starts = np.append(0, np.cumsum([len(p) for p in parts]))
        ids = np.concatenate(parts)
        packed = trie.DoubleArrayTrie(ids, starts)
        slots = packed.walk(ids, starts)
        names = {tuple(p[:k + 1]): slots[s + k] for p, s in zip(parts, starts) for k in range(len(p))}
        assert len(set(names.values())) == len(names) == len(np.unique(slots))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.conversation_trie(empty).count() == 0
