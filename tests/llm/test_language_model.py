"""The language model against plain dictionaries, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from casepanel.llm import language_model as lm
from casepanel.session import new_location


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for w in re.split(r"[\x20\x09-\x0D]+", lower) if w] + ["</s>"]


def by_hand(train):
    pairs, words = Counter(), Counter()
    for text in train:
        own = tokens(text)
        words.update(own)
        pairs.update(zip(["<s>", *own], own))
    follows = Counter(b for _, b in pairs)
    totals = Counter()
    for (a, _), n in pairs.items():
        totals[a] += n
    sizes = lambda counts: [sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]
    dp, dw = lm.discounts(*sizes(pairs)), lm.discounts(*sizes(follows))
    cut = lambda n, d: d[min(n, 3) - 1] if n else 0
    rest = sum(cut(n, dw) for n in follows.values()) / len(pairs)

    def p(a, b):
        low = (follows[b] - cut(follows[b], dw)) / len(pairs) + rest / (len(words) + 1)
        if a not in totals:
            return low
        free = sum(cut(n, dp) for (x, _), n in pairs.items() if x == a) / totals[a]
        return (pairs[a, b] - cut(pairs[a, b], dp)) / totals[a] + free * low
    return words, p


@pytest.mark.parametrize("shard_chars", [lm.SHARD_CHARS, 900])
def test_scores_match_plain_counts(spark, monkeypatch, shard_chars):
    monkeypatch.setattr(lm, "SHARD_CHARS", shard_chars)
    monkeypatch.setattr(lm, "GATHERED", 300)
    rng = random.Random(9)
    text = lambda n: rng.choice([" ", "\n"]).join(rng.choice("AbÉé") + str(int(rng.paretovariate(0.6)) % 90) for _ in range(n))
    rows = [(i, text(rng.randrange(60))) for i in range(120)] + [(200, None), (201, ""), (None, "b1 B1"), (1, "b2")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, score string")
    seen = [t for i, t in rows if i is not None and i < 90]
    model = lm.train_language_model(docs.where("doc_id < 90"), new_location(spark, "model"))
    words, p = by_hand(seen)
    n, v = sum(words.values()), len(words)
    assert (model.tokens, model.words) == (n, v)
    assert math.isclose(sum(p("b1", w) for w in [*words, "unknown"]), 1, abs_tol=1e-9)
    want = []
    for i, t in rows:
        own = tokens(t)
        want.append((str(i), len(own), sum(words[w] > 0 for w in own),
                     sum(math.log10((words[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own),
                     sum(math.log10(p(a, b)) for a, b in zip(["<s>", *own], own))))
    got = [(str(r.doc_id), r.n_tokens, r.n_known, r.base_score, r.score) for r in lm.score_texts(docs, model).collect()]
    for a, b in zip(sorted(got), sorted(want), strict=True):
        assert a[:3] == b[:3] and a[3:] == pytest.approx(b[3:], rel=1e-6)


def test_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = lm.train_language_model(docs.limit(0), new_location(spark, "model"))
    row = lm.score_texts(docs, model).first()
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, 0.0)
