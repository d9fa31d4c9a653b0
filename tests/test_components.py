"""Connected components against a plain union of sets, on chains, stars and random links."""

import random

from casepanel.operators.components import connected_components


def by_hand(links):
    label = {}
    for a, b in links:
        if a is None or b is None or a == b:
            continue
        x, y = label.setdefault(a, {a}), label.setdefault(b, {b})
        if x is not y:
            x |= y
            for node in y:
                label[node] = x
    return {node: min(group) for node, group in label.items()}


def check(spark, links):
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == by_hand(links)


def test_long_chain_in_random_order(spark):
    ids = list(range(300))
    random.Random(3).shuffle(ids)
    check(spark, list(zip(ids, ids[1:])))


def test_stars_random_links_nulls_and_repeats(spark):
    rng = random.Random(5)
    links = [(0, i) for i in range(1, 60)] + [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(150)]
    check(spark, links + links[:20] + [(None, 7), (9, None), (500, 500)])


def test_no_links(spark):
    check(spark, [])
