"""Jobs without an exact SQL statement, checked against brute force or known answers."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from casepanel.plans import quality as quality_jobs

from compare import duckdb_over


def test_name_identity_groups_match_union_find(spark, small_dir):
    con = duckdb_over(small_dir)
    nodes = set()
    by_code = {}
    for source in ("country_lookup", "countries", "life_expectancy"):
        for name, iso3 in con.sql(f"SELECT country, iso3 FROM {source} WHERE country IS NOT NULL").fetchall():
            nodes.add((source, name))
            if iso3 is not None:
                by_code.setdefault(iso3, []).append((source, name))
    formal = {r[0] for r in con.sql("SELECT country FROM countries WHERE country IS NOT NULL").fetchall()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for source in ("economies", "religions"):
        for (name,) in con.sql(f"SELECT DISTINCT country FROM {source} WHERE country IS NOT NULL").fetchall():
            nodes.add((source, name))
            if name in formal:
                union(f"{source}|{name}", f"countries|{name}")
    for members in by_code.values():
        for a, b in zip(members, members[1:]):
            union(f"{a[0]}|{a[1]}", f"{b[0]}|{b[1]}")
    keys = {f"{s}|{n}": (s, n) for s, n in nodes}
    comps = {}
    for k in keys:
        comps.setdefault(find(k), []).append(k)
    expected = {}
    for members in comps.values():
        gid = min(members)
        for m in members:
            expected[keys[m]] = (gid, len(members))
    got = {(r["source"], r["name"]): (r["group_id"], r["size"])
           for r in quality_jobs.name_identity_groups(spark, small_dir).collect()}
    assert got == expected


def _series(spark, values, start=dt.date(2020, 3, 1), country="Testland"):
    rows = [(start + dt.timedelta(days=i), country, int(v), dt.datetime(2021, 1, 1))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "date date, country string, confirmed bigint, reported_at timestamp_ntz")
