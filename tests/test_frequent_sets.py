"""FP-growth frequent category sets against a level-wise count in plain Python."""

from __future__ import annotations

import itertools
import math

import pyarrow.parquet as pq

from blotter.plans import mining
from tests.conftest import data_dir


def baskets(source):
    table = pq.read_table(f"{source}/offence_reports.parquet", columns=["incident_num", "category"]).to_pylist()
    sets = {}
    for row in table:
        cat = row["category"]
        if row["incident_num"] is None or cat is None or cat == "":
            continue
        cat = cat.replace("/", "-").replace(",", "-")
        sets.setdefault(row["incident_num"], set()).add(cat)
    return [frozenset(s) for s in sets.values()]


def brute_force(sets, need):
    found = {}
    level = {frozenset([c]) for s in sets for c in s}
    size = 1
    while level:
        counts = {cand: sum(1 for s in sets if cand <= s) for cand in level}
        frequent = {c for c, n in counts.items() if n >= need}
        if size >= 2:
            found.update({c: counts[c] for c in frequent})
        size += 1
        items = sorted({c for f in frequent for c in f})
        level = {frozenset(c) for c in itertools.combinations(items, size)
                 if all(frozenset(sub) in frequent for sub in itertools.combinations(c, size - 1))}
    return found


def test_frequent_sets_match_brute_force(spark):
    source = data_dir("sf0.001")
    sets = baskets(source)
    need = max(2, math.ceil(0.001 * len(sets)))
    want = {tuple(sorted(k)): v for k, v in brute_force(sets, need).items()}
    got = {tuple(r.categories): (r.size, r.incidents) for r in mining.frequent_category_sets(spark, source).collect()}
    assert {k: v[1] for k, v in got.items()} == want
    assert all(v[0] == len(k) for k, v in got.items())
