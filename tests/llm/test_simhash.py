"""Fingerprints and their groups against comparing every pair. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from blotter.llm import simhash


def plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0D]+", lower)
    runs = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def smallest_ids(rows):
    """The smallest id in reach of each row, by following links between all pairs."""
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if None not in (rows[i][1], rows[j][1]) and ((rows[i][1] ^ rows[j][1]) & (2**64 - 1)).bit_count() <= 2:
                group = [group[j] if g == group[i] else g for g in group]
    ids = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    return [ids[g] for g in group]


def test_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_BYTES", 50)
    pick = random.Random(2)
    texts = [" ".join(pick.choices(["Ab", "c", "É", "é", "x y", "\n", "\t\v", "12"], k=k % 60)) for k in range(200)]
    texts += [None, "", " \n", "one", "one TWO", "a" * 100_000, "Is it, is it, is it?"]
    docs = spark.createDataFrame([(t, "own") for t in texts], "text string, Fingerprint string")
    got = simhash.with_fingerprints(docs).collect()
    assert sorted((str(r.text), r.fingerprint) for r in got) == sorted((str(t), signed(plain_fingerprint(t))) for t in texts)
    assert [simhash.fingerprint(t.encode()) for t in texts if t] == [signed(plain_fingerprint(t)) for t in texts if t]


@pytest.mark.parametrize("cell", [1024, 8])
def test_groups(spark, monkeypatch, cell):
    monkeypatch.setattr(simhash, "CELL", cell)
    pick, prints = random.Random(3), []
    for _ in range(12):
        value = pick.getrandbits(64)
        for _ in range(pick.choice([1, 5, 30])):
            prints.append(value)
            for _ in range(pick.choice([1, 2, 2, 3, 4])):
                value ^= 1 << pick.randrange(64)
    rows = [(pick.choice([i, i, i, None]), signed(p)) for i, p in enumerate(prints)]
    rows += [(1000, None), (None, None), *rows[:5], (2000, 0), (2001, 3), (2002, 7), (2003, 0)]
    docs = spark.createDataFrame([(*r, "own", i) for i, r in enumerate(rows)], "doc_id bigint, fingerprint bigint, Component_Id string, no int")
    got = {r.no: r.component_id for r in simhash.group_fingerprints(docs).collect()}
    assert [got[i] for i in range(len(rows))] == smallest_ids(rows)


def test_pairs_are_complete():
    pick, prints = random.Random(4), []
    for _ in range(50):
        value = pick.getrandbits(64)
        prints += [value, value ^ 1 << pick.randrange(64), value ^ 1 << pick.randrange(64) ^ 1 << pick.randrange(64)]
    i, j = simhash.close_pairs(np.array(prints, np.uint64).view(np.int64), np.full(150, 150))
    want = {(a, b) for b in range(150) for a in range(b) if (prints[a] ^ prints[b]).bit_count() <= 2}
    assert set(zip(i.tolist(), j.tolist())) == want


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash.group_fingerprints(simhash.with_fingerprints(docs)).count() == 0
