"""Fill-in-middle texts against a version on Python strings. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from blotter.llm.fill_in_middle import fill_in_middle, restored_text, to_bytes, to_chars, wide_characters


def expected(id, text):
    text, n = text or "", len(text or "")
    digest = hashlib.sha256(f"1:{'' if id is None else id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted(x % (n + 1) for x in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_and_restored_texts(spark):
    pick = random.Random(1)
    texts = ["".join(pick.choices("ab \n<PSM>é中\U0001f600\0", k=pick.randrange(60))) for _ in range(600)]
    texts += [None, "", "a<M>b", "<P", "é" * 70_000, "x" * 3_000_000, "\U0001f600"]
    rows = [(i if i % 50 else None, text, "own", i) for i, text in enumerate(texts)]
    rows += rows[-3:]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, Form string, no int")
    got = fill_in_middle(docs)
    assert got.columns == ["doc_id", "text", "no", "n", "form", "prefix_chars", "middle_chars", "output"]
    found = got.select("*", restored_text().alias("restored")).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert tuple(r[3:8]) == expected(r.doc_id, texts[r.no]) and r.restored == (texts[r.no] or "")


def test_no_documents(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_cuts_in_characters_and_bytes():
    text = "aé中\U0001f600b" * 3
    wide = wide_characters(np.frombuffer(text.encode(), np.uint8))
    cuts = np.arange(len(text) + 1)
    assert to_bytes(wide, cuts).tolist() == [len(text[:i].encode()) for i in cuts]
    assert to_chars(wide, to_bytes(wide, cuts)).tolist() == cuts.tolist()
