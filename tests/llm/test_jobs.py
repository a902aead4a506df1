"""The corpus jobs and the pipeline's operators on whole small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

import corpus_pipeline
from blotter.llm import jobs
from blotter.llm.mixing import mix_sources
from tests.conftest import data_dir

ASSIGNED = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


@pytest.fixture(scope="module")
def texts(spark):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").collect()}


@pytest.mark.parametrize("job", [
    jobs.benchmark_contamination, jobs.near_duplicate_groups, jobs.shared_passages, jobs.repetition_rules,
    jobs.document_token_counts, jobs.source_mix, jobs.secret_scan, jobs.quality_scores, jobs.toxicity_scores])
def test_one_row_per_document(spark, texts, job):
    assert sorted(r.doc_id for r in job(spark, data_dir("odd")).collect()) == sorted(texts)


def test_secret_digests(spark, texts):
    for row in jobs.secret_scan(spark, data_dir("odd")).collect():
        text, spans = texts[row.doc_id], []
        spans += [(m.start(), 0, m.end(), "assign") for m in ASSIGNED.finditer(text) if len(m[1]) >= 6]
        spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[1] == k for s in spans) for k in range(3)]


def test_mix_repeats_and_cuts_documents(spark):
    rows = [(i, f" a{i}\n" + "b  c\t" * 5 + "d" * (i == 0), "few" if i < 2 else "many", 0) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_chars bigint")
    planned = {r.doc_id: r.taken for r in mix_sources(docs).collect() if r.taken}
    written, texts = Counter(), {r[0]: r[1] for r in rows}
    for r in corpus_pipeline.mix(spark, docs, "").collect():
        assert len(r.text.split()) == r.taken and texts[r.doc_id].startswith(r.text) and r.n_chars == len(r.text)
        written[r.doc_id] += r.taken
    assert written == planned and max(planned.values()) == 36 and min(planned.values()) < 11


def test_every_page_is_read_back(spark, out_dir):
    pages = spark.read.parquet(f"{data_dir('odd')}/pages.parquet")
    got = {r.page_id: r.payload_digest for r in jobs.page_archive(spark, data_dir("odd"), f"file://{out_dir}").collect()}
    assert got == {r.page_id: hashlib.sha1((r.html or "").encode()).hexdigest() for r in pages.collect()}
