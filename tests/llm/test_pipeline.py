"""The corpus pipeline from start to end. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_on_odd_rows(spark, out_dir):
    pick = random.Random(9)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "te") for b in ("ra", "sun", "vel", "dor", "nim")]

    def prose(n=80):
        return " ".join(pick.choices(words, k=n)) + "."

    item, copied = prose(40), prose()
    texts = {i: prose() for i in range(60)}
    toxic = {i: " ".join(["vilest", prose(10)] * 6) for i in range(100, 130)}
    texts |= toxic | {200: copied, 201: copied, 202: f"{prose(20)} {item}", 203: f"{prose()} password=hunter22xyz", 204: None, 205: "", 206: " \n"}
    rows = [(i, t, pick.choice(["web", "books", None]), "en", len(t or "")) for i, t in texts.items()] + [(None, prose(), "web", "en", 0)]
    tables = {"documents": (rows, "doc_id bigint, text string, source string, lang string, n_chars bigint"),
              "labels": ([(i, 1, int(i in toxic)) for i in texts], "doc_id bigint, quality int, toxic int"),
              "benchmark": ([(1, item), (2, None)], "item_id bigint, text string")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{out_dir}/{name}.parquet")

    docs, left = spark.read.parquet(f"{out_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, out_dir).write.parquet(f"{out_dir}/stages/{name}")
        docs = spark.read.parquet(f"{out_dir}/stages/{name}")
        left[name] = {r.doc_id: r.text for r in docs.collect()}
        assert name == "mixing" or docs.columns == ["doc_id", "text", "source", "lang", "n_chars"]
    clean = set(range(60)) | {None}
    assert len(left["toxicity"].keys() & toxic.keys()) <= 3 and clean | {200, 201, 204, 205, 206} <= left["toxicity"].keys()
    assert left["near_duplicates"].keys() ^ left["toxicity"].keys() == {201}
    assert left["decontamination"].keys() ^ left["near_duplicates"].keys() == {202}
    assert left["secrets"].keys() == left["decontamination"].keys()
    assert left["secrets"][203].endswith(" [SECRET]") and left["secrets"][204] is None
    assert left["mixing"].keys() <= left["secrets"].keys() and not {204, 205, 206} & left["mixing"].keys()
    assert corpus_pipeline.run(spark, out_dir, f"{out_dir}/run").count() == docs.count()
