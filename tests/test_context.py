"""Where jobs put their outputs and how state is keyed to its input."""

from __future__ import annotations

import os
import time

from blotter.plans import context


def test_explicit_output_folder_wins(spark, out_dir):
    before = spark.conf.get("blotter.output.dir", None)
    try:
        spark.conf.set("blotter.output.dir", out_dir + "/")
        assert context.output_root(spark) == out_dir
        assert context.job_dir(spark, "report") == f"{out_dir}/report"
        assert context.job_dir(spark, "report", "/elsewhere/") == "/elsewhere/report"
        spark.conf.unset("blotter.output.dir")
        assert context.output_root(spark) == f"{context.shared_dir(spark)}/blotter"
    finally:
        if before:
            spark.conf.set("blotter.output.dir", before)


def test_state_is_keyed_by_source(spark, out_dir):
    a = context.state_dir(spark, "models/m", "/data/a", out_dir)
    assert a == context.state_dir(spark, "models/m", "/data/a/", out_dir)
    assert a != context.state_dir(spark, "models/m", "/data/b", out_dir)


def test_path_and_uri_share_a_folder(spark, out_dir):
    assert context.source_key("/data/a") == context.source_key("file:///data/a/")
