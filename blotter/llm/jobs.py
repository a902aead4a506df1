"""The operators applied to whole tables: each job takes (spark, folder of the tables)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.decontamination import find_contamination
from blotter.llm.fill_in_middle import fill_in_middle, restored_text
from blotter.llm.mixing import mix_sources
from blotter.llm.near_duplicates import near_duplicates
from blotter.llm.quality_ranking import fit_ranking, rank_quality
from blotter.llm.repetition import repetition_coverage
from blotter.llm.secrets import BASE_KINDS, find_secrets
from blotter.llm.shared_passages import remove_shared_passages
from blotter.llm.simhash import group_fingerprints, with_fingerprints
from blotter.llm.token_counts import count_tokens
from blotter.llm.toxicity import ToxicWords, fit_toxicity, score_toxicity
from blotter.llm.web_archive import find_captures, read_captures, write_archive
from blotter.plans.context import state_dir
from blotter.sources.lineage import checkpoint
from blotter.sources.tables import read_table


def _texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents").select("doc_id", "text")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    found = find_contamination(_texts(spark, source_dir), read_table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("found_items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("found_items", ","), 256).alias("items_sha256"), "contaminated")


def page_archive(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive all pages in a new folder, then look up every URL and read the records back."""
    pages = read_table(spark, source_dir, "pages")
    folder = f"{state_dir(spark, 'page_archive', source_dir, out_dir)}/{uuid.uuid4().hex}"
    write_archive(pages, folder)
    return read_captures(find_captures(pages, folder), folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and the one that stays of each."""
    return near_duplicates(_texts(spark, source_dir)).select("doc_id", "n_shingles", "component_id", "kept")


def shared_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier one holds."""
    return remove_shared_passages(_texts(spark, source_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repetition_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents repeat themselves too much to read as prose."""
    return repetition_coverage(_texts(spark, source_dir)).drop("text")


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Tokens of each document, by default for the byte-level vocabulary in the folder TOKENIZER_DIR."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(_texts(spark, source_dir), path).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix with weights 1, 2 and 3 for the sources in turn takes of each document."""
    return mix_sources(read_table(spark, source_dir, "documents").select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", "taken")


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Likely credentials in each document."""
    found = find_secrets(_texts(spark, source_dir))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind_no"] < len(BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(joined(known), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def _held_out(parts: int, held: int) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == held, F.lit(False))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of each document; a quarter of the labels is held out of the fit."""
    docs = _texts(spark, source_dir)
    labels = read_table(spark, source_dir, "labels").select("doc_id", "quality").where(~_held_out(4, 2))
    ranking = fit_ranking(docs, labels)
    return rank_quality(docs, ranking).select("doc_id", _held_out(4, 2).alias("held_out"), "score", "predicted")


def toxicity_model(spark: SparkSession, source_dir: str) -> ToxicWords:
    """The toxicity model of the tables' labels, a fifth of which is held out."""
    docs = _texts(spark, source_dir).where(~_held_out(5, 0))
    labels = read_table(spark, source_dir, "labels").select("doc_id", "toxic").where(~_held_out(5, 0))
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    return fit_toxicity(docs, labels.where("toxic = 1"), prior)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of each document."""
    return score_toxicity(_texts(spark, source_dir), toxicity_model(spark, source_dir)).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score", "predicted")


def fill_in_middle_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of each document's fill-in-middle text and of the document restored from it."""
    return fill_in_middle(_texts(spark, source_dir)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(), 256).alias("restored_sha256"))


def similar_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash of each document and the group of fingerprints that it belongs to."""
    # Stored, so that the texts are read once.
    prints = checkpoint(with_fingerprints(_texts(spark, source_dir)).drop("text"))
    return group_fingerprints(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
