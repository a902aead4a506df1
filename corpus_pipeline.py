"""Preparing a document corpus for training, stage by stage.

Each stage takes (spark, docs, folder of the tables). Its result is written as
Parquet and read again as the next stage's documents, so a later stage never
repeats the work of an earlier one and a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.decontamination import find_contamination
from blotter.llm.jobs import toxicity_model
from blotter.llm.mixing import WORD, mix_sources
from blotter.llm.near_duplicates import drop_near_duplicates
from blotter.llm.secrets import redact_secrets
from blotter.llm.toxicity import score_toxicity
from blotter.plans.context import state_dir
from blotter.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model calls clean."""
    scored = score_toxicity(docs, toxicity_model(spark, source_dir))
    return scored.where("predicted = 0").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    found = find_contamination(docs, read_table(spark, source_dir, "benchmark"))
    return found.where("not contaminated").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with credentials masked and their lengths brought up to date."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The mix itself: a row for each time a document is taken, ``taken`` being the words of that row.

    A document taken in part has its first words only.
    """
    mixed = mix_sources(docs).where("taken > 0")
    left = F.col("taken") - F.col("_earlier") * F.col("size")
    first_words = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), 1,
                                       F.col("taken").cast("int")), "")
    return (mixed.withColumn("_earlier", F.explode(F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")) - 1)))
            .withColumn("taken", F.least("size", left))
            .withColumn("text", F.when(F.col("taken") < F.col("size"), first_words).otherwise(F.col("text")))
            .withColumn("n_chars", F.length("text").cast("bigint"))
            .select(mixed.columns))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all stages to the table of documents and return the last one's result."""
    folder = f"{state_dir(spark, 'corpus_pipeline', source_dir, out_dir)}/{uuid.uuid4().hex}"
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
