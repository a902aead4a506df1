"""How likely an offence is to be resolved, from what is known when it is reported.

The model is a logistic regression on category, district, hour and weekday, each
as separate values. It is fitted on the counts of their combinations, whose
number does not grow with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.schema import UNRESOLVED

KNOWN_AT_REPORT = ("category", "district", "hour", "day_of_week")


def resolution_rows(df: DataFrame, first_validation_year: int = 2014) -> DataFrame:
    """Each offence with a year and an outcome once: its features as text, ``resolved`` and ``split``."""
    known = df.where(F.col("year").isNotNull() & F.col("resolution").isNotNull()).dropDuplicates(["offence_id"])
    return known.select(
        "offence_id",
        F.when(F.col("year") < first_validation_year, F.lit("train")).otherwise(F.lit("validation")).alias("split"),
        (F.col("resolution") != F.lit(UNRESOLVED)).alias("resolved"),
        *[F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("missing")).alias(c) for c in KNOWN_AT_REPORT])


def fit_resolution_model(rows: DataFrame):
    """(model, resolved share) of the 'train' rows; no model unless both outcomes occur, no share without rows."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    counts = (rows.where(F.col("split") == F.lit("train")).groupBy(*KNOWN_AT_REPORT, F.col("resolved").cast("double").alias("label"))
              .agg(F.count(F.lit(1)).cast("double").alias("weight"))).persist()
    try:
        total, resolved = counts.agg(F.sum("weight"), F.sum(F.col("weight") * F.col("label"))).first()
        if not total or resolved in (0, total):
            return None, resolved / total if total else None
        numbers, flags = [c + "_number" for c in KNOWN_AT_REPORT], [c + "_flags" for c in KNOWN_AT_REPORT]
        model = Pipeline(stages=[
            StringIndexer(inputCols=list(KNOWN_AT_REPORT), outputCols=numbers, handleInvalid="keep"),
            OneHotEncoder(inputCols=numbers, outputCols=flags),
            VectorAssembler(inputCols=flags, outputCol="features"),
            LogisticRegression(weightCol="weight", regParam=1e-5, maxIter=100),
        ]).fit(counts)
        return model, resolved / total
    finally:
        counts.unpersist()


def resolution_likelihood(rows: DataFrame, model, share: float | None) -> DataFrame:
    """(offence_id, split, resolved, probability); without a model, every offence gets ``share``."""
    from pyspark.ml.functions import vector_to_array

    if model is None:
        return rows.select("offence_id", "split", "resolved", F.lit(share).cast("double").alias("probability"))
    return model.transform(rows).select("offence_id", "split", "resolved",
                                        vector_to_array("probability")[1].alias("probability"))
