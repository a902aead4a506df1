"""Daily offence counts per district, and a linear model that forecasts them.

The model reads two tokens per district-day, the district and the ISO date,
each hashed into ``num_features`` slots. It is fitted in two stages inside one
saveable ``pyspark.ml`` pipeline:

1. an unpenalised least-squares fit without intercept on the district
   features, which gives each district its mean daily count (the district
   level);
2. a ridge fit without intercept on the date features against the residual.

One joint fit would let a constant move freely between district and date
weights, so what an unseen date gets would depend on the solver; fitting the
district first pins the level, and the penalty keeps a future date that shares
a hash slot with some past day from inheriting that day's residual.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import truncate_prediction

# Token that stands for a missing district, so NULL-district rows form their own level.
NULL_DISTRICT_TOKEN = "<no district>"


def daily_district_counts(df: DataFrame) -> DataFrame:
    """(district, incident_date, n): rows per district and day; missing days are absent."""
    return (df.where(F.col("incident_date").isNotNull())
              .groupBy("district", "incident_date")
              .agg(F.count(F.lit(1)).alias("n")))


def split_by_year(daily: DataFrame, first_validation_year: int = 2014,
                  date_col: str = "incident_date") -> DataFrame:
    """Adds ``split``: 'train' before ``first_validation_year``, else 'validation'."""
    return daily.withColumn(
        "split",
        F.when(F.year(date_col) < F.lit(first_validation_year), F.lit("train")).otherwise(F.lit("validation")))


def model_inputs(rows: DataFrame, date_col: str = "incident_date", label: str | None = "n") -> DataFrame:
    """Adds the token arrays and the double ``label`` the pipeline reads.

    Scoring rows have no label; they get a NULL one so the residual stage can
    run unchanged.
    """
    lab = F.col(label).cast("double") if label else F.lit(None).cast("double")
    return rows.withColumns({
        "district_tokens": F.array(F.coalesce(F.col("district"), F.lit(NULL_DISTRICT_TOKEN))),
        "date_tokens": F.array(F.date_format(F.col(date_col), "yyyy-MM-dd")),
        "label": lab,
    })


def count_pipeline(num_features: int = 5000, reg_param: float = 0.2, max_iter: int = 150,
                   date_effect: bool = True):
    """The unfitted two-stage pipeline; its output column is ``prediction``."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import HashingTF, SQLTransformer
    from pyspark.ml.regression import LinearRegression

    stages = [
        HashingTF(inputCol="district_tokens", outputCol="district_features", numFeatures=num_features),
        LinearRegression(featuresCol="district_features", labelCol="label",
                         predictionCol="district_level", fitIntercept=False,
                         standardization=False, regParam=0.0, maxIter=max_iter),
    ]
    if date_effect:
        stages += [
            HashingTF(inputCol="date_tokens", outputCol="date_features", numFeatures=num_features),
            SQLTransformer(statement="SELECT *, label - district_level AS residual FROM __THIS__"),
            LinearRegression(featuresCol="date_features", labelCol="residual",
                             predictionCol="date_effect", fitIntercept=False,
                             standardization=False, regParam=reg_param, maxIter=max_iter),
            SQLTransformer(statement="SELECT *, district_level + date_effect AS prediction FROM __THIS__"),
        ]
    else:
        stages.append(SQLTransformer(statement="SELECT *, district_level AS prediction FROM __THIS__"))
    return Pipeline(stages=stages)


def fit_count_model(train: DataFrame, num_features: int = 5000, reg_param: float = 0.2,
                    max_iter: int = 150, date_effect: bool = True):
    """Fit the pipeline on (district, incident_date, n) training rows; None without any."""
    if train.isEmpty():
        return None
    # Where no district's counts vary, there is no effect of the date to fit.
    spread = train.groupBy("district").agg(F.min("n").alias("low"), F.max("n").alias("high")).where("low < high")
    date_effect = date_effect and not spread.isEmpty()
    return count_pipeline(num_features, reg_param, max_iter, date_effect).fit(model_inputs(train))


def save_model(model, path: str) -> None:
    """Save a fitted pipeline to the new folder ``path``."""
    model.save(path)


def load_model(path: str):
    """Load a pipeline saved by ``save_model``."""
    from pyspark.ml import PipelineModel

    return PipelineModel.load(path)


def score(model, rows: DataFrame, date_col: str = "incident_date", label: str | None = "n") -> DataFrame:
    """``rows`` with the model's untruncated ``prediction`` added, NULL if there is no model."""
    if model is None:
        return rows.withColumn("prediction", F.lit(None).cast("double"))
    scored = model.transform(model_inputs(rows, date_col, label))
    return scored.select(*rows.columns, "prediction")


def within(tolerance: int, label: str = "n") -> F.Column:
    """True when the truncated prediction lies within ``tolerance`` of the label."""
    return F.abs(F.col(label) - truncate_prediction("prediction")) <= F.lit(tolerance)


def tolerance_accuracy(scored: DataFrame, by=("split",), tolerance: int = 3) -> DataFrame:
    """(by..., n, hits, pct): share of rows whose truncated prediction is within tolerance."""
    return (scored.groupBy(*by)
                  .agg(F.count(F.lit(1)).alias("n"), F.count_if(within(tolerance)).alias("hits"))
                  .select(*by, "n", "hits", (F.col("hits") / F.col("n") * 100).alias("pct")))


def district_level_predictions(split_rows: DataFrame) -> DataFrame:
    """``split_rows`` with ``prediction`` = the district's mean 'train' count (NULL if none).

    A window over the district replaces a join back to a grouped mean; NULL
    districts form one window partition, as they form one level.
    """
    train_n = F.when(F.col("split") == F.lit("train"), F.col("n"))
    return split_rows.withColumn("prediction", F.avg(train_n).over(Window.partitionBy("district")))


def district_level_accuracy(split_rows: DataFrame, tolerance: int = 3) -> DataFrame:
    """Accuracy per split of predicting each district's mean training count."""
    return tolerance_accuracy(district_level_predictions(split_rows), ("split",), tolerance)


def forecast_grid(df: DataFrame, start: dt.date = dt.date(2017, 1, 1), days: int = 30) -> DataFrame:
    """Every non-NULL district with each date from ``start`` to ``start + days - 1``."""
    first = F.lit(start).cast("date")
    return (df.where(F.col("district").isNotNull())
              .select("district").distinct()
              .select("district",
                      F.explode(F.sequence(first, F.date_add(first, days - 1))).alias("forecast_date")))


def forecast_counts(model, grid: DataFrame) -> DataFrame:
    """(district, forecast_date, predicted): predictions truncated toward zero."""
    scored = score(model, grid, "forecast_date", None)
    return scored.select("district", "forecast_date", truncate_prediction("prediction").alias("predicted"))


def alarming_district(model, grid: DataFrame) -> DataFrame:
    """(forecast_date, district): the highest untruncated prediction per date, ties by name."""
    scored = score(model, grid, "forecast_date", None)
    w = Window.partitionBy("forecast_date").orderBy(F.desc("prediction"), F.asc("district"))
    return (scored.where(F.col("prediction").isNotNull()).withColumn("_r", F.row_number().over(w))
                  .where(F.col("_r") == 1)
                  .select("forecast_date", "district"))


def district_level_forecast(split_rows: DataFrame, grid: DataFrame) -> DataFrame:
    """(district, forecast_date, predicted): each district's mean training count, truncated."""
    means = (split_rows.where(F.col("split") == F.lit("train"))
                       .groupBy("district").agg(F.avg("n").alias("_m")))
    return (grid.join(means, "district", "left")
                .select("district", "forecast_date", truncate_prediction("_m").alias("predicted")))


def lookup_forecasts(requests: DataFrame, counts: DataFrame, alarming: DataFrame) -> DataFrame:
    """Answer forecast-page requests in bulk; a miss gives NULL, no request is dropped.

    A 'count' request matches a forecast row on its district exactly as typed
    and its date; an 'alarming' request matches the alarming district of its
    date. The date text is read as MM/dd/yyyy.
    """
    text = F.col("date_text")
    req = requests.select(
        "request_id", "kind", "district",
        F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(text, "MM/dd/yyyy"))
         .alias("forecast_date"))
    c = counts.select(F.col("district").alias("_cd"), F.col("forecast_date").alias("_cdate"), "predicted")
    a = alarming.select(F.col("forecast_date").alias("_adate"), F.col("district").alias("alarming_district"))
    is_count = F.col("kind") == F.lit("count")
    is_alarm = F.col("kind") == F.lit("alarming")
    joined = (req.join(c, is_count & (F.col("district") == F.col("_cd"))
                       & (F.col("forecast_date") == F.col("_cdate")), "left")
                 .join(a, is_alarm & (F.col("forecast_date") == F.col("_adate")), "left"))
    return joined.select("request_id", "kind", "forecast_date", "predicted", "alarming_district")
