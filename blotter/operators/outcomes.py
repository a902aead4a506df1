"""How long offences stay open, from the outcomes recorded for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.merging import usable_updates
from blotter.schema import UNRESOLVED


def _offences(df: DataFrame, column: str) -> DataFrame:
    """Each dated offence with a value in ``column`` once; its copies are alike."""
    return df.where(F.col(column).isNotNull() & F.col("incident_date").isNotNull()).select(
        "offence_id", column, "incident_date").dropDuplicates(["offence_id"])


def open_case_backlog(df: DataFrame, updates: DataFrame) -> DataFrame:
    """(district, month_end, reported, open): offences of the month, and those without an outcome at its end.

    An offence can close and open again; the last entry up to a month's end
    decides. Only what changes from one month to the next is counted, so an offence that
    stays open for years costs no more than one that is closed at once.
    """
    month = F.last_day("incident_date")
    offences = _offences(df, "district").withColumn("month_end", month)
    last = F.max_by(F.col("outcome") == UNRESOLVED, F.struct("recorded_at", "update_id")).alias("open")
    recorded = (usable_updates(updates).groupBy("offence_id", F.last_day(F.to_date("recorded_at")).alias("recorded")).agg(last))
    # Outcomes from before the offence's date take effect with it. Without any, it is open.
    states = (offences.join(recorded, "offence_id")
              .select("offence_id", "district", F.greatest("month_end", "recorded").alias("month_end"), "recorded", "open")
              .union(offences.select("offence_id", "district", "month_end", F.lit(None).cast("date"), F.lit(True)))
              .groupBy("offence_id", "district", "month_end").agg(F.max_by("open", F.struct("recorded")).alias("open")))
    before = F.lag("open", 1, False).over(Window.partitionBy("offence_id").orderBy("month_end"))
    moved = (states.withColumn("change", F.col("open").cast("int") - before.cast("int"))
             .groupBy("district", "month_end").agg(F.sum("change").alias("change")))
    reported = offences.groupBy("district", "month_end").agg(F.count(F.lit(1)).alias("reported"))
    first, last = offences.agg(F.trunc(F.min("month_end"), "month"), F.trunc(F.max("month_end"), "month")).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    grid = reported.select("district").distinct().select("district", F.explode(months).alias("month_end"))
    grid = grid.withColumn("month_end", F.last_day("month_end"))
    so_far = Window.partitionBy("district").orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(reported, ["district", "month_end"], "left").join(moved, ["district", "month_end"], "left")
            .select("district", "month_end", F.coalesce("reported", F.lit(0)).alias("reported"),
                    F.coalesce(F.sum("change").over(so_far), F.lit(0)).alias("open")))


def resolution_time_curves(df: DataFrame, updates: DataFrame) -> DataFrame:
    """(category, days, at_risk, resolved, open_share): the share of offences still open after so many days.

    The Kaplan-Meier estimate: offences that are still open count for as long as
    they have been watched. A first outcome counts, whether or not the case opens again.
    """
    solved = (usable_updates(updates).where(F.col("outcome") != UNRESOLVED).groupBy("offence_id")
              .agg(F.to_date(F.min("recorded_at")).alias("solved")))
    watched = F.lit(updates.agg(F.to_date(F.max("recorded_at"))).first()[0]).cast("date")
    days = F.greatest(F.datediff(F.coalesce("solved", watched), "incident_date"), F.lit(0))
    by_day = (_offences(df, "category").join(solved, "offence_id", "left")
              .groupBy("category", days.alias("days")).agg(F.count(F.lit(1)).alias("n"), F.count("solved").alias("resolved")))
    rest = Window.partitionBy("category").orderBy(F.desc("days"))
    so_far = Window.partitionBy("category").orderBy("days")
    return (by_day.withColumn("at_risk", F.sum("n").over(rest)).where("resolved > 0")
            .withColumn("open_share", F.product(1 - F.col("resolved") / F.col("at_risk")).over(so_far))
            .select("category", "days", "at_risk", "resolved", "open_share"))
