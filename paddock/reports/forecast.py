"""Forecasts of podium places from what is known before the start of a race."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.sources.deliveries import DeliveryLog
from paddock.staging import staged

#: Starts of average success that every driver and team is credited with, so that newcomers are not judged by one race.
PRIOR_STARTS = 10
#: Places on the grid from which all starters count alike.
LAST_GRID = 20
#: Chances stay this far from 0 and 1.
LEAST_CHANCE = 1e-6


def podium_forecast(spark: SparkSession, root: str, as_of: str | None = None,
                    seasons: tuple[int, int] = (2011, 2020)) -> DataFrame:
    """Chance of every starter of some seasons to finish in the top three.

    A logistic regression learns from all earlier seasons.  It sees the place on the
    grid, and the shares of podiums of driver and team over races on earlier dates, all
    of them and those of the last year.
    """
    log = DeliveryLog(spark, root)
    calendar = log.snapshot("races", as_of).select("race_id", "race_year", F.col("date").alias("race_date")).distinct()
    results = log.loaded("results", as_of).select(
        "race_id", "result_id", "driver_id", "constructor_id", "grid",
        F.coalesce(F.col("position").between(1, 3), F.lit(False)).cast("double").alias("podium")).distinct()
    starts = staged(results.join(calendar, "race_id").filter(F.col("race_year") <= seasons[1]), "starts")
    average = starts.filter(F.col("race_year") < seasons[0]).agg(F.avg("podium")).first()[0]
    if average is None:
        raise ValueError(f"no season before {seasons[0]} to learn from")

    rows, records = starts, []
    for key in ("driver_id", "constructor_id"):
        rows = rows.join(podium_shares(starts, key, average), [key, "race_date"])
        records += [f"{key}_ever", f"{key}_lately"]
    # Starters from the pit lane have grid 0 and are last.
    place = F.when(F.col("grid").between(1, LAST_GRID), F.col("grid")).otherwise(LAST_GRID)
    rows = rows.withColumn("grid_place", place.cast("double")).withColumn("front", F.log("grid_place")).withColumn(
        "first_row", (F.col("grid_place") <= 2).cast("double"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["grid_place", "front", "first_row", *records], outputCol="features"),
        LogisticRegression(labelCol="podium", regParam=1e-4),
    ]).fit(rows.filter(F.col("race_year") < seasons[0]))
    chance = F.least(F.greatest(vector_to_array("probability")[1], F.lit(LEAST_CHANCE)), F.lit(1 - LEAST_CHANCE))
    return model.transform(rows.filter(F.col("race_year") >= seasons[0])).select(
        "race_id", "result_id", "driver_id", "race_year", chance.alias("podium_chance"))


def podium_shares(starts: DataFrame, key: str, average: float) -> DataFrame:
    """Logits of a driver's or team's share of podiums before each of their race days.

    Days are summed up first: a window then holds a row per race day.
    """
    days = starts.groupBy(key, "race_date").agg(F.count("*").alias("starts"), F.sum("podium").alias("podiums"))
    day = Window.partitionBy(key).orderBy(F.unix_date("race_date"))
    for name, window in (("ever", day.rangeBetween(Window.unboundedPreceding, -1)), ("lately", day.rangeBetween(-365, -1))):
        before = lambda column: F.coalesce(F.sum(column).over(window), F.lit(0))
        share = (before("podiums") + PRIOR_STARTS * average) / (before("starts") + PRIOR_STARTS)
        days = days.withColumn(f"{key}_{name}", F.log(share / (1 - share)))
    return days.drop("starts", "podiums")
