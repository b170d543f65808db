"""Seasons summed up: a cube of points, and distinct drivers of any range of seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.lake import Lake
from paddock.reports.results import RACE_RESULTS_AS_OF_SQL, race_results_as_of
from paddock.sinks.tables import drop_partitions, overwrite_partitions
from paddock.sources.deliveries import DeliveryLog, newest_delivery
from paddock.staging import staged

CUBE = {"race_year": "by_year", "team": "by_team", "driver_nationality": "by_nationality"}
#: Registers of a season's summary, as a power of two; 4096 keep the error near 1.6%.
SKETCH_BITS = 12


def points_cube(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Points, wins and entries by season, team and driver nationality, with all subtotals.

    ``by_year``, ``by_team`` and ``by_nationality`` tell which of them a row is grouped
    by, and so a stored NULL from a subtotal.  Rows are summed up by all three first, so
    only those sums are repeated for the eight groupings.
    """
    sums = race_results_as_of(DeliveryLog(spark, root), as_of).groupBy(*CUBE).agg(
        F.sum("points").alias("total_points"), F.count_if(F.col("position") == 1).alias("wins"),
        F.count("*").alias("entries"))
    return sums.cube(*CUBE).agg(
        *((F.grouping(column) == 0).alias(flag) for column, flag in CUBE.items()),
        *(F.sum(name).alias(name) for name in ("total_points", "wins", "entries")))


def refresh_driver_summaries(spark: SparkSession, table: str, results: DataFrame, seasons: list[int]) -> None:
    """Renew the stored summaries of some seasons.

    ``results`` has ``race_year`` and ``driver_id`` of all results loaded.  A summary is
    a sketch of a season's distinct drivers of a few kilobytes, whatever the season's size.
    """
    summaries = results.filter(F.col("race_year").isin(seasons)).groupBy("race_year").agg(
        F.hll_sketch_agg("driver_id", F.lit(SKETCH_BITS)).alias("drivers"))
    summaries = staged(summaries.select("drivers", "race_year"), "driver-summaries")
    overwrite_partitions(spark, summaries, table, ["race_year"])
    filled = {row.race_year for row in summaries.select("race_year").collect()}
    drop_partitions(spark, table, [{"race_year": year} for year in {*seasons} - filled])


def distinct_drivers(summaries: DataFrame) -> DataFrame:
    """Distinct drivers of every range of seasons, from the stored summaries alone.

    Each range extends the one that ends a season earlier, so no summary is merged anew.
    """
    # One row per season, so a window over all of them is small.
    years = F.collect_list("race_year").over(Window.orderBy("race_year"))
    ranges = summaries.withColumn("years", years).withColumn("from_year", F.explode("years"))
    so_far = Window.partitionBy("from_year").orderBy("race_year")
    return ranges.select("from_year", F.col("race_year").alias("to_year"),
                         F.hll_sketch_estimate(F.hll_union_agg("drivers").over(so_far)).alias("drivers"))


def distinct_drivers_by_period(spark: SparkSession, root: str, as_of: str | None = None,
                               lake: Lake | None = None) -> DataFrame:
    """Replay deliveries, renewing the summaries of the seasons each touches; then answer every range.

    A delivery touches the seasons of its races, and both seasons of a race that the
    calendar moves.
    """
    log, lake = DeliveryLog(spark, root), lake or Lake.fresh(spark, "summaries")
    table = f"{lake.presentation}.season_drivers"
    entries = staged(log.conformed("results", as_of).select("race_id", "file_date", "driver_id").distinct(), "entries")
    delivered = entries.select("race_id", "file_date").distinct()
    before = None
    for date in log.all_dates(as_of):
        calendar = log.snapshot("races", date).select("race_id", "race_year").distinct()
        loaded = newest_delivery(delivered.filter(F.col("file_date") <= date)).join(calendar, "race_id")
        loaded = staged(loaded, "loaded-races")
        touched = loaded.exceptAll(before).union(before.exceptAll(loaded)) if before else loaded
        seasons = [row.race_year for row in touched.select("race_year").distinct().collect()]
        if seasons:
            refresh_driver_summaries(spark, table, entries.join(loaded, ["race_id", "file_date"]), seasons)
        before = loaded
    return distinct_drivers(spark.table(table))


POINTS_CUBE_SQL = RACE_RESULTS_AS_OF_SQL + """
SELECT race_year, team, driver_nationality, grouping(race_year) = 0 AS by_year, grouping(team) = 0 AS by_team,
       grouping(driver_nationality) = 0 AS by_nationality, CAST(sum(points) AS DOUBLE) AS total_points,
       count(*) FILTER (position = 1) AS wins, count(*) AS entries
FROM race_results GROUP BY CUBE (race_year, team, driver_nationality)
"""

DISTINCT_DRIVERS_SQL = """
WITH entries AS (
    SELECT DISTINCT y.year, t.driverId FROM results t
    JOIN races y ON y.raceId = t.raceId AND y.file_date = (SELECT max(file_date) FROM races)
    WHERE t.file_date = (SELECT max(file_date) FROM results l WHERE l.raceId = t.raceId)),
years AS (SELECT DISTINCT year FROM entries)
SELECT a.year AS from_year, b.year AS to_year, count(DISTINCT e.driverId) AS drivers
FROM years a JOIN years b ON a.year <= b.year JOIN entries e ON e.year BETWEEN a.year AND b.year
GROUP BY ALL
"""
