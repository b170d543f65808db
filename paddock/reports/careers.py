"""Career summaries: what each driver achieved across all loaded races, and the
constructors' champions of each season.

A career is read from the loaded results at ``as_of`` (per race, its latest
delivery), with exact repeat rows counted once.  Names and seasons come from
that day's driver and race snapshots; a driver missing from the snapshot still
gets a row, with a NULL name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans import presentation as P
from paddock.reports.results import RACE_RESULTS_AS_OF_SQL, race_results_as_of
from paddock.sources.deliveries import DeliveryLog

CAREER_COLUMNS = ["driver_id", "driver_name", "seasons", "starts", "wins", "podiums",
                  "total_points", "first_season", "last_season"]


def driver_career(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per driver id: seasons, starts, wins, podiums, points and the first and last season.

    Starts, wins and podiums count distinct races; the snapshots are reduced to
    one row per id first, so repeated snapshot rows do not multiply entries.
    """
    log = DeliveryLog(spark, root)
    entries = (log.loaded("results", as_of)
               .select("race_id", "driver_id", "constructor_id", "grid", "position",
                       "position_order", "points", "laps", "time", "milliseconds",
                       "file_date", "result_id")
               .distinct())
    names = log.snapshot("drivers", as_of).groupBy("driver_id").agg(
        F.min("name").alias("driver_name"))
    seasons = log.snapshot("races", as_of).groupBy("race_id").agg(
        F.min("race_year").alias("race_year"))
    ever = lambda condition: F.coalesce(F.max(condition), F.lit(False)).cast("int")
    races = entries.groupBy("driver_id", "race_id").agg(
        ever(F.col("position") == 1).alias("won"), ever(F.col("position") <= 3).alias("podium"),
        F.sum("points").alias("points"))
    career = races.join(seasons, "race_id", "left").groupBy("driver_id").agg(
        F.count_distinct("race_year").alias("seasons"),
        F.count("race_id").alias("starts"),
        F.sum("won").alias("wins"),
        F.sum("podium").alias("podiums"),
        F.sum("points").alias("total_points"),
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"),
    )
    return career.join(names, "driver_id", "left").select(*CAREER_COLUMNS)


def constructor_champions(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Constructor standings rows ranked first in their season, ties included."""
    standings = P.constructor_standings(race_results_as_of(DeliveryLog(spark, root), as_of))
    return standings.filter(F.col("rank") == 1).select("race_year", "team", "total_points", "wins")


# Reference SQL (DuckDB, over the delivery logs) for the default reports.
DRIVER_CAREER_SQL = """
WITH loaded AS (
    SELECT DISTINCT r.raceId, r.driverId, r.constructorId, r.grid, r.position, r.positionOrder,
           r.points, r.laps, r.time, r.milliseconds, r.file_date, r.resultId
    FROM results r
    JOIN (SELECT raceId, max(file_date) AS latest FROM results GROUP BY raceId) l
      ON r.raceId IS NOT DISTINCT FROM l.raceId AND r.file_date = l.latest
),
names AS (
    SELECT driverId, min(struct_extract(name, 'forename') || ' ' || struct_extract(name, 'surname'))
               AS driver_name
    FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers) GROUP BY driverId
),
seasons AS (
    SELECT raceId, min(year) AS race_year
    FROM races WHERE file_date = (SELECT max(file_date) FROM races) GROUP BY raceId
)
SELECT c.driverId AS driver_id, n.driver_name, c.seasons, c.starts, c.wins, c.podiums,
       c.total_points, c.first_season, c.last_season
FROM (
    SELECT l.driverId, CAST(count(DISTINCT s.race_year) AS BIGINT) AS seasons,
           CAST(count(DISTINCT l.raceId) AS BIGINT) AS starts,
           CAST(count(DISTINCT CASE WHEN l.position = 1 THEN l.raceId END) AS BIGINT) AS wins,
           CAST(count(DISTINCT CASE WHEN l.position <= 3 THEN l.raceId END) AS BIGINT) AS podiums,
           CAST(sum(l.points) AS DOUBLE) AS total_points,
           min(s.race_year) AS first_season, max(s.race_year) AS last_season
    FROM loaded l LEFT JOIN seasons s ON s.raceId = l.raceId
    GROUP BY l.driverId
) c
LEFT JOIN names n ON n.driverId = c.driverId
"""

CONSTRUCTOR_CHAMPIONS_SQL = RACE_RESULTS_AS_OF_SQL + """
SELECT race_year, team, total_points, wins FROM (
    SELECT race_year, team, CAST(sum(points) AS DOUBLE) AS total_points,
           CAST(count(CASE WHEN position = 1 THEN 1 END) AS BIGINT) AS wins,
           rank() OVER (PARTITION BY race_year
                        ORDER BY sum(points) DESC NULLS LAST,
                                 count(CASE WHEN position = 1 THEN 1 END) DESC) AS rk
    FROM race_results GROUP BY race_year, team
) WHERE rk = 1
"""
