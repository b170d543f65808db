"""Race analytics over the loaded fact tables: laps, pit stops, qualifying.

Loaded state at ``as_of`` (default: the latest delivery) keeps, for each race,
the rows of the latest delivery holding it.  Per-race answers (fastest lap,
quantiles) are computed with aggregates that combine inside each task before
the shuffle, so a race with a huge share of the laps never lands whole in one
task; a per-race aggregate is then joined back where rows must be returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.deliveries import DeliveryLog, newest_delivery
from paddock.staging import staged

# Rank error bound of the approximate quantiles is 1/QUANTILE_ACCURACY of the
# race's lap count.
QUANTILE_ACCURACY = 10_000


def fastest_laps(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The fastest lap of each race: who set it and on which lap (ties give several rows)."""
    laps = DeliveryLog(spark, root).conformed("lap_times", as_of)
    best = newest_delivery(laps.groupBy("race_id", "file_date").agg(F.min("milliseconds").alias("milliseconds")))
    return (laps.join(staged(best, "fastest-times"), ["race_id", "file_date", "milliseconds"], "left_semi")
            .groupBy("race_id", "driver_id", "lap")
            .agg(F.min("milliseconds").alias("milliseconds"), F.min("time").alias("time")))


def pit_stop_summary(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per race and driver: stops, total and longest stop time, first stop lap.

    Exact repeat rows count once.
    """
    stops = DeliveryLog(spark, root).loaded("pit_stops", as_of).select(
        "race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds", "file_date",
    ).distinct()
    return stops.groupBy("race_id", "driver_id").agg(
        F.count_distinct("stop").alias("stops"),
        F.sum("milliseconds").cast("bigint").alias("total_ms"),
        F.max("milliseconds").alias("longest_ms"),
        F.min("lap").alias("first_lap"),
    )


def laps_led(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per race and driver, the distinct laps completed in first place."""
    led = F.when(F.col("position") == 1, F.col("lap"))
    drivers = DeliveryLog(spark, root).conformed("lap_times", as_of).groupBy(
        "race_id", "driver_id", "file_date").agg(
        F.count_distinct(led).alias("laps_led"), F.min(led).alias("first_led"),
        F.count_if(F.col("position") == 1).alias("rows_led"))
    return newest_delivery(drivers).filter("rows_led > 0").select(
        "race_id", "driver_id", "laps_led", "first_led")


def lap_time_quantiles(spark: SparkSession, root: str, as_of: str | None = None,
                       accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact lap count and approximate median and 90th-percentile lap time per race."""
    races = DeliveryLog(spark, root).conformed("lap_times", as_of).groupBy("race_id", "file_date").agg(
        F.count("milliseconds").alias("laps"),
        F.percentile_approx("milliseconds", 0.5, accuracy).alias("p50"),
        F.percentile_approx("milliseconds", 0.9, accuracy).alias("p90"),
    )
    return newest_delivery(races).filter("laps > 0").drop("file_date")


def qualifying_to_finish(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Each loaded race entry's qualifying place against its finishing order.

    Exact repeat rows count once on both sides; several qualifying rows for an
    entry give several output rows.
    """
    log = DeliveryLog(spark, root)
    results = log.loaded("results", as_of).drop("data_source", "ingestion_date").distinct()
    qualifying = log.loaded("qualifying", as_of).drop("data_source", "ingestion_date").distinct()
    joined = results.alias("r").join(
        qualifying.alias("q"),
        (F.col("r.race_id") == F.col("q.race_id")) & (F.col("r.driver_id") == F.col("q.driver_id")),
    )
    return joined.select(
        F.col("r.race_id").alias("race_id"),
        F.col("r.driver_id").alias("driver_id"),
        F.col("q.position").alias("qualifying_position"),
        F.col("r.grid").alias("grid"),
        F.col("r.position_order").alias("position_order"),
        (F.col("q.position") - F.col("r.position_order")).alias("places_gained"),
    )


def undelivered_races(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Calendar races of the ``as_of`` snapshot without any loaded results."""
    log = DeliveryLog(spark, root)
    loaded = log.conformed("results", as_of).select("race_id")
    races = log.snapshot("races", as_of)
    return races.join(loaded, "race_id", "left_anti").select(
        "race_id", "race_year", "round", "name", "date")


# Reference SQL (DuckDB, over the delivery logs) for the default reports.
def _loaded(table: str) -> str:
    return (f"(SELECT t.* FROM {table} t JOIN (SELECT raceId, max(file_date) AS latest "
            f"FROM {table} GROUP BY raceId) l ON t.raceId IS NOT DISTINCT FROM l.raceId "
            "AND t.file_date = l.latest)")


FASTEST_LAPS_SQL = f"""
WITH laps AS (SELECT DISTINCT * FROM {_loaded('lap_times')} WHERE milliseconds IS NOT NULL),
best AS (SELECT raceId, min(milliseconds) AS ms FROM laps GROUP BY raceId)
SELECT l.raceId AS race_id, l.driverId AS driver_id, l.lap, min(l.milliseconds) AS milliseconds,
       min(l.time) AS time
FROM laps l JOIN best b ON l.raceId = b.raceId AND l.milliseconds = b.ms
GROUP BY l.raceId, l.driverId, l.lap
"""

PIT_STOP_SUMMARY_SQL = f"""
SELECT raceId AS race_id, driverId AS driver_id, CAST(count(DISTINCT stop) AS BIGINT) AS stops,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms, max(milliseconds) AS longest_ms,
       min(lap) AS first_lap
FROM (SELECT DISTINCT * FROM {_loaded('pit_stops')})
GROUP BY raceId, driverId
"""

LAPS_LED_SQL = f"""
SELECT raceId AS race_id, driverId AS driver_id, CAST(count(DISTINCT lap) AS BIGINT) AS laps_led,
       min(lap) AS first_led
FROM {_loaded('lap_times')} WHERE position = 1
GROUP BY raceId, driverId
"""

QUALIFYING_TO_FINISH_SQL = f"""
SELECT r.raceId AS race_id, r.driverId AS driver_id, q.position AS qualifying_position, r.grid,
       r.positionOrder AS position_order, q.position - r.positionOrder AS places_gained
FROM (SELECT DISTINCT * FROM {_loaded('results')}) r
JOIN (SELECT DISTINCT * FROM {_loaded('qualifying')}) q
  ON r.raceId = q.raceId AND r.driverId = q.driverId
"""

UNDELIVERED_RACES_SQL = """
SELECT raceId AS race_id, year AS race_year, round, name, date
FROM races
WHERE file_date = (SELECT max(file_date) FROM races)
  AND (raceId IS NULL OR raceId NOT IN (SELECT raceId FROM results WHERE raceId IS NOT NULL))
"""


def pit_stop_efficiency(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Number and median milliseconds of pit stops per season and team name.

    A stop belongs to the team that the loaded results enter its driver for in that
    race, and counts once per team however often either is repeated.
    """
    log = DeliveryLog(spark, root)
    stops = log.loaded("pit_stops", as_of).groupBy("race_id", "driver_id", "stop").agg(
        F.min("milliseconds").alias("milliseconds"))
    races = log.snapshot("races", as_of).select("race_id", "race_year")
    teams = log.snapshot("constructors", as_of).select("constructor_id", F.col("name").alias("team"))
    entries = (log.loaded("results", as_of).select("race_id", "driver_id", "constructor_id")
               .join(races, "race_id").join(teams, "constructor_id")
               .select("race_id", "driver_id", "race_year", "team").distinct())
    return stops.join(entries, ["race_id", "driver_id"]).groupBy("race_year", "team").agg(
        F.count("*").alias("stops"), F.median("milliseconds").alias("median_ms"))


PIT_STOP_EFFICIENCY_SQL = """
WITH stops AS (
    SELECT raceId, driverId, stop, min(milliseconds) AS ms FROM pit_stops p
    WHERE file_date = (SELECT max(file_date) FROM pit_stops q WHERE q.raceId = p.raceId)
    GROUP BY ALL),
entries AS (
    SELECT DISTINCT r.raceId, r.driverId, a.year AS race_year, c.name AS team
    FROM results r
    JOIN races a ON a.raceId = r.raceId AND a.file_date = (SELECT max(file_date) FROM races)
    JOIN constructors c ON c.constructorId = r.constructorId
        AND c.file_date = (SELECT max(file_date) FROM constructors)
    WHERE r.file_date = (SELECT max(file_date) FROM results q WHERE q.raceId = r.raceId))
SELECT race_year, team, count(*) AS stops, median(ms) AS median_ms
FROM stops JOIN entries USING (raceId, driverId) GROUP BY ALL
"""
