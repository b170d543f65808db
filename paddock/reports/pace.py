"""How races unfolded: gaps and overtakes lap by lap, pace between pit stops, and team-mates compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.sources.deliveries import DeliveryLog


def race_gaps(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per race, driver and lap: elapsed time and the gap to the quickest driver over as many laps.

    Elapsed time is NULL from a driver's first missing lap on, and so is the gap.
    """
    laps = DeliveryLog(spark, root).loaded("lap_times", as_of).groupBy("race_id", "driver_id", "lap").agg(
        F.min("milliseconds").alias("milliseconds"))
    raced = F.col("lap") >= 1
    so_far = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    complete = raced & (F.count(F.when(raced, F.col("milliseconds"))).over(so_far) == F.col("lap"))
    elapsed = F.when(complete, F.sum(F.when(raced, F.col("milliseconds"))).over(so_far))
    quickest = F.min("elapsed_ms").over(Window.partitionBy("race_id", "lap"))
    return (laps.withColumn("elapsed_ms", elapsed).withColumn("gap_ms", F.col("elapsed_ms") - quickest)
            .drop("milliseconds"))


def overtakes(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per race and driver, how often they passed others and were passed from one lap to the next.

    Two drivers swap places if both have a position on both laps.  Each driver counts
    against the field of their lap, a few dozen drivers at most, in place: no pairs of
    rows are made, and one shuffle by race serves all steps.
    """
    laps = DeliveryLog(spark, root).loaded("lap_times", as_of).select(
        "race_id", "driver_id", "lap", "position").distinct().repartition("race_id")
    of_driver = Window.partitionBy("race_id", "driver_id").orderBy("lap").rangeBetween(-1, -1)
    order = F.struct(F.max("position").over(of_driver).alias("before"), F.col("position").alias("now"))
    field = F.collect_list(F.when(F.col("order.before").isNotNull() & F.col("order.now").isNotNull(), F.col("order")))
    return (
        laps.withColumn("order", order).withColumn("field", field.over(Window.partitionBy("race_id", "lap")))
        .select("race_id", "driver_id",
                F.expr("size(filter(field, o -> o.before < order.before AND o.now > order.now))").alias("made"),
                F.expr("size(filter(field, o -> o.before > order.before AND o.now < order.now))").alias("suffered"))
        .groupBy("race_id", "driver_id").agg(F.sum("made").alias("made"), F.sum("suffered").alias("suffered")))


def with_stints(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Laps of races with stops, numbered by stint from 1; the lap of a stop ends its stint."""
    laps = laps.join(stops.select("race_id").distinct(), "race_id", "left_semi")
    events = laps.withColumn("stopped", F.lit(None).cast("boolean")).unionByName(
        stops.withColumn("stopped", F.lit(True)), allowMissingColumns=True)
    earlier = Window.partitionBy("race_id", "driver_id").orderBy("lap").rangeBetween(Window.unboundedPreceding, -1)
    return (events.withColumn("stint", (F.count("stopped").over(earlier) + 1).cast("int"))
            .filter("stopped IS NULL").drop("stopped"))


def stint_pace(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per race, driver and stint between pit stops: first and last lap, laps, best and median time.

    The lap of a stop ends its stint.  Races without any loaded pit stop are left out.
    """
    log = DeliveryLog(spark, root)
    entry = ["race_id", "driver_id", "lap"]
    stops = log.loaded("pit_stops", as_of).select(*entry).distinct()
    laps = log.loaded("lap_times", as_of).groupBy(*entry).agg(F.min("milliseconds").alias("milliseconds"))
    return with_stints(laps, stops).groupBy("race_id", "driver_id", "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count("*").alias("laps"),
        F.min("milliseconds").alias("best_ms"), F.median("milliseconds").alias("median_ms"))


def teammate_comparison(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per season and two drivers of a team: shared races, and who finished and qualified ahead.

    Drivers are team-mates in a race that they enter for the same constructor.  A team
    enters a handful of drivers in a race, which bounds its pairs.
    """
    log = DeliveryLog(spark, root)
    places = log.loaded("results", as_of).groupBy("race_id", "constructor_id", "driver_id").agg(
        F.min("position_order").alias("finished"))
    qualifying = log.loaded("qualifying", as_of).groupBy("race_id", "driver_id").agg(
        F.min("position").alias("qualified"))
    races = log.snapshot("races", as_of).select("race_id", "race_year").distinct()
    one = places.join(qualifying, ["race_id", "driver_id"], "left")
    two = one.select("race_id", "constructor_id", F.col("driver_id").alias("teammate_id"),
                     F.col("finished").alias("mate_finished"), F.col("qualified").alias("mate_qualified"))
    shared = one.join(two, ["race_id", "constructor_id"]).filter("driver_id < teammate_id").join(races, "race_id")
    ahead = lambda name: F.count_if(F.col(name) < F.col(f"mate_{name}")).alias(f"{name}_ahead")
    behind = lambda name: F.count_if(F.col(name) > F.col(f"mate_{name}")).alias(f"{name}_behind")
    return shared.groupBy("race_year", "constructor_id", "driver_id", "teammate_id").agg(
        F.count("*").alias("races"), ahead("finished"), behind("finished"), ahead("qualified"), behind("qualified"))


# Reference SQL (DuckDB, over the delivery logs) for the default reports.
def _loaded(table: str) -> str:
    return (f"(SELECT DISTINCT t.* FROM {table} t WHERE file_date = "
            f"(SELECT max(file_date) FROM {table} l WHERE l.raceId = t.raceId))")


RACE_GAPS_SQL = f"""
WITH laps AS (SELECT * FROM {_loaded('lap_times')}),
elapsed AS (
    SELECT a.raceId, a.driverId, a.lap,
           CASE WHEN a.lap >= 1 AND count(b.lap) = a.lap THEN CAST(sum(b.milliseconds) AS BIGINT) END AS ms
    FROM laps a LEFT JOIN laps b
      ON b.raceId = a.raceId AND b.driverId = a.driverId AND b.lap BETWEEN 1 AND a.lap
    GROUP BY a.raceId, a.driverId, a.lap)
SELECT raceId AS race_id, driverId AS driver_id, lap, ms AS elapsed_ms,
       ms - min(ms) OVER (PARTITION BY raceId, lap) AS gap_ms
FROM elapsed
"""

STINT_PACE_SQL = f"""
WITH stops AS (SELECT DISTINCT raceId, driverId, lap FROM {_loaded('pit_stops')}),
laps AS (
    SELECT l.*, 1 + (SELECT count(*) FROM stops s WHERE s.raceId = l.raceId AND s.driverId = l.driverId
                                                    AND s.lap < l.lap) AS stint
    FROM {_loaded('lap_times')} l WHERE l.raceId IN (SELECT raceId FROM stops))
SELECT raceId AS race_id, driverId AS driver_id, CAST(stint AS INTEGER) AS stint, min(lap) AS first_lap,
       max(lap) AS last_lap, count(*) AS laps, min(milliseconds) AS best_ms, median(milliseconds) AS median_ms
FROM laps GROUP BY raceId, driverId, stint
"""

TEAMMATE_COMPARISON_SQL = f"""
WITH places AS (
    SELECT r.raceId, r.constructorId, r.driverId, min(r.positionOrder) AS place, min(q.position) AS grid
    FROM {_loaded('results')} r LEFT JOIN {_loaded('qualifying')} q
      ON q.raceId = r.raceId AND q.driverId = r.driverId
    GROUP BY r.raceId, r.constructorId, r.driverId)
SELECT y.year AS race_year, a.constructorId AS constructor_id, a.driverId AS driver_id,
       b.driverId AS teammate_id, count(*) AS races,
       count(*) FILTER (a.place < b.place) AS finished_ahead, count(*) FILTER (a.place > b.place) AS finished_behind,
       count(*) FILTER (a.grid < b.grid) AS qualified_ahead, count(*) FILTER (a.grid > b.grid) AS qualified_behind
FROM places a JOIN places b
  ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
JOIN (SELECT DISTINCT raceId, year FROM races WHERE file_date = (SELECT max(file_date) FROM races)) y
  ON y.raceId = a.raceId
GROUP BY ALL
"""

OVERTAKES_SQL = f"""
WITH laps AS (SELECT DISTINCT raceId, driverId, lap, position FROM {_loaded('lap_times')}),
moves AS (
    SELECT b.raceId, b.driverId, b.lap, a.position AS before, b.position AS now
    FROM laps a JOIN laps b ON b.raceId = a.raceId AND b.driverId = a.driverId AND b.lap = a.lap + 1),
swaps AS (
    SELECT x.raceId, x.driverId AS passing, y.driverId AS passed
    FROM moves x JOIN moves y ON x.raceId = y.raceId AND x.lap = y.lap AND x.before > y.before AND x.now < y.now),
made AS (SELECT raceId, passing AS driverId, count(*) AS n FROM swaps GROUP BY ALL),
suffered AS (SELECT raceId, passed AS driverId, count(*) AS n FROM swaps GROUP BY ALL)
SELECT d.raceId AS race_id, d.driverId AS driver_id, coalesce(made.n, 0) AS made, coalesce(suffered.n, 0) AS suffered
FROM (SELECT DISTINCT raceId, driverId FROM laps) d
LEFT JOIN made ON made.raceId = d.raceId AND made.driverId = d.driverId
LEFT JOIN suffered ON suffered.raceId = d.raceId AND suffered.driverId = d.driverId
"""
