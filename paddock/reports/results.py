"""Race results, standings and season aggregates from a delivery log.

Every function takes the Spark session and the folder of the delivery log, plus
the date ``as_of`` of the last delivery to take into account (default: the
latest).  ``race_results`` at D is what replaying every delivery up to D gives:
each race's rows come from the latest delivery E holding it, joined to E's own
dimension snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.lake import Lake
from paddock.operators import aggregates
from paddock.operators.filters import filter_batch
from paddock.operators.ranking import rank_within
from paddock.plans import presentation as P
from paddock.plans import repairs
from paddock.sinks.tables import create_table_as_select
from paddock.sources.deliveries import DeliveryLog
from paddock.staging import staged

DIMENSIONS_OF_RESULTS = ("races", "circuits", "drivers", "constructors")

# Reference SQL (DuckDB, over the delivery logs registered as views under their
# dataset names) stating what the reports of this module return by default.
LOADED_RESULTS_CTE = """
loaded_results AS (
    SELECT r.* FROM results r
    JOIN (SELECT raceId, max(file_date) AS latest FROM results GROUP BY raceId) l
      ON r.raceId IS NOT DISTINCT FROM l.raceId AND r.file_date = l.latest
)"""

RACE_RESULTS_AS_OF_SQL = "WITH " + LOADED_RESULTS_CTE + """,
race_results AS (
    SELECT r.raceId AS race_id, ra.year AS race_year, ra.name AS race_name,
           c.location AS circuit_location,
           struct_extract(d.name, 'forename') || ' ' || struct_extract(d.name, 'surname')
               AS driver_name,
           d.number AS driver_number, d.nationality AS driver_nationality, k.name AS team,
           r.grid, r.fastestLap AS fastest_lap, r.time AS race_time, r.points, r.position,
           r.file_date
    FROM loaded_results r
    JOIN races ra ON ra.raceId = r.raceId AND ra.file_date = r.file_date
    JOIN circuits c ON c.circuitId = ra.circuitId AND c.file_date = r.file_date
    JOIN drivers d ON d.driverId = r.driverId AND d.file_date = r.file_date
    JOIN constructors k ON k.constructorId = r.constructorId AND k.file_date = r.file_date
)
"""

DRIVER_STANDINGS_SQL = RACE_RESULTS_AS_OF_SQL + """
SELECT race_year, driver_name, driver_nationality, team,
       CAST(sum(points) AS DOUBLE) AS total_points,
       CAST(count(CASE WHEN position = 1 THEN 1 END) AS BIGINT) AS wins,
       CAST(rank() OVER (PARTITION BY race_year
                         ORDER BY sum(points) DESC NULLS LAST,
                                  count(CASE WHEN position = 1 THEN 1 END) DESC) AS INTEGER) AS rank
FROM race_results
GROUP BY race_year, driver_name, driver_nationality, team
"""

CONSTRUCTOR_STANDINGS_SQL = RACE_RESULTS_AS_OF_SQL + """
SELECT race_year, team,
       CAST(sum(points) AS DOUBLE) AS total_points,
       CAST(count(CASE WHEN position = 1 THEN 1 END) AS BIGINT) AS wins,
       CAST(rank() OVER (PARTITION BY race_year
                         ORDER BY sum(points) DESC NULLS LAST,
                                  count(CASE WHEN position = 1 THEN 1 END) DESC) AS INTEGER) AS rank
FROM race_results
GROUP BY race_year, team
"""

STANDINGS_PROGRESSION_SQL = RACE_RESULTS_AS_OF_SQL + """,
placed AS (
    SELECT r.*, a.round FROM race_results r
    JOIN (SELECT DISTINCT raceId, file_date, round FROM races) a
      ON a.raceId = r.race_id AND a.file_date = r.file_date)
SELECT s.race_year, s.round, p.driver_name, p.driver_nationality, p.team,
       CAST(sum(p.points) AS DOUBLE) AS total_points, count(*) FILTER (p.position = 1) AS wins,
       CAST(rank() OVER (PARTITION BY s.race_year, s.round
                         ORDER BY sum(p.points) DESC NULLS LAST, count(*) FILTER (p.position = 1) DESC)
            AS INTEGER) AS rank
FROM (SELECT DISTINCT race_year, round FROM placed) s
JOIN placed p ON p.race_year = s.race_year AND p.round <= s.round
GROUP BY s.race_year, s.round, p.driver_name, p.driver_nationality, p.team
"""

STALE_RACES_SQL = "WITH " + LOADED_RESULTS_CTE + "".join(f""",
{name} AS (
    SELECT r.raceId AS race_id, ra.year, ra.name AS race, ra.date, CASE WHEN ra.time LIKE '__:__:__' THEN ra.time END,
           c.location, struct_extract(d.name, 'forename') || ' ' || struct_extract(d.name, 'surname') AS driver,
           d.number, d.nationality, k.name AS team, r.grid, r.fastestLap, r.time AS race_time, r.points, r.position
    FROM loaded_results r
    JOIN races ra ON ra.raceId = r.raceId AND ra.file_date = {date}
    JOIN circuits c ON c.circuitId = ra.circuitId AND c.file_date = {date}
    JOIN drivers d ON d.driverId = r.driverId AND d.file_date = {date}
    JOIN constructors k ON k.constructorId = r.constructorId AND k.file_date = {date})"""
    for name, date in (("stored", "r.file_date"), ("current", "(SELECT max(file_date) FROM races)"))) + """
SELECT race_id, (SELECT count(*) FROM stored s WHERE s.race_id = d.race_id) AS stored_rows,
       (SELECT count(*) FROM current c WHERE c.race_id = d.race_id) AS current_rows
FROM (SELECT race_id FROM (SELECT * FROM stored EXCEPT ALL SELECT * FROM current)
      UNION SELECT race_id FROM (SELECT * FROM current EXCEPT ALL SELECT * FROM stored)) d
"""

SEASON_CHAMPIONS_SQL = "SELECT race_year, driver_name, driver_nationality, team, total_points, wins " \
    "FROM (" + DRIVER_STANDINGS_SQL + ") WHERE rank = 1"

SEASON_SIZE_SQL = RACE_RESULTS_AS_OF_SQL + """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT race_name) AS BIGINT) AS race_names
FROM race_results WHERE race_year = 2020
"""

SEASON_POINTS_SQL = RACE_RESULTS_AS_OF_SQL + """
SELECT CAST(sum(points) AS DOUBLE) AS total_points,
       CAST(sum(CASE WHEN driver_name = 'Tavo Quellmar' THEN points END) AS DOUBLE) AS driver_points
FROM race_results WHERE race_year = 2020
"""

SEASON_POINTS_BY_DRIVER_SQL = RACE_RESULTS_AS_OF_SQL + """
SELECT driver_name, CAST(sum(points) AS DOUBLE) AS total_points,
       CAST(count(DISTINCT race_name) AS BIGINT) AS number_of_races
FROM race_results WHERE race_year = 2020
GROUP BY driver_name
"""

SEASON_RANKS_SQL = RACE_RESULTS_AS_OF_SQL + """
SELECT race_year, driver_name, CAST(sum(points) AS DOUBLE) AS total_points,
       CAST(count(DISTINCT race_name) AS BIGINT) AS number_of_races,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST) AS INTEGER)
           AS rank
FROM race_results WHERE race_year IN (2019, 2020)
GROUP BY race_year, driver_name
"""

SCORED_FINISHES_SQL = "WITH " + LOADED_RESULTS_CTE + """,
scored AS (
    SELECT ra.year AS race_year, k.name AS team_name,
           struct_extract(d.name, 'forename') || ' ' || struct_extract(d.name, 'surname')
               AS driver_name,
           r.position, r.points, CAST(11 - r.position AS INTEGER) AS calculated_points
    FROM loaded_results r
    JOIN (SELECT * FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)) d
      ON d.driverId = r.driverId
    JOIN (SELECT * FROM constructors
          WHERE file_date = (SELECT max(file_date) FROM constructors)) k
      ON k.constructorId = r.constructorId
    JOIN (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)) ra
      ON ra.raceId = r.raceId
    WHERE r.position <= 10
)
"""

CALCULATED_RACE_RESULTS_SQL = SCORED_FINISHES_SQL + "SELECT * FROM scored"


def race_results_as_of(log: DeliveryLog, as_of: str | None = None) -> DataFrame:
    """race_results at ``as_of`` in one pass, without writing anything.

    The loaded results (latest delivery per race) meet the dimension rows of
    their own delivery by joining on ``file_date`` as well as the ids.
    """
    dims = {n: log.conformed(n, as_of) for n in DIMENSIONS_OF_RESULTS}
    return P.denormalise_results(log.loaded("results", as_of), dims["races"], dims["circuits"],
                                 dims["drivers"], dims["constructors"], match=("file_date",))


def replay_race_results(spark: SparkSession, log: DeliveryLog, lake: Lake,
                        as_of: str | None = None, refresh_standings: bool = False) -> dict[str, DataFrame]:
    """Apply every results delivery up to ``as_of`` to the lake in date order.

    Each delivery keeps only its own results, joins them to its own snapshots
    and replaces exactly its races in race_results; with ``refresh_standings``
    the seasons it touched are then recomputed in both standings tables.
    Returns the driver standings of those seasons for each delivery date.
    """
    refreshed = {}
    for file_date in log.dates("results", as_of):
        dims = {n: log.snapshot(n, file_date) for n in DIMENSIONS_OF_RESULTS}
        delivered = log.conformed("results", file_date)
        rows = staged(P.race_results_of_delivery(delivered, dims["races"], dims["circuits"], dims["drivers"],
                                                 dims["constructors"], file_date), "delivered-race-results")
        left = P.write_race_results(spark, lake, rows, filter_batch(delivered, file_date))
        if refresh_standings:
            refreshed[file_date] = P.refresh_standings(spark, lake, seasons=rows, left=left)
    return refreshed


def race_results(spark: SparkSession, root: str, as_of: str | None = None,
                 lake: Lake | None = None) -> DataFrame:
    """Build race_results by replaying deliveries into a lake; returns the table.

    The table is laid out by season and race, and each delivery replaces only
    the races it holds, so the result equals ``race_results_as_of``.
    """
    lake = lake or Lake.fresh(spark, "race_results")
    replay_race_results(spark, DeliveryLog(spark, root), lake, as_of)
    return spark.table(lake.table("race_results")).select(*P.RACE_RESULTS_COLUMNS)


def driver_standings(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Season standings per driver name, nationality and team."""
    return P.driver_standings(race_results_as_of(DeliveryLog(spark, root), as_of))


def constructor_standings(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Season standings per team name."""
    return P.constructor_standings(race_results_as_of(DeliveryLog(spark, root), as_of))


def season_champions(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Driver standings rows ranked first in their season, ties included."""
    standings = driver_standings(spark, root, as_of)
    return standings.filter(F.col("rank") == 1).select(*P.DRIVER_STANDING_KEYS, "total_points",
                                                        "wins")


def standings_progression(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Driver standings after every round of each season, over the rounds up to it.

    Points are summed per round first.  A total then holds until the round in which its
    driver next takes part, so the rounds between repeat it.
    """
    log = DeliveryLog(spark, root)
    rounds = log.conformed("races", as_of).select("race_id", "file_date", "round").distinct()
    rows = race_results_as_of(log, as_of).join(rounds, ["race_id", "file_date"])
    entry = Window.partitionBy(*P.DRIVER_STANDING_KEYS).orderBy("round")
    totals = rows.groupBy(*P.DRIVER_STANDING_KEYS, "round").agg(
        F.sum("points").alias("points"), F.count_if(F.col("position") == 1).alias("won"),
    ).select(*P.DRIVER_STANDING_KEYS, F.col("round").alias("since"), F.lead("round").over(entry).alias("until"),
             F.sum("points").over(entry).alias("total_points"), F.sum("won").over(entry).alias("wins"))
    seasons = rows.select("race_year", "round").distinct()
    held = totals.join(seasons, "race_year").filter("round >= since AND (until IS NULL OR round < until)")
    return rank_within(held, ["race_year", "round"], ["total_points", "wins"]).select(
        "race_year", "round", *P.DRIVER_STANDING_KEYS[1:], *P.STANDINGS_COLUMNS)


def refresh_standings(spark: SparkSession, root: str, as_of: str | None = None,
                      lake: Lake | None = None) -> DataFrame:
    """Replay deliveries up to ``as_of``, refreshing standings after each.

    Returns the driver standings of the seasons that delivery ``as_of``
    (default: the latest delivery of any dataset) touched, as recomputed over
    all of their races; a delivery without results touches no season.
    """
    lake = lake or Lake.fresh(spark, "standings")
    log = DeliveryLog(spark, root)
    deliveries = log.all_dates(as_of)
    target = as_of or (deliveries[-1] if deliveries else None)
    refreshed = replay_race_results(spark, log, lake, as_of, refresh_standings=True)
    if target in refreshed:
        return refreshed[target]
    return P.driver_standings(race_results_as_of(log, as_of)).limit(0)


def reprocess_stale_races(spark: SparkSession, root: str, as_of: str | None = None,
                          lake: Lake | None = None) -> DataFrame:
    """Replay deliveries up to ``as_of``, then bring races up to date with that day's snapshots.

    Returns the races that were out of date, see :func:`paddock.plans.repairs.reprocess_stale_races`.
    """
    lake = lake or Lake.fresh(spark, "stale")
    log = DeliveryLog(spark, root)
    if not spark.catalog.tableExists(lake.table("race_results")):
        replay_race_results(spark, log, lake, as_of, refresh_standings=True)
    current = P.denormalise_results(log.loaded("results", as_of),
                                    *(log.snapshot(name, as_of) for name in DIMENSIONS_OF_RESULTS))
    return repairs.reprocess_stale_races(spark, lake, current)


def scored_finishes_as_of(log: DeliveryLog, as_of: str | None = None) -> DataFrame:
    """Scored top-ten finishes of the loaded results with the ``as_of`` snapshots."""
    return P.scored_finishes(log.loaded("results", as_of), log.snapshot("races", as_of),
                             log.snapshot("drivers", as_of), log.snapshot("constructors", as_of))


def calculated_race_results(spark: SparkSession, root: str, as_of: str | None = None,
                            lake: Lake | None = None) -> DataFrame:
    """Write the calculated_race_results table (replacing it) and return it."""
    lake = lake or Lake.fresh(spark, "scored")
    name = lake.table("calculated_race_results")
    create_table_as_select(spark, name, scored_finishes_as_of(DeliveryLog(spark, root), as_of))
    return spark.table(name).select(*P.SCORED_COLUMNS)


def _season(log_root: str, spark: SparkSession, as_of: str | None, season: int) -> DataFrame:
    rows = race_results_as_of(DeliveryLog(spark, log_root), as_of)
    return rows.filter(F.col("race_year") == season)


def agg_count_distinct(spark: SparkSession, root: str, as_of: str | None = None,
                       season: int = 2020) -> DataFrame:
    """Rows of one season in race_results and its distinct race names."""
    return _season(root, spark, as_of, season).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("race_name").alias("race_names"))


def agg_sum(spark: SparkSession, root: str, as_of: str | None = None, season: int = 2020,
            driver: str = "Tavo Quellmar") -> DataFrame:
    """Points of one season in total, and those of one driver name (exact match)."""
    rows = _season(root, spark, as_of, season)
    return rows.agg(
        F.sum("points").alias("total_points"),
        F.sum(F.when(F.col("driver_name") == F.lit(driver), F.col("points"))).alias("driver_points"),
    )


def agg_grouped(spark: SparkSession, root: str, as_of: str | None = None,
                season: int = 2020) -> DataFrame:
    """Per driver name in one season: points total and distinct race names."""
    return _grouped(_season(root, spark, as_of, season), ["driver_name"])


def _grouped(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Points total and distinct race names per group."""
    return aggregates.agg_grouped(rows, keys, "points", "race_name")


def rank_partitioned(spark: SparkSession, root: str, as_of: str | None = None,
                     seasons: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    """Per season and driver name: points, distinct races, and rank in the season."""
    rows = race_results_as_of(DeliveryLog(spark, root), as_of)
    rows = rows.filter(F.col("race_year").isin(list(seasons))) if seasons else rows.limit(0)
    totals = _grouped(rows, ["race_year", "driver_name"])
    return rank_within(totals, ["race_year"], ["total_points"])
