"""Dominance reports: which drivers and teams scored best in top-ten finishes.

Scored rows are the loaded results at ``as_of`` (per race, its latest
delivery) joined to that day's driver, team and race snapshots, kept for places
1 to 10 and scored ``11 - position``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.plans import analysis as A
from paddock.reports.results import SCORED_FINISHES_SQL, scored_finishes_as_of
from paddock.sources.deliveries import DeliveryLog


def _scored(spark: SparkSession, root: str, as_of: str | None) -> DataFrame:
    return scored_finishes_as_of(DeliveryLog(spark, root), as_of)


def dominant_drivers(spark: SparkSession, root: str, as_of: str | None = None,
                     min_races: int = 58) -> DataFrame:
    """All-time measures per driver name with at least ``min_races`` finishes."""
    return A.dominance(_scored(spark, root, as_of), "driver_name", min_races)


def dominant_drivers_in_era(spark: SparkSession, root: str, as_of: str | None = None,
                            years: tuple[int, int] = (2011, 2020),
                            min_races: int = 50) -> DataFrame:
    """Measures per driver name over the seasons in ``years`` (inclusive)."""
    return A.dominance(_scored(spark, root, as_of), "driver_name", min_races, years)


def dominant_teams(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """All-time measures per team name, no minimum."""
    return A.dominance(_scored(spark, root, as_of), "team_name")


def ranked_drivers(spark: SparkSession, root: str, as_of: str | None = None,
                   min_races: int = 50) -> DataFrame:
    """Drivers with at least ``min_races`` finishes, ranked by average score."""
    return A.ranked(_scored(spark, root, as_of), "driver_name", "driver_rank", min_races)


def ranked_teams(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """All teams ranked by average score."""
    return A.ranked(_scored(spark, root, as_of), "team_name", "team_rank")


def top_drivers_by_season(spark: SparkSession, root: str, as_of: str | None = None,
                          k: int = 10, min_races: int = 50) -> DataFrame:
    """Season-by-season measures of the all-time top ``k`` drivers."""
    return A.top_by_season(_scored(spark, root, as_of), "driver_name", "driver_rank", k,
                           min_races)


def top_teams_by_season(spark: SparkSession, root: str, as_of: str | None = None,
                        k: int = 10) -> DataFrame:
    """Season-by-season measures of the all-time top ``k`` teams."""
    return A.top_by_season(_scored(spark, root, as_of), "team_name", "team_rank", k)


# Reference SQL (DuckDB, over the delivery logs) for the default reports.
def _measures(entity: str) -> str:
    return (f"SELECT {entity}, CAST(count(*) AS BIGINT) AS total_races, "
            "CAST(sum(calculated_points) AS BIGINT) AS total_points, "
            "avg(calculated_points) AS avg_points FROM scored ")


DOMINANT_DRIVERS_SQL = (SCORED_FINISHES_SQL + _measures("driver_name")
                        + "GROUP BY driver_name HAVING count(*) >= 58 ORDER BY avg_points DESC")
DOMINANT_DRIVERS_IN_ERA_SQL = (SCORED_FINISHES_SQL + _measures("driver_name")
                               + "WHERE race_year BETWEEN 2011 AND 2020 "
                               "GROUP BY driver_name HAVING count(*) >= 50 "
                               "ORDER BY avg_points DESC")
DOMINANT_TEAMS_SQL = (SCORED_FINISHES_SQL + _measures("team_name")
                      + "GROUP BY team_name ORDER BY avg_points DESC")
RANKED_DRIVERS_SQL = (SCORED_FINISHES_SQL + "SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) "
                      "AS INTEGER) AS driver_rank FROM (" + _measures("driver_name")
                      + "GROUP BY driver_name HAVING count(*) >= 50)")
RANKED_TEAMS_SQL = (SCORED_FINISHES_SQL + "SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) "
                    "AS INTEGER) AS team_rank FROM (" + _measures("team_name")
                    + "GROUP BY team_name)")
TOP_DRIVERS_BY_SEASON_SQL = (
    SCORED_FINISHES_SQL
    + "SELECT race_year, driver_name, CAST(count(*) AS BIGINT) AS total_races, "
    "CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points "
    "FROM scored WHERE driver_name IN (SELECT driver_name FROM (" + RANKED_DRIVERS_SQL.replace(
        SCORED_FINISHES_SQL, "") + ") WHERE driver_rank <= 10 AND driver_name IS NOT NULL) "
    "GROUP BY race_year, driver_name ORDER BY race_year, avg_points DESC")
TOP_TEAMS_BY_SEASON_SQL = (
    SCORED_FINISHES_SQL
    + "SELECT race_year, team_name, CAST(count(*) AS BIGINT) AS total_races, "
    "CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points "
    "FROM scored WHERE team_name IN (SELECT team_name FROM (" + RANKED_TEAMS_SQL.replace(
        SCORED_FINISHES_SQL, "") + ") WHERE team_rank <= 10 AND team_name IS NOT NULL) "
    "GROUP BY race_year, team_name ORDER BY race_year, avg_points DESC")
