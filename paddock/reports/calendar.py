"""Calendar queries over one day's circuits and races snapshots: composed
filters and the join kinds between circuits and the races they host."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.filters import filter_column
from paddock.sources.deliveries import DeliveryLog

PAIR_COLUMNS = ["circuit_name", "location", "country", "race_name", "round"]


def filter_races(spark: SparkSession, root: str, as_of: str | None = None, season: int = 2019,
                 max_round: int = 5) -> DataFrame:
    """Races of one season up to a round (inclusive); NULL year or round never qualifies."""
    races = DeliveryLog(spark, root).snapshot("races", as_of)
    chosen = filter_column(races, (F.col("race_year") == season) & (F.col("round") <= max_round))
    return chosen.select("race_id", "race_year", "round", "circuit_id", "name", "date", "time")


def _sides(spark: SparkSession, root: str, as_of: str | None, bound: int,
           season: int) -> tuple[DataFrame, DataFrame]:
    log = DeliveryLog(spark, root)
    circuits = log.snapshot("circuits", as_of).filter(F.col("circuit_id") < bound)
    races = log.snapshot("races", as_of).filter(F.col("race_year") == season)
    return circuits, races


def circuits_with_races(spark: SparkSession, root: str, how: str = "inner",
                        as_of: str | None = None, bound: int = 70,
                        season: int = 2019) -> DataFrame:
    """Circuits below an id bound paired with the season's races they host.

    ``how`` is ``inner``, ``left``, ``right`` or ``full``; unmatched sides are
    NULL-padded as the join kind says.
    """
    circuits, races = _sides(spark, root, as_of, bound, season)
    c = circuits.select("circuit_id", F.col("name").alias("circuit_name"), "location", "country")
    r = races.select(F.col("circuit_id").alias("race_circuit_id"),
                     F.col("name").alias("race_name"), "round")
    return (c.join(r, c["circuit_id"] == r["race_circuit_id"], how).select(*PAIR_COLUMNS))


def join_inner(spark: SparkSession, root: str, **kw) -> DataFrame:
    return circuits_with_races(spark, root, "inner", **kw)


def join_left(spark: SparkSession, root: str, **kw) -> DataFrame:
    return circuits_with_races(spark, root, "left", **kw)


def join_right(spark: SparkSession, root: str, **kw) -> DataFrame:
    return circuits_with_races(spark, root, "right", **kw)


def join_full(spark: SparkSession, root: str, **kw) -> DataFrame:
    return circuits_with_races(spark, root, "full", **kw)


def join_anti(spark: SparkSession, root: str, as_of: str | None = None, bound: int = 70,
              season: int = 2019) -> DataFrame:
    """Circuits below the bound hosting no race that season (NULL ids count as unmatched)."""
    return _circuits_by_races(spark, root, "left_anti", as_of, bound, season)


def join_semi(spark: SparkSession, root: str, as_of: str | None = None, bound: int = 70,
              season: int = 2019) -> DataFrame:
    """Circuits below the bound hosting a race that season, each once however many it hosts."""
    return _circuits_by_races(spark, root, "left_semi", as_of, bound, season)


def _circuits_by_races(spark: SparkSession, root: str, how: str, as_of: str | None, bound: int,
                       season: int) -> DataFrame:
    circuits, races = _sides(spark, root, as_of, bound, season)
    chosen = circuits.join(races.select("circuit_id"), "circuit_id", how)
    return chosen.select("circuit_id", "circuit_ref", F.col("name").alias("circuit_name"),
                            "location", "country", "latitude", "longitude", "altitude")


# Reference SQL (DuckDB, over the delivery logs) for the default parameters.
_CIRCUITS = ("(SELECT * FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits) "
             "AND circuitId < 70)")
_RACES = ("(SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races) "
          "AND year = 2019)")


def _pairs_sql(kind: str) -> str:
    return (f"SELECT c.name AS circuit_name, c.location, c.country, r.name AS race_name, r.round "
            f"FROM {_CIRCUITS} c {kind} JOIN {_RACES} r ON c.circuitId = r.circuitId")


FILTER_RACES_SQL = """
SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name, date, time
FROM races WHERE file_date = (SELECT max(file_date) FROM races) AND year = 2019 AND round <= 5
"""
JOIN_INNER_SQL = _pairs_sql("INNER")
JOIN_LEFT_SQL = _pairs_sql("LEFT")
JOIN_RIGHT_SQL = _pairs_sql("RIGHT")
JOIN_FULL_SQL = _pairs_sql("FULL")
JOIN_SEMI_SQL = (f"SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name AS circuit_name, "
                 f"location, country, lat AS latitude, lng AS longitude, alt AS altitude "
                 f"FROM {_CIRCUITS} c WHERE EXISTS (SELECT 1 FROM {_RACES} r "
                 f"WHERE r.circuitId = c.circuitId)")
JOIN_ANTI_SQL = (f"SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name AS circuit_name, "
                 f"location, country, lat AS latitude, lng AS longitude, alt AS altitude "
                 f"FROM {_CIRCUITS} c WHERE NOT EXISTS (SELECT 1 FROM {_RACES} r "
                 f"WHERE r.circuitId = c.circuitId)")
