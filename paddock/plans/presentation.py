"""Presentation jobs: race results, season standings and scored finishes.

The DataFrame-level functions take processed-layer inputs (snake-case names)
and return rows; the ``refresh_*`` jobs read the lake, recompute only what a
delivery touched and replace those partitions.

* ``race_results`` is partitioned by ``(race_year, race_id)``: a delivery
  replaces its races, and a season refresh prunes to the season's folders.
* The standings tables are partitioned by ``race_year``: a delivery replaces
  the seasons it touched, recomputed over all of their races.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import position_score
from paddock.lake import Lake
from paddock.operators.aggregates import count_where
from paddock.operators.filters import filter_batch
from paddock.operators.joins import join_star
from paddock.operators.ranking import rank_within
from paddock.sinks.folders import NULL_PARTITION
from paddock.sinks.tables import create_table_as_select, drop_partitions, overwrite_partitions
from paddock.staging import staged

RACE_RESULTS_COLUMNS = [
    "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name",
    "driver_number", "driver_nationality", "team", "grid", "fastest_lap", "race_time",
    "points", "position", "file_date", "created_date",
]
RACE_RESULTS_PARTITIONS = ["race_year", "race_id"]
DRIVER_STANDING_KEYS = ["race_year", "driver_name", "driver_nationality", "team"]
CONSTRUCTOR_STANDING_KEYS = ["race_year", "team"]
STANDINGS_COLUMNS = ["total_points", "wins", "rank"]
SCORED_COLUMNS = ["race_year", "team_name", "driver_name", "position", "points", "calculated_points"]


def denormalise_results(results: DataFrame, races: DataFrame, circuits: DataFrame,
                        drivers: DataFrame, constructors: DataFrame,
                        match: tuple[str, ...] = ()) -> DataFrame:
    """Results inner-joined on ids to races, circuits, drivers and constructors.

    ``match`` names extra columns every join must also agree on; with
    ``("file_date",)`` each result row meets the dimension snapshot of its own
    delivery, which is how a delivery log reproduces the incremental loads.
    Unmatched results drop out; repeated dimension ids multiply rows.
    """
    keys = list(match)
    facts = results.select(
        "race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
        F.col("time").alias("race_time"), "points", "position", "file_date",
    )
    race = races.select("race_id", "race_year", F.col("name").alias("race_name"),
                        F.col("race_timestamp").alias("race_date"), "circuit_id", *keys)
    circuit = circuits.select("circuit_id", F.col("location").alias("circuit_location"), *keys)
    driver = drivers.select("driver_id", F.col("name").alias("driver_name"),
                            F.col("number").alias("driver_number"),
                            F.col("nationality").alias("driver_nationality"), *keys)
    team = constructors.select("constructor_id", F.col("name").alias("team"), *keys)
    joined = join_star(facts, [
        (race, ["race_id", *keys]),
        (circuit, ["circuit_id", *keys]),
        (driver, ["driver_id", *keys]),
        (team, ["constructor_id", *keys]),
    ])
    return joined.select(*RACE_RESULTS_COLUMNS[:-1], F.current_timestamp().alias("created_date"))


def race_results_of_delivery(results: DataFrame, races: DataFrame, circuits: DataFrame,
                             drivers: DataFrame, constructors: DataFrame,
                             file_date: str) -> DataFrame:
    """The race_results rows of one delivery: its results joined to the dimensions."""
    return denormalise_results(filter_batch(results, file_date), races, circuits, drivers,
                               constructors)


def write_race_results(spark: SparkSession, lake: Lake, rows: DataFrame,
                       delivered: DataFrame | None = None) -> list[int | None]:
    """Replace the races present in ``rows``; create the table on first use.

    ``delivered`` (a ``race_id`` column) names every race the delivery holds.
    A delivered race keeps only what this delivery gives it: if none of its
    rows survive the dimension joins, or it now belongs to another season, the
    partitions it had are dropped.  Those are found in the partition metadata,
    so no data file is read, and they are dropped only after the new rows are
    in place.  Returns the seasons that races have left this way; their
    standings are out of date.
    """
    name = lake.table("race_results")
    existed = spark.catalog.tableExists(name)
    overwrite_partitions(spark, rows, name, RACE_RESULTS_PARTITIONS)
    if delivered is None or not existed:
        return []
    stored = spark.sql(f"SHOW PARTITIONS {name}").select(
        F.regexp_extract("partition", r"race_year=([^/]*)", 1).alias("race_year"),
        F.regexp_extract("partition", r"race_id=([^/]*)", 1).alias("race_id"))
    label = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(NULL_PARTITION)).alias(column)
    delivered_ids = delivered.select(label("race_id")).distinct()
    kept = rows.select(label("race_year"), label("race_id")).distinct()
    stale = (stored.join(delivered_ids, "race_id", "left_semi")
             .join(kept, ["race_year", "race_id"], "left_anti").collect())
    value = lambda text: None if text == NULL_PARTITION else int(text)
    drop_partitions(spark, name, [{"race_year": value(r.race_year), "race_id": value(r.race_id)} for r in stale])
    return [*{value(r.race_year) for r in stale}]


def refresh_race_results(spark: SparkSession, lake: Lake, file_date: str,
                         delivered: DataFrame | None = None) -> tuple[DataFrame, list[int | None]]:
    """Rebuild race_results for the races of one delivery from the processed layer.

    ``delivered`` may pass the delivery's conformed results directly (as the
    load just read them); otherwise they are found in the results table by
    ``file_date``, which reads every stored file's statistics.  Returns the
    rows written, joined once and staged, and the seasons that races of the
    delivery have left.
    """
    t = {n: spark.table(lake.table(n)) for n in ("races", "circuits", "drivers", "constructors")}
    results = delivered if delivered is not None else spark.table(lake.table("results"))
    rows = staged(race_results_of_delivery(results, t["races"], t["circuits"], t["drivers"],
                                           t["constructors"], file_date), "delivered-race-results")
    return rows, write_race_results(spark, lake, rows, filter_batch(results, file_date))


def standings(race_results: DataFrame, keys: list[str]) -> DataFrame:
    """Points total and wins per group, ranked within the season by points, then wins."""
    totals = race_results.groupBy(*keys).agg(
        F.sum("points").alias("total_points"),
        count_where(F.col("position") == 1).alias("wins"),
    )
    return rank_within(totals, ["race_year"], ["total_points", "wins"])


def driver_standings(race_results: DataFrame) -> DataFrame:
    """Per season, driver name, nationality and team; a mid-season team change
    gives one row per team, each ranked on its own."""
    return standings(race_results, DRIVER_STANDING_KEYS)


def constructor_standings(race_results: DataFrame) -> DataFrame:
    return standings(race_results, CONSTRUCTOR_STANDING_KEYS)


def refresh_standings(spark: SparkSession, lake: Lake, file_date: str | None = None,
                      seasons: DataFrame | None = None, left: Sequence[int | None] = ()) -> DataFrame:
    """Recompute both standings tables for exactly the seasons a delivery touched.

    Touched seasons are those of race_results rows from the delivery; pass
    them as ``seasons`` (a ``race_year`` column) when the caller has the
    delivery's rows at hand, which avoids reading every stored file's
    statistics to find them.  The seasons are partition values (at most one
    per calendar year), so they are collected and applied as a partition
    filter: only those seasons' folders are listed and read, once for both
    tables, since opening a file for each race takes longest.  Each season is
    recomputed over all of its races and replaced whole; other seasons' files
    stay as they are.  ``left`` names seasons that lost a race to the delivery
    (see :func:`write_race_results`): they are recomputed too, or dropped if no
    race remains.  Returns the driver standings of the touched seasons.
    """
    race_results = spark.table(lake.table("race_results"))
    if seasons is None:
        seasons = filter_batch(race_results, file_date)
    touched = [r[0] for r in seasons.select("race_year").distinct().collect()]
    affected = staged(in_seasons(race_results, [*touched, *left]).select(
        *DRIVER_STANDING_KEYS, "points", "position"), "race-results-of-seasons")
    tables = {driver_standings: lake.table("driver_standings"),
              constructor_standings: lake.table("constructor_standings")}
    for compute, table in tables.items():
        overwrite_partitions(spark, compute(affected), table, ["race_year"])
    if left:
        filled = {r[0] for r in affected.select("race_year").distinct().collect()}
        for table in tables.values():
            drop_partitions(spark, table, [{"race_year": year} for year in {*left} - filled])
    return in_seasons(spark.table(lake.table("driver_standings")), touched).select(
        *DRIVER_STANDING_KEYS, *STANDINGS_COLUMNS)


def in_seasons(rows: DataFrame, years: Sequence[int | None]) -> DataFrame:
    """Rows of some seasons, as a partition filter; None is the season of races without a year."""
    chosen = F.col("race_year").isin([year for year in years if year is not None])
    return rows.filter(chosen | F.col("race_year").isNull() if None in years else chosen)


def scored_finishes(results: DataFrame, races: DataFrame, drivers: DataFrame,
                    constructors: DataFrame, cutoff: int = 10) -> DataFrame:
    """Top-``cutoff`` finishes with season, team and driver names, scored
    ``cutoff + 1 - position``.  NULL positions drop out; there is no circuit
    join, so races on unknown circuits stay."""
    facts = (results.filter(F.col("position") <= cutoff)
             .select("race_id", "driver_id", "constructor_id", "position", "points"))
    joined = join_star(facts, [
        (drivers.select("driver_id", F.col("name").alias("driver_name")), ["driver_id"]),
        (constructors.select("constructor_id", F.col("name").alias("team_name")),
         ["constructor_id"]),
        (races.select("race_id", "race_year"), ["race_id"]),
    ])
    return joined.select("race_year", "team_name", "driver_name", "position", "points",
                         position_score("position", cutoff).alias("calculated_points"))


def refresh_calculated_race_results(spark: SparkSession, lake: Lake) -> None:
    """Rewrite calculated_race_results from the processed layer."""
    t = {n: spark.table(lake.table(n)) for n in ("results", "races", "drivers", "constructors")}
    rows = scored_finishes(t["results"], t["races"], t["drivers"], t["constructors"])
    create_table_as_select(spark, lake.table("calculated_race_results"), rows)
