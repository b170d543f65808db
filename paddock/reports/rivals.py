"""Drivers compared with each other: strength by who beat whom, and distance through team-mates."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.sources.deliveries import DeliveryLog
from paddock.staging import staged
from paddock.workers import share_package

#: Drivers whose strengths are solved for together.
BLOCK_DRIVERS = 2000
#: Strengths are settled when none changes by more than this share.
SETTLED = 1e-8
#: Rounds whose solutions are mixed for the next one.
MIXED_ROUNDS = 15


def driver_strength(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Wins and losses against other drivers over all races, and one strength per driver.

    A driver beats everyone placed behind.  Strengths r make the wins seen most likely if
    one driver beats another with chance r / (r + r'), and everybody has also won and lost
    once against a driver of strength 1, which keeps strengths finite and comparable
    across eras.
    """
    places = staged(DeliveryLog(spark, root).loaded("results", as_of).groupBy("race_id", "driver_id").agg(
        F.min("position_order").alias("place")), "places")
    in_race = Window.partitionBy("race_id")
    beaten = lambda order: (F.rank().over(in_race.orderBy(order)) - 1).cast("long")
    drivers = staged(
        places.select("driver_id", "race_id", beaten(F.desc("place")).alias("wins"), beaten("place").alias("losses"))
        .groupBy("driver_id").agg(F.sum("wins").alias("wins"), F.sum("losses").alias("losses"),
                                  F.min("race_id").alias("first_race")), "driver-wins")
    strengths = solve_strengths(drivers, staged(meetings(places), "meetings"))
    return drivers.join(strengths, "driver_id").select("driver_id", "wins", "losses", "strength")


def meetings(places: DataFrame) -> DataFrame:
    """For every driver and rival, the races in which one of them beat the other.

    Tasks sum up their races before anything is shuffled, so what they pass on grows
    with the pairs of drivers that ever met, not with the races.
    """
    schema = "driver_id long, rival_id long, races long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = []
            for field in batch.column(0).to_pylist():
                drivers, places = np.array([(entry["driver_id"], entry["place"]) for entry in field]).T
                first, second = np.nonzero(places[:, None] != places)
                pairs.append(np.stack((drivers[first], drivers[second])))
            pairs, races = np.unique(np.concatenate(pairs, axis=1), axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (*pairs, races))], names=["driver_id", "rival_id", "races"])

    fields = places.groupBy("race_id").agg(F.collect_list(F.struct("driver_id", "place")).alias("field"))
    return fields.select("field").mapInArrow(count, schema).groupBy("driver_id", "rival_id").agg(
        F.sum("races").alias("races"))


def solve_strengths(drivers: DataFrame, meetings: DataFrame, block_drivers: int = BLOCK_DRIVERS) -> DataFrame:
    """Strength of every driver, ``driver_id`` and ``strength``.

    Drivers of an era meet mostly each other, so they form blocks.  Each block is solved
    exactly with the others' strengths held, again and again until all are settled.
    Blocks that share many races would settle slowly, so each round starts from the mix
    of earlier solutions whose changes cancel out best (Anderson acceleration).
    """
    share_package(drivers.sparkSession)
    blocks = math.ceil(drivers.count() / block_drivers)
    # One row per driver, so a window over all of them is small.
    own = staged(drivers.select("driver_id", "wins", F.ntile(max(blocks, 1)).over(
        Window.orderBy("first_race", "driver_id")).alias("block")), "strength-blocks")
    current, rounds, number = own.withColumn("log_strength", F.lit(0.0)), None, 0
    while True:
        rivals = current.select(F.col("driver_id").alias("rival_id"), F.col("block").alias("rival_block"),
                                F.col("log_strength").alias("rival_strength"))
        rows = current.join(meetings.join(rivals, "rival_id"), "driver_id", "left")
        solved = rows.groupBy("block").applyInPandas(solve_block, "driver_id long, log_strength double, change double")
        latest = solved.select("driver_id", F.array(F.struct("log_strength", "change")).alias("rounds"))
        if number:
            latest = latest.join(rounds.withColumnRenamed("rounds", "earlier"), "driver_id").select(
                "driver_id", F.slice(F.concat("rounds", "earlier"), 1, MIXED_ROUNDS).alias("rounds"))
        rounds, number = staged(latest, "strengths"), min(number + 1, MIXED_ROUNDS)
        of_round = lambda n, name: F.col("rounds")[n][name]
        if blocks > 1:
            # Only sums over all drivers leave the tasks.
            largest, *products = rounds.agg(F.max(F.abs(of_round(0, "change"))), *(
                F.sum(of_round(i, "change") * of_round(j, "change")) for i in range(number) for j in range(number))).first()
        if blocks <= 1 or largest < SETTLED:
            return rounds.select("driver_id", F.exp(of_round(0, "log_strength")).alias("strength"))
        shares = mixing_shares(np.array(products).reshape(number, number))
        mixed = sum(of_round(n, "log_strength") * share for n, share in enumerate(shares))
        current = own.join(rounds.select("driver_id", mixed.alias("log_strength")), "driver_id")


def mixing_shares(products: np.ndarray) -> list[float]:
    """Shares, 1 in all, of the rounds' solutions for which the changes they made cancel out best.

    ``products`` holds the inner product of every two rounds' changes.
    """
    scale = 1 / np.sqrt(products.diagonal())
    shares = scale * (np.linalg.pinv(products * np.outer(scale, scale), rcond=1e-13, hermitian=True) @ scale)
    return (shares / shares.sum()).tolist()


def solve_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Newton's method on the logarithms of a block's strengths.

    ``rows`` holds each driver's rivals, or one row without a rival.
    """
    drivers = rows.drop_duplicates("driver_id")
    place = pd.Series(range(len(drivers)), drivers["driver_id"])
    before = drivers["log_strength"].to_numpy()
    wins = drivers["wins"].to_numpy(float)
    met = rows[rows["rival_id"].notna()]
    inside = met["rival_block"] == met["block"]
    races = np.zeros((len(drivers), len(drivers)))
    here = met[inside]
    races[place[here["driver_id"]], place[here["rival_id"].astype("int64")]] = here["races"]
    there = met[~inside]
    row, outside, outside_races = place[there["driver_id"]].to_numpy(), there["rival_strength"].to_numpy(), there["races"].to_numpy(float)
    chance = lambda difference: 1 / (1 + np.exp(-difference))

    strengths = before.copy()
    for _ in range(500):
        alone, inner = chance(strengths), chance(strengths[:, None] - strengths)
        outer = chance(strengths[row] - outside)
        expected = 2 * alone + (races * inner).sum(1) + np.bincount(row, outside_races * outer, len(drivers))
        coupling = races * inner * (1 - inner)
        slope = (2 * alone * (1 - alone) + coupling.sum(1)
                 + np.bincount(row, outside_races * outer * (1 - outer), len(drivers)))
        step = np.linalg.solve(np.diag(slope) - coupling, wins + 1 - expected)
        strengths += step / max(1, np.abs(step).max())  # a long step could overshoot
        if np.abs(step).max() < 1e-8:  # the error left is about the square of the last step
            break
    return pd.DataFrame({"driver_id": drivers["driver_id"], "log_strength": strengths,
                         "change": strengths - before})


def driver_distance(spark: SparkSession, root: str, as_of: str | None = None, start: int = 2) -> DataFrame:
    """Per driver, the fewest team-mate links that lead there from ``start``; NULL if none do.

    Team-mates enter a race for the same constructor.  Each step goes from the drivers
    last reached to their teams, and from those to new drivers, so no pairs are made.
    """
    entries = staged(DeliveryLog(spark, root).loaded("results", as_of).select(
        "race_id", "constructor_id", "driver_id").distinct(), "entries")
    drivers = entries.select("driver_id").distinct()
    frontier = staged(drivers.where(F.col("driver_id") == start).withColumn("steps", F.lit(0)), "frontier")
    reached, steps = [frontier], 0
    while not frontier.isEmpty():
        steps += 1
        teams = entries.join(frontier, "driver_id", "left_semi").select("race_id", "constructor_id").distinct()
        found = entries.join(teams, ["race_id", "constructor_id"], "left_semi").select("driver_id").distinct()
        known = reduce(DataFrame.unionByName, reached)
        frontier = staged(found.join(known, "driver_id", "left_anti").withColumn("steps", F.lit(steps)), "frontier")
        reached.append(frontier)
        if len(reached) % 20 == 0:
            reached = [staged(reduce(DataFrame.unionByName, reached), "reached")]
    return drivers.join(reduce(DataFrame.unionByName, reached), "driver_id", "left")


DRIVER_DISTANCE_SQL = """
WITH RECURSIVE entries AS (
    SELECT DISTINCT raceId, constructorId, driverId FROM results t
    WHERE file_date = (SELECT max(file_date) FROM results l WHERE l.raceId = t.raceId)),
links AS (
    SELECT DISTINCT a.driverId AS one, b.driverId AS other FROM entries a JOIN entries b
      ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId <> b.driverId),
walk AS (
    SELECT DISTINCT driverId, 0 AS steps FROM entries WHERE driverId = 2
    UNION
    SELECT l.other, w.steps + 1 FROM walk w JOIN links l ON l.one = w.driverId WHERE w.steps < 30)
SELECT d.driverId AS driver_id, min(w.steps) AS steps
FROM (SELECT DISTINCT driverId FROM entries) d LEFT JOIN walk w ON w.driverId = d.driverId
GROUP BY d.driverId
"""
