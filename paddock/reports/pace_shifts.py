"""Laps at which a driver's pace changes for good within a stint."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.reports.pace import with_stints
from paddock.sources.deliveries import DeliveryLog
from paddock.workers import share_package

#: Laps between two changes of pace, at least.
SHORTEST_RUN = 5
#: What a change must save in the sum of differences from the median, in milliseconds.
CUT_COST = 2000


def pace_shifts(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """First laps of a new pace, with the median lap times before and after.

    Every stint is cut into runs of laps around their median times at the least total
    cost.  A stint is a part of one driver's race, so its laps fit in one row.
    """
    log = DeliveryLog(spark, root)
    stops = log.loaded("pit_stops", as_of).select("race_id", "driver_id", "lap").distinct()
    laps = log.loaded("lap_times", as_of).groupBy("race_id", "driver_id", "lap").agg(
        F.min("milliseconds").alias("milliseconds"))
    stints = with_stints(laps, stops).groupBy("race_id", "driver_id", "stint").agg(
        F.sort_array(F.collect_list(F.struct("lap", "milliseconds"))).alias("laps")).filter(
        F.size("laps") >= 2 * SHORTEST_RUN)
    share_package(spark)
    return stints.select("race_id", "driver_id", "stint", F.col("laps.lap").alias("lap"),
                         F.col("laps.milliseconds").alias("milliseconds")).mapInArrow(
        shifts_in_stints, "race_id long, driver_id long, stint int, lap int, before_ms double, after_ms double")


def shifts_in_stints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the stints of each batch, those of equal length together."""
    for batch in batches:
        stints = batch.to_pydict()
        by_length: dict[int, list[int]] = {}
        for row, times in enumerate(stints["milliseconds"]):
            by_length.setdefault(len(times), []).append(row)
        found = {name: [] for name in ("race_id", "driver_id", "stint", "lap", "before_ms", "after_ms")}
        for rows in by_length.values():
            times = np.array([stints["milliseconds"][row] for row in rows], np.int64)
            for row, own, cuts in zip(rows, times, best_cuts(times)):
                medians = [float(np.median(run)) for run in np.split(own, cuts)]
                for cut, before, after in zip(cuts, medians, medians[1:]):
                    for name in ("race_id", "driver_id", "stint"):
                        found[name].append(stints[name][row])
                    found["lap"].append(stints["lap"][row][cut])
                    found["before_ms"].append(before)
                    found["after_ms"].append(after)
        yield pa.RecordBatch.from_arrays([
            pa.array(values, kind) for values, kind in zip(found.values(), (
                pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64(), pa.float64()))], names=[*found])


def best_cuts(times: np.ndarray) -> list[list[int]]:
    """Where to cut each row of lap times, at the least cost.

    Works from the end: the best cuts from a lap on are a first run and the best cuts
    behind it.  At equal cost fewer cuts win, then the shorter first run.
    """
    stints, laps = times.shape
    cost = np.zeros((laps + 1, stints), np.int64)
    cuts = np.zeros((laps + 1, stints), np.int64)
    following = np.full((laps + 1, stints), laps)
    for start in range(laps - SHORTEST_RUN, -1, -1):
        cost[start] = np.iinfo(np.int64).max
        for stop in (*range(start + SHORTEST_RUN, laps - SHORTEST_RUN + 1), laps):
            run = np.sort(times[:, start:stop], axis=1)
            half = (stop - start) // 2
            # Differences from the median: the upper half less the lower half.
            total = run[:, -half:].sum(1) - run[:, :half].sum(1) + cost[stop] + CUT_COST * (stop < laps)
            count = cuts[stop] + (stop < laps)
            better = (total < cost[start]) | ((total == cost[start]) & (count < cuts[start]))
            cost[start][better], cuts[start][better], following[start][better] = total[better], count[better], stop
    found = []
    for stint in range(stints):
        place, own = int(following[0, stint]), []
        while place < laps:
            own.append(place)
            place = int(following[place, stint])
        found.append(own)
    return found
