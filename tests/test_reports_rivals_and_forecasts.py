"""Reports that compare drivers, seasons and laps, against SQL, brute force and known accuracy.

All ids, names and values of hand-written rows are made up for these tests.
"""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.reports import forecast, history, pace, pace_shifts, rivals, seasons
from paddock.reports.results import constructor_standings
from tests.conftest import data_dir
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (history.results_as_known, history.RESULTS_AS_KNOWN_SQL),
    (seasons.points_cube, seasons.POINTS_CUBE_SQL),
    (pace.overtakes, pace.OVERTAKES_SQL),
    (rivals.driver_distance, rivals.DRIVER_DISTANCE_SQL),
]
RESULT = ("resultId long, raceId long, driverId long, constructorId long, number int, grid int, position int, "
          "positionText string, positionOrder int, points float, laps int, time string, milliseconds int, fastestLap int, "
          "rank int, fastestLapTime string, fastestLapSpeed float, statusId string, file_date string")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[case[0].__name__ for case in CASES])
def test_matches_reference_sql(spark, report, sql, scale):
    folder = data_dir(scale)
    assert assert_same(report(spark, folder), folder, sql) > 0


def write_results(spark, folder, rows):
    """Rows of (result, race, driver, team, place, delivery)."""
    spark.createDataFrame([
        (result, race, driver, team, 1, 1, place, str(place), place, 0.0, 9, "", None, None, None, "", None, "1", date)
        for result, race, driver, team, place, date in rows], RESULT).write.parquet(f"{folder}/results.parquet")
    return str(folder)


def test_distance_follows_long_chains_and_ends_on_cycles(spark, tmp_path):
    rows = [(10 * n + side, n, driver, 5, 1 + side, "2021-01-01") for n, driver in enumerate(range(2, 27))
            for side, driver in enumerate((driver, driver + 1))]  # a chain from driver 2 to 27
    rows += [(900, 100, 27, 5, 1, "2021-01-01"), (901, 100, 14, 5, 2, "2021-01-01")]  # 14 and 27 close a cycle
    rows += [(902, 101, 80, 5, 1, "2021-01-01"), (903, 101, 2, 6, 2, "2021-01-01")]  # another team: no link
    rows += [(904, 102, 70, 7, 1, "2021-01-01"), (905, 102, 2, 7, 2, "2021-01-01"), (906, 102, 2, 7, 1, "2021-01-02")]
    folder = write_results(spark, tmp_path, rows)  # race 102 is sent again without driver 70
    steps = {row.driver_id: row.steps for row in rivals.driver_distance(spark, folder).collect()}
    assert steps == {80: None, **{n: n - 2 for n in range(2, 21)}, **{n: 13 + 27 - n for n in range(21, 28)}}
    assert {row.steps for row in rivals.driver_distance(spark, folder, start=70).collect()} == {None}


def strengths_by_iteration(races):
    """Fixed point of the definition: wins and one more equal the wins to be expected."""
    drivers = sorted({driver for race in races for driver in race})
    wins, met = Counter(), Counter()
    for race in races:
        for a, b in itertools.permutations(race, 2):
            if race[a] != race[b]:
                met[a, b] += 1
                wins[a] += race[a] < race[b]
    strength = dict.fromkeys(drivers, 1.0)
    for _ in range(5000):
        strength = {a: (wins[a] + 1) / (2 / (r + 1) + sum(n / (r + strength[b]) for (one, b), n in met.items() if one == a))
                    for a, r in strength.items()}
    return wins, strength


@pytest.mark.parametrize("block_drivers", [2000, 6])
def test_strengths_solve_their_definition(spark, tmp_path, monkeypatch, block_drivers):
    chance = random.Random(8)
    # Two eras share driver 6; places may tie, and driver 50 races alone.
    races = [{driver: chance.randint(1, 6) for driver in chance.sample(era, 4)} for era in (range(1, 7), range(6, 12))
             for _ in range(8)] + [{50: 1}]
    rows = [(10 * n + k, n, driver, 1, place, "2021-01-01") for n, race in enumerate(races)
            for k, (driver, place) in enumerate(race.items())]
    folder = write_results(spark, tmp_path, rows + rows[:3])
    monkeypatch.setattr(rivals.solve_strengths, "__defaults__", (block_drivers,))
    got = {row.driver_id: row for row in rivals.driver_strength(spark, folder).collect()}
    wins, strength = strengths_by_iteration(races)
    assert {driver: row.wins for driver, row in got.items()} == {driver: wins[driver] for driver in strength}
    assert sum(row.losses for row in got.values()) == sum(wins.values())
    assert got[50].strength == pytest.approx(1)
    assert {driver: row.strength for driver, row in got.items()} == pytest.approx(strength, rel=1e-6)


def test_strengths_settle_soon_in_blocks_that_share_most_races(spark, tmp_path, monkeypatch):
    chance = random.Random(4)
    races = [{driver: place for place, driver in enumerate(chance.sample(range(1, 25), 6))} for _ in range(120)]
    folder = write_results(spark, tmp_path, [
        (10 * n + k, n, driver, 1, place, "2021-01-01") for n, race in enumerate(races)
        for k, (driver, place) in enumerate(race.items())])
    rounds = []

    def staged(rows, purpose):
        rounds.append(purpose)
        assert rounds.count("strengths") <= 20
        return rivals_staged(rows, purpose)

    rivals_staged = rivals.staged
    monkeypatch.setattr(rivals, "staged", staged)
    monkeypatch.setattr(rivals.solve_strengths, "__defaults__", (6,))
    got = {row.driver_id: row.strength for row in rivals.driver_strength(spark, folder).collect()}
    assert got == pytest.approx(strengths_by_iteration(races)[1], rel=1e-6)


def test_cuts_equal_exhaustive_search():
    chance = random.Random(9)

    def search(times):
        laps, best = len(times), None
        for count in range(laps // 5):
            for cuts in itertools.combinations(range(5, laps - 4), count):
                runs = np.split(times, cuts)
                if min(map(len, runs)) < 5:
                    continue
                cost = sum(np.abs(run - np.median(run)).sum() for run in runs) + 2000 * count
                best = min(best or (cost, count, cuts), (cost, count, cuts))
        return [*best[2]]

    for laps in (10, 11, 15, 21):
        stints = np.array([[chance.choice((0, 500, 1000)) + pace * (lap >= cut) + 90_000 for lap in range(laps)]
                           for pace in (0, 400, 800, -3000) for cut in (5, 8, laps - 5)])
        assert pace_shifts.best_cuts(stints) == [*map(search, stints)]


def test_pace_shifts_lie_within_stints(spark, small_dir):
    shifts = pace_shifts.pace_shifts(spark, small_dir)
    stints = pace.stint_pace(spark, small_dir)
    placed = shifts.join(stints, ["race_id", "driver_id", "stint"]).filter(
        "lap BETWEEN first_lap + 5 AND last_lap - 4 AND before_ms <> after_ms")
    assert placed.count() == shifts.count() > 50


def test_cube_by_season_and_team_equals_standings(spark, odd_dir):
    cube = seasons.points_cube(spark, odd_dir).filter("by_year AND by_team AND NOT by_nationality")
    columns = ["race_year", "team", "total_points", "wins"]
    standings = constructor_standings(spark, odd_dir).select(*columns)
    assert sorted(map(tuple, cube.select(*columns).collect()), key=repr) == sorted(map(tuple, standings.collect()), key=repr)


def test_distinct_drivers_within_their_error(spark, small_dir):
    got = {row[:2]: row.drivers for row in seasons.distinct_drivers_by_period(spark, small_dir).collect()}
    _, exact = duckdb_rows(small_dir, seasons.DISTINCT_DRIVERS_SQL)
    assert got.keys() == {row[:2] for row in exact}
    assert all(abs(got[first, last] - drivers) <= max(2, drivers / 10) for first, last, drivers in exact)


def test_only_touched_summaries_are_renewed(spark):
    table = "touched_summaries"
    results = spark.createDataFrame([(year, driver) for year in (2001, 2002, 2003) for driver in range(year - 1990)],
                                    "race_year int, driver_id long")
    seasons.refresh_driver_summaries(spark, table, results, [2001, 2002, 2003])
    more = results.unionByName(spark.range(100, 150).select(F.explode(F.array(F.lit(2001), F.lit(2002))).alias("race_year"),
                                                            F.col("id").alias("driver_id")))
    seasons.refresh_driver_summaries(spark, table, more.filter("race_year <> 2003"), [2002, 2003])
    got = {row[:2]: row.drivers for row in seasons.distinct_drivers(spark.table(table)).collect()}
    assert got == {(2001, 2001): 11, (2001, 2002): 62, (2002, 2002): 62}  # 2001 keeps its summary, 2003 is gone


def test_forecasts_beat_the_average_and_ignore_the_race_itself(spark, small_dir, tmp_path):
    chances = {row.result_id: row for row in forecast.podium_forecast(spark, small_dir).collect()}
    _, rows = duckdb_rows(small_dir, """
        SELECT DISTINCT t.resultId, coalesce(t.position <= 3, false), y.year FROM results t
        JOIN races y ON y.raceId = t.raceId AND y.file_date = (SELECT max(file_date) FROM races)
        WHERE t.file_date = (SELECT max(file_date) FROM results l WHERE l.raceId = t.raceId)""")
    share = np.mean([podium for _, podium, year in rows if year < 2011])
    held_out = {result: podium for result, podium, year in rows if 2011 <= year <= 2020}
    assert chances.keys() == held_out.keys()
    assert all(0 < row.podium_chance < 1 for row in chances.values())
    loss = lambda chance: -np.mean([np.log(chance(i) if podium else 1 - chance(i)) for i, podium in held_out.items()])
    assert loss(lambda i: chances[i].podium_chance) < 0.8 * loss(lambda i: share)

    # Another outcome of the last race forecast changes none of its forecasts.
    race = max(chances.values(), key=lambda row: (row.race_year, row.race_id)).race_id
    spark.read.parquet(f"{small_dir}/races.parquet").write.parquet(f"{tmp_path}/races.parquet")
    spark.read.parquet(f"{small_dir}/results.parquet").withColumn(
        "position", F.when(F.col("raceId") == race, 21 - F.col("position")).otherwise(F.col("position"))
    ).write.parquet(f"{tmp_path}/results.parquet")
    changed = {row.result_id: row.podium_chance for row in forecast.podium_forecast(spark, str(tmp_path)).collect()
               if row.race_id == race}
    assert changed == pytest.approx({i: chances[i].podium_chance for i in changed}, abs=1e-9)
