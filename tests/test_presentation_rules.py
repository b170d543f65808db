"""Standings, scoring and dominance rules on small made-up inputs, and the
incremental invariants of the presentation jobs."""

import os

from paddock.lake import Lake
from paddock.plans import analysis as A
from paddock.plans import presentation as P
from paddock.sinks.tables import overwrite_partitions

RR_SCHEMA = ("race_id long, race_year int, race_name string, driver_name string, "
             "driver_nationality string, team string, points float, position int, "
             "file_date string")


def race_rows(spark, rows):
    return spark.createDataFrame(rows, RR_SCHEMA)


def test_tie_break_ranks_and_null_points_last(spark):
    rows = []
    # (points, wins) of (50, 2), (50, 1), (50, 1), (40, 0), and one with no points.
    for name, wins, pts in (("A", 2, 50.0), ("B", 1, 50.0), ("C", 1, 50.0), ("D", 0, 40.0)):
        for i in range(wins):
            rows.append((i, 2000, f"R{i}", name, "X", "T", 0.0, 1))
        rows.append((9, 2000, "R9", name, "X", "T", pts, 5))
    rows.append((9, 2000, "R9", "E", "X", "T", None, 6))
    ranked = {r.driver_name: r.rank for r in
              P.driver_standings(race_rows(spark, [r + ("d",) for r in rows])).collect()}
    assert ranked == {"A": 1, "B": 2, "C": 2, "D": 4, "E": 5}


def test_team_change_gives_two_rows(spark):
    rows = [(1, 2000, "R1", "A", "X", "T1", 10.0, 1, "d"), (2, 2000, "R2", "A", "X", "T2", 8.0, 2, "d")]
    out = P.driver_standings(race_rows(spark, rows)).collect()
    assert sorted((r.team, r.total_points, r.wins, r.rank) for r in out) == [
        ("T1", 10.0, 1, 1), ("T2", 8.0, 0, 2)]


def scored_input(spark, positions):
    results = spark.createDataFrame(
        [(1, i + 1, 1, p, 1.0) for i, p in enumerate(positions)],
        "race_id long, driver_id long, constructor_id long, position int, points float")
    races = spark.createDataFrame([(1, 2000)], "race_id long, race_year int")
    drivers = spark.createDataFrame([(i + 1, f"D{i + 1}") for i in range(len(positions))],
                                    "driver_id long, name string")
    teams = spark.createDataFrame([(1, "T")], "constructor_id long, name string")
    return P.scored_finishes(results, races, drivers, teams)


def test_score_cut_off(spark):
    out = scored_input(spark, [1, 10, 11, None]).collect()
    assert sorted((r.position, r.calculated_points) for r in out) == [(1, 10), (10, 1)]


def scored(spark, rows):
    return spark.createDataFrame(rows, "race_year int, team_name string, driver_name string, "
                                       "position int, points float, calculated_points int")


def test_minimum_and_era_bounds(spark):
    rows = [(2000, "T", "Fifty-seven", 5, 1.0, 6)] * 57 + [(2000, "T", "Fifty-eight", 5, 1.0, 6)] * 58
    out = A.dominance(scored(spark, rows), "driver_name", 58).collect()
    assert [r.driver_name for r in out] == ["Fifty-eight"]
    era = [(y, "T", "A", 1, 1.0, 10) for y in (2010, 2011, 2020, 2021)]
    out = A.dominance(scored(spark, era), "driver_name", 1, (2011, 2020)).collect()
    assert out[0].total_races == 2 and out[0].total_points == 20


def test_top_k_tie_returns_eleven_and_null_never_qualifies(spark):
    # Teams T0..T8 average 10 down to 2 (ranks 1 to 9); T9, T10 and the NULL
    # name all average 1 and share rank 10.
    rows = [(2000, f"T{i}", "x", 1 + i, 1.0, 10 - i) for i in range(9)]
    rows += [(2000, "T9", "x", 10, 1.0, 1), (2000, "T10", "x", 10, 1.0, 1),
             (2000, None, "x", 10, 1.0, 1)]
    ranks = {r.team_name: r.team_rank
             for r in A.ranked(scored(spark, rows), "team_name", "team_rank").collect()}
    assert ranks["T9"] == ranks["T10"] == ranks[None] == 10
    out = A.top_by_season(scored(spark, rows), "team_name", "team_rank", 10).collect()
    names = {r.team_name for r in out}
    assert None not in names and len(names) == 11


def test_orphans_and_duplicates(spark):
    results = spark.createDataFrame(
        [(1, 1, 1, 1, 3, 10.0, "t", 1, "d"), (1, 1, 1, 1, 3, 10.0, "t", 1, "d"),
         (2, 1, 1, 1, 2, 8.0, "t", 1, "d")],
        "race_id long, driver_id long, constructor_id long, grid int, position int, "
        "points float, time string, fastest_lap int, file_date string")
    races = spark.createDataFrame([(1, 2000, "R1", None, 1), (2, 2000, "R2", None, 99)],
                                  "race_id long, race_year int, name string, "
                                  "race_timestamp timestamp, circuit_id long")
    circuits = spark.createDataFrame([(1, "Here")], "circuit_id long, location string")
    drivers = spark.createDataFrame([(1, "A", 7, "X")],
                                    "driver_id long, name string, number int, nationality string")
    teams = spark.createDataFrame([(1, "T")], "constructor_id long, name string")
    rr = P.denormalise_results(results, races, circuits, drivers, teams).collect()
    assert len(rr) == 2 and {r.race_id for r in rr} == {1}
    sc = P.scored_finishes(results, races, drivers, teams).collect()
    assert sorted(r.race_year for r in sc) == [2000, 2000, 2000]


def _files(folder):
    return sorted((d, os.path.getmtime(os.path.join(folder, d, f)))
                  for d in os.listdir(folder) if d.startswith("race_year=")
                  for f in os.listdir(os.path.join(folder, d)))


def test_season_refresh_replaces_only_touched_season(spark):
    lake = Lake.fresh(spark, "refresh")
    first = [(1, 2000, "R1", "A", "X", "T", 10.0, 1, "d1"), (2, 2001, "R2", "B", "X", "T", 10.0, 1, "d1")]
    overwrite_partitions(spark, race_rows(spark, first), lake.table("race_results"),
                         P.RACE_RESULTS_PARTITIONS)
    P.refresh_standings(spark, lake, "d1")
    folder = f"{lake.location(lake.presentation)}/driver_standings"
    before = dict(_files(folder))
    second = [(3, 2001, "R3", "C", "X", "T", 25.0, 1, "d2")]
    overwrite_partitions(spark, race_rows(spark, second), lake.table("race_results"),
                         P.RACE_RESULTS_PARTITIONS)
    out = P.refresh_standings(spark, lake, "d2").collect()
    assert {(r.driver_name, r.rank) for r in out} == {("C", 1), ("B", 2)}
    after = dict(_files(folder))
    assert after["race_year=2000"] == before["race_year=2000"]
    assert after["race_year=2001"] != before["race_year=2001"]
    full = P.driver_standings(race_rows(spark, first + second))
    table = spark.table(lake.table("driver_standings")).select(*full.columns)
    assert table.exceptAll(full).count() == 0 and full.exceptAll(table).count() == 0


def test_refresh_after_every_delivery_equals_full_recompute(spark, tiny_dir):
    from paddock.reports import results as R
    from paddock.sources.deliveries import DeliveryLog
    lake = Lake.fresh(spark, "replay")
    R.replay_race_results(spark, DeliveryLog(spark, tiny_dir), lake, refresh_standings=True)
    table = spark.table(lake.table("driver_standings"))
    full = R.driver_standings(spark, tiny_dir).select(*table.columns)
    assert table.exceptAll(full).count() == 0 and full.exceptAll(table).count() == 0
    teams = spark.table(lake.table("constructor_standings"))
    full_teams = R.constructor_standings(spark, tiny_dir).select(*teams.columns)
    assert teams.exceptAll(full_teams).count() == 0 and full_teams.exceptAll(teams).count() == 0


def test_plans_push_filters_and_stay_in_the_jvm(spark, small_dir, capsys):
    from paddock.reports import dominance as D
    from paddock.sources.deliveries import DeliveryLog, snapshot
    snapshot(DeliveryLog(spark, small_dir).raw("races"), "2021-07-04").explain()
    plan = capsys.readouterr().out
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date,2021-07-04)]" in plan
    D.top_drivers_by_season(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Only the columns the report needs are read; points is pruned.
    assert "ReadSchema: struct<raceId:bigint,driverId:bigint,constructorId:bigint," \
           "position:int,file_date:string>" in plan
    assert "LessThanOrEqual(position,10)" in plan


def _write_log(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def test_resent_race_keeps_only_its_latest_delivery(spark, tmp_path):
    """Race 1 is resent on d2, when its circuit is missing from the snapshot, so it
    has no rows; race 2 moves to another season on d2.  Ids and names are made up."""
    from paddock.reports import results as R
    from paddock.sources.deliveries import DeliveryLog
    root = str(tmp_path / "log")
    _write_log(spark, root, "circuits", [
        (1, "c1", "C1", "L1", "X", 0.0, 0.0, 0.0, "u", "d1"),
        (2, "c2", "C2", "L2", "X", 0.0, 0.0, 0.0, "u", "d1"),
        (2, "c2", "C2", "L2", "X", 0.0, 0.0, 0.0, "u", "d2")],
        "circuitId long, circuitRef string, name string, location string, country string, "
        "lat double, lng double, alt double, url string, file_date string")
    _write_log(spark, root, "races", [
        (1, 2000, 1, 1, "R1", None, "\\N", "u", "d1"), (2, 2000, 2, 2, "R2", None, "\\N", "u", "d1"),
        (1, 2000, 1, 1, "R1", None, "\\N", "u", "d2"), (2, 2001, 1, 2, "R2", None, "\\N", "u", "d2")],
        "raceId long, year int, round int, circuitId long, name string, date date, time string, "
        "url string, file_date string")
    _write_log(spark, root, "drivers", [
        (1, "a", 1, "A", ("Ann", "Ark"), None, "X", "u", d) for d in ("d1", "d2")],
        "driverId long, driverRef string, number int, code string, "
        "name struct<forename:string,surname:string>, dob date, nationality string, url string, "
        "file_date string")
    _write_log(spark, root, "constructors", [(1, "t", "T", "X", "u", d) for d in ("d1", "d2")],
               "constructorId long, constructorRef string, name string, nationality string, "
               "url string, file_date string")
    result = "resultId long, raceId long, driverId long, constructorId long, number int, " \
             "grid int, position int, positionText string, positionOrder int, points float, " \
             "laps int, time string, milliseconds int, fastestLap int, rank int, " \
             "fastestLapTime string, fastestLapSpeed float, statusId string, file_date string"
    row = (1, 1, 1, 1, 1, 1, "1", 1, 10.0, 50, "\\N", None, None, None, "\\N", None, "1")
    _write_log(spark, root, "results", [
        (1, 1) + row[1:] + ("d1",), (2, 2) + row[1:] + ("d1",),
        (3, 1) + row[1:] + ("d2",), (4, 2) + row[1:] + ("d2",)], result)
    replayed = R.race_results(spark, root).collect()
    assert [(r.race_id, r.race_year, r.file_date) for r in replayed] == [(2, 2001, "d2")]
    one_pass = R.race_results_as_of(DeliveryLog(spark, root)).collect()
    assert [(r.race_id, r.race_year, r.file_date) for r in one_pass] == [(2, 2001, "d2")]


def test_loaded_state_neither_sorts_nor_shuffles_fact_rows(spark, small_dir, capsys):
    from paddock.lake import session_settings
    from paddock.sources.deliveries import DeliveryLog, loaded_state, newest_delivery
    laps = DeliveryLog(spark, small_dir).raw("lap_times")
    newest_delivery(laps.select("raceId", "file_date").distinct(), "raceId").explain()
    plan = capsys.readouterr().out
    assert "HashAggregate(keys=[raceId" in plan
    assert "SortAggregate" not in plan
    # With this limit the lap times count as a large table.
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200000"}):
        loaded_state(laps).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_both_standings_share_one_read_of_the_race_files(spark, monkeypatch):
    lake, read = Lake.fresh(spark, "one_read"), []
    rows = race_rows(spark, [(1, 2000, "R1", "A", "X", "T", 10.0, 1, "d"), (2, 2001, "R2", "B", "X", "T", 8.0, 2, "d")])
    overwrite_partitions(spark, rows, lake.table("race_results"), ["race_year", "race_id"])
    compute = P.standings
    monkeypatch.setattr(P, "standings", lambda rows, keys: (read.append(rows.inputFiles()), compute(rows, keys))[1])
    refreshed = P.refresh_standings(spark, lake, seasons=rows)
    assert len(read) == 2 and read[0] == read[1] != []
    assert not any("/race_results/" in path for path in read[0])
    assert sorted((r.race_year, r.driver_name, r.total_points) for r in refreshed.collect()) == [
        (2000, "A", 10.0), (2001, "B", 8.0)]
