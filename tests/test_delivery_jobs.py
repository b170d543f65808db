"""End-to-end delivery jobs on small hand-written deliveries: idempotent replay,
rebuild, and the results stream with a stop and restart.

All ids, names and values are made up for these tests.
"""

import json
import os

import pytest
from pyspark.errors import AnalysisException

from paddock.lake import Lake
from paddock.plans import ingest as I


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def result(result_id, race_id, driver_id, position, points):
    return json.dumps({"resultId": result_id, "raceId": race_id, "driverId": driver_id,
                       "constructorId": 1, "grid": 1, "position": position,
                       "positionText": str(position), "positionOrder": position,
                       "points": points, "laps": 50, "time": "\\N", "fastestLapTime": "\\N",
                       "statusId": "1"})


def delivery(raw, file_date, races, results):
    d = f"{raw}/{file_date}"
    write(f"{d}/circuits.csv", "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
          "1,one,One,Onetown,Oneland,1.0,2.0,3.0,u\n")
    write(f"{d}/races.csv", "raceId,year,round,circuitId,name,date,time,url\n" + "".join(
        f"{r},{y},{r},1,Race {r},{y}-05-0{r},14:00:00,u\n" for r, y in races))
    write(f"{d}/constructors.json", json.dumps(
        {"constructorId": 1, "constructorRef": "t", "name": "Team", "nationality": "X"}) + "\n")
    write(f"{d}/drivers.json", "".join(json.dumps(
        {"driverId": i, "driverRef": f"d{i}", "code": "\\N", "nationality": "X",
         "name": {"forename": f"F{i}", "surname": f"S{i}"}}) + "\n" for i in (1, 2)))
    write(f"{d}/results.json", "\n".join(results) + "\n")
    write(f"{d}/pit_stops.json", json.dumps([{"raceId": races[0][0], "driverId": 1, "stop": "1",
                                              "lap": 5, "time": "14:10:00", "duration": "22.1",
                                              "milliseconds": 22100}], indent=1))
    write(f"{d}/lap_times/part-0.csv", f"{races[0][0]},1,1,1,1:30.000,90000\n")
    write(f"{d}/qualifying/q.json", json.dumps([{"qualifyId": 1, "raceId": races[0][0],
                                                 "driverId": 1, "constructorId": 1,
                                                 "number": 1, "position": 1, "q1": "1:29.000",
                                                 "q2": "\\N", "q3": "\\N"}], indent=1))


@pytest.fixture()
def raw(tmp_path):
    root = str(tmp_path / "raw")
    delivery(root, "2021-01-01", [(1, 2020), (2, 2020)],
             [result(1, 1, 1, 1, 10.0), result(2, 1, 2, 2, 8.0), result(3, 2, 2, 1, 10.0)])
    delivery(root, "2021-01-08", [(1, 2020), (2, 2020), (3, 2021)],
             [result(4, 2, 1, 1, 10.0), result(5, 3, 1, 1, 10.0)])
    return root


def snapshot_of(spark, lake):
    tables = {}
    for name in ("circuits", "races", "constructors", "drivers", "results", "pit_stops",
                 "lap_times", "qualifying", "race_results", "driver_standings",
                 "constructor_standings", "calculated_race_results"):
        df = spark.table(lake.table(name)).drop("ingestion_date", "created_date")
        tables[name] = sorted(map(tuple, df.collect()), key=repr)
    return tables


def test_replaying_a_delivery_changes_only_load_times(spark, raw):
    lake = Lake.fresh(spark, "replay_jobs")
    for d in ("2021-01-01", "2021-01-08"):
        I.process_delivery(spark, lake, raw, d)
    before = snapshot_of(spark, lake)
    I.process_delivery(spark, lake, raw, "2021-01-08")
    assert snapshot_of(spark, lake) == before
    standings = {(r.race_year, r.driver_name): (r.total_points, r.wins, r.rank)
                 for r in spark.table(lake.table("driver_standings")).collect()}
    # Race 2 was redelivered: driver 1 won it instead of driver 2, whose only
    # points left are from second place in race 1.
    assert standings == {(2020, "F1 S1"): (20.0, 2, 1), (2020, "F2 S2"): (8.0, 0, 2),
                         (2021, "F1 S1"): (10.0, 1, 1)}
    counts = {r.table_name: r.rows for r in
              I.rebuild_layers(spark, Lake.fresh(spark, "rebuild_jobs"), raw,
                               ["2021-01-08", "2021-01-01"]).collect()}
    assert counts == {t: len(v) for t, v in before.items()}


def test_missing_snapshot_leaves_every_table_unchanged(spark, raw):
    lake = Lake.fresh(spark, "missing_snapshot")
    I.process_delivery(spark, lake, raw, "2021-01-01")
    before = snapshot_of(spark, lake)
    os.remove(f"{raw}/2021-01-08/drivers.json")
    with pytest.raises(AnalysisException):
        I.process_delivery(spark, lake, raw, "2021-01-08")
    assert snapshot_of(spark, lake) == before


def test_standings_follow_races_that_leave_a_season(spark, raw):
    lake = Lake.fresh(spark, "season_change")
    I.process_delivery(spark, lake, raw, "2021-01-01")
    seasons = lambda table: {(r.race_year, r.total_points) for r in spark.table(lake.table(table)).collect()}
    # Race 2 moves to 2021: driver 2 keeps only second place in race 1.
    delivery(raw, "2021-01-08", [(1, 2020), (2, 2021)], [result(3, 2, 2, 1, 10.0)])
    I.process_delivery(spark, lake, raw, "2021-01-08")
    assert seasons("driver_standings") == {(2020, 10.0), (2020, 8.0), (2021, 10.0)}
    assert seasons("constructor_standings") == {(2020, 18.0), (2021, 10.0)}
    # Race 1 is sent again but its driver is unknown, so season 2020 has no rows left.
    delivery(raw, "2021-01-15", [(1, 2020), (2, 2021)], [result(1, 1, 99, 1, 10.0)])
    I.process_delivery(spark, lake, raw, "2021-01-15")
    assert seasons("driver_standings") == seasons("constructor_standings") == {(2021, 10.0)}
    # A race without a readable year gets one later.
    delivery(raw, "2021-01-22", [(1, ""), (2, 2021)], [result(1, 1, 1, 1, 10.0)])
    I.process_delivery(spark, lake, raw, "2021-01-22")
    assert seasons("driver_standings") == {(None, 10.0), (2021, 10.0)}
    delivery(raw, "2021-01-29", [(1, 2019), (2, 2021)], [result(1, 1, 1, 1, 10.0)])
    I.process_delivery(spark, lake, raw, "2021-01-29")
    assert seasons("driver_standings") == {(2019, 10.0), (2021, 10.0)}


def test_raw_rows_are_counted_before_loading(spark, raw):
    os.remove(f"{raw}/2021-01-08/pit_stops.json")
    counts = {(r.file_date, r.table_name): r.rows for r in I.delivery_row_counts(spark, raw).collect()}
    assert counts[("2021-01-01", "results")] == 3 and counts[("2021-01-08", "pit_stops")] == 0
    for date in ("2021-01-01", "2021-01-08"):
        loaded = I.ingest_batch(spark, Lake.fresh(spark, "counted"), raw, date).collect()
        assert {(date, r.table_name): r.rows for r in loaded} == {k: n for k, n in counts.items() if k[0] == date}
