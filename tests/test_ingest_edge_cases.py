"""Load jobs on small hand-written raw files, including malformed rows.

All names, ids and values below are made up for these tests.
"""

import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from paddock.datasets import DATASETS
from paddock.lake import Lake
from paddock.plans import ingest as I


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


@pytest.fixture()
def lake(spark):
    return Lake.fresh(spark, "edge")


def test_circuits_csv_bad_fields_ragged_rows_and_altitude(spark, lake, tmp_path):
    raw = str(tmp_path)
    write(f"{raw}/2021-01-01/circuits.csv",
          "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
          '1,alpha,"Alpha, Ring ",Alphaville,Aland,1.5,10.5,300,http://a\n'
          "\\N,\\N,Beta,B,Bland,2,3,4,http://b\n"
          "3,gamma,Gamma,G,Gland\n"
          "4,delta,Delta,D,Dland,1,2,3,http://d,extra\n"
          "5,ünïcode,Ölring,Ö,Öland,x,2,3,http://e\n")
    I.ingest(spark, lake, "circuits", raw, "2021-01-01", "made-up")
    rows = {r.circuit_ref: r for r in I.loaded_table(spark, lake, "circuits").collect()}
    assert rows["alpha"].name == "Alpha, Ring " and rows["alpha"].altitude == 300.0
    assert rows["alpha"].longitude == 10.5
    assert rows["\\N"].circuit_id is None
    assert rows["gamma"].latitude is None and rows["gamma"].altitude is None
    assert rows["delta"].altitude == 3.0
    assert rows["ünïcode"].latitude is None and rows["ünïcode"].name == "Ölring"
    assert {r.file_date for r in rows.values()} == {"2021-01-01"}
    assert {r.data_source for r in rows.values()} == {"made-up"}


def test_races_timestamp_is_utc_and_bad_times_are_null(spark, lake, tmp_path):
    raw = str(tmp_path)
    write(f"{raw}/2021-01-01/races.csv",
          "raceId,year,round,circuitId,name,date,time,url\n"
          "1,2020,1,1,First,2020-03-01,14:10:00,u\n"
          "2,2020,2,1,Second,2020-03-08,\\N,u\n"
          "3,2020,3,1,Third,2020-03-15,,u\n"
          "4,2020,4,1,Fourth,2020-03-22,25:00:00,u\n"
          "5,2020,5,1,Fifth,2020-03-29,9:00:00,u\n")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        I.ingest(spark, lake, "races", raw, "2021-01-01")
        rows = {r.race_id: r for r in I.loaded_table(spark, lake, "races")
                .select("race_id", F.unix_timestamp("race_timestamp").alias("s"), "time",
                        "race_year").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[1].s == int(datetime(2020, 3, 1, 14, 10, tzinfo=timezone.utc).timestamp())
    assert rows[2].time == "\\N"
    assert [rows[i].s for i in (2, 3, 4, 5)] == [None, None, None, None]
    assert {r.race_year for r in rows.values()} == {2020}
    parts = spark.sql(f"SHOW PARTITIONS {lake.table('races')}").collect()
    assert [p[0] for p in parts] == ["race_year=2020"]


def test_json_strict_typing_broken_line_and_names(spark, lake, tmp_path):
    raw = str(tmp_path)
    write(f"{raw}/2021-01-01/drivers.json", "\n".join([
        json.dumps({"driverId": 1, "driverRef": "a", "number": 7, "code": "AAA",
                    "name": {"forename": " Ann", "surname": "Ark"}, "dob": "1990-01-02",
                    "nationality": "Aland", "url": "u"}),
        json.dumps({"driverId": 2, "driverRef": "b", "number": "5",
                    "name": {"forename": "Bo", "surname": None}, "nationality": "B"}),
        "{broken json",
        json.dumps({"DriverId": 4, "driverRef": "d", "name": {"forename": "Di", "surname": "D"}}),
    ]) + "\n")
    I.ingest(spark, lake, "drivers", raw, "2021-01-01")
    rows = I.loaded_table(spark, lake, "drivers").collect()
    assert len(rows) == 4
    by_ref = {r.driver_ref: r for r in rows}
    assert by_ref["a"].name == " Ann Ark" and by_ref["a"].dob.isoformat() == "1990-01-02"
    assert by_ref["b"].number is None and by_ref["b"].name is None
    assert by_ref["d"].driver_id is None and by_ref["d"].name == "Di D"
    broken = [r for r in rows if r.driver_ref is None]
    assert len(broken) == 1 and broken[0].driver_id is None


def _results_line(result_id, race_id, driver_id=1, points=1.0, position=1, **extra):
    row = {"resultId": result_id, "raceId": race_id, "driverId": driver_id, "constructorId": 1,
           "grid": 1, "position": position, "positionText": str(position),
           "positionOrder": position or 20, "points": points, "laps": 50, "time": "\\N",
           "fastestLapTime": "\\N", "statusId": "1"}
    row.update(extra)
    return json.dumps(row)


def _race_files(spark, lake, raw):
    return sorted(os.listdir(f"{lake.location(lake.processed)}/results/race_id={raw}"))


def test_redelivery_replaces_whole_races_only(spark, lake, tmp_path):
    raw = str(tmp_path)
    write(f"{raw}/2021-01-01/results.json", "\n".join(
        [_results_line(i, 1) for i in range(1, 4)] + [_results_line(i, 2) for i in range(4, 7)]))
    write(f"{raw}/2021-01-08/results.json", "\n".join(
        [_results_line(10, 2, points=9.0)] + [_results_line(i, 3) for i in (11, 12)]
        + [_results_line(12, 3)]))
    I.ingest(spark, lake, "results", raw, "2021-01-01")
    race1_files = _race_files(spark, lake, 1)
    I.ingest(spark, lake, "results", raw, "2021-01-08")
    table = I.loaded_table(spark, lake, "results")
    per_race = {r.race_id: (r.n, r.fd) for r in table.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("file_date").alias("fd")).collect()}
    assert per_race == {1: (3, "2021-01-01"), 2: (1, "2021-01-08"), 3: (3, "2021-01-08")}
    assert _race_files(spark, lake, 1) == race1_files
    # An empty delivery (no results file) changes nothing.
    before = table.drop("ingestion_date").collect()
    I.ingest(spark, lake, "results", raw, "2021-01-15")
    after = I.loaded_table(spark, lake, "results").drop("ingestion_date").collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))


def test_incoming_columns_land_by_name(spark, lake):
    from paddock.sinks.tables import overwrite_partitions
    name = lake.table("results")
    first = spark.createDataFrame([(1, 10, "a")], "race_id long, laps int, time string")
    overwrite_partitions(spark, first, name, ["race_id"])
    shuffled = spark.createDataFrame([("b", 2, 20)], "time string, race_id long, laps int")
    overwrite_partitions(spark, shuffled, name, ["race_id"])
    rows = {r.race_id: (r.laps, r.time) for r in spark.table(name).collect()}
    assert rows == {1: (10, "a"), 2: (20, "b")}


def test_drop_and_append_refuses_external_tables(spark, lake, tmp_path):
    from paddock.sinks.tables import drop_partitions_and_append
    name = f"{lake.processed}.ext_results"
    df = spark.createDataFrame([(1, 10)], "race_id long, laps int")
    df.write.partitionBy("race_id").option("path", str(tmp_path / "ext")).saveAsTable(name)
    with pytest.raises(ValueError):
        drop_partitions_and_append(spark, df, name, "race_id")


def test_drop_and_append_equals_dynamic_overwrite(spark, lake, tmp_path):
    raw = str(tmp_path)
    write(f"{raw}/2021-01-01/results.json", "\n".join(
        [_results_line(i, 1) for i in range(1, 4)] + [_results_line(i, 2) for i in range(4, 7)]))
    write(f"{raw}/2021-01-08/results.json", "\n".join(
        [_results_line(10, 2)] + [_results_line(i, 3) for i in (11, 12)]))
    other = Lake.fresh(spark, "edge_drop")
    for d in ("2021-01-01", "2021-01-08"):
        I.ingest(spark, lake, "results", raw, d)
        I.ingest_results_by_dropping(spark, other, raw, d)
    a = I.loaded_table(spark, lake, "results").drop("ingestion_date")
    b = I.loaded_table(spark, other, "results").drop("ingestion_date")
    assert a.count() == 6 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_multiline_and_folder_inputs(spark, lake, tmp_path):
    raw = str(tmp_path)
    stops = [{"raceId": 1, "driverId": 1, "stop": "1", "lap": 10, "time": "14:00:00",
              "duration": "21.5", "milliseconds": 21500},
             {"raceId": 1, "driverId": 2, "stop": "1", "lap": 12, "time": "14:02:00",
              "duration": "1:02.5", "milliseconds": 62500}]
    write(f"{raw}/2021-01-01/pit_stops.json", "[\n" + ",\n".join(
        json.dumps(s, indent=2) for s in stops) + "\n]\n")
    write(f"{raw}/2021-01-01/lap_times/a.csv", "1,1,1,1,1:30.000,90000\n1,1,2,\\N,1:31.000,91000\n")
    write(f"{raw}/2021-01-01/lap_times/b.csv", "2,1,1,2,1:32.000,92000\n")
    quali = [{"qualifyId": 1, "raceId": 1, "driverId": 1, "constructorId": 1, "number": 7,
              "position": 1, "q1": "", "q2": "\\N", "q3": None}]
    write(f"{raw}/2021-01-01/qualifying/q_1.json", json.dumps(quali, indent=2))
    write(f"{raw}/2021-01-01/qualifying/q_2.json", json.dumps(
        [dict(quali[0], qualifyId=2, raceId=2)], indent=2))
    for name in ("pit_stops", "lap_times", "qualifying"):
        I.ingest(spark, lake, name, raw, "2021-01-01")
    pits = I.loaded_table(spark, lake, "pit_stops").collect()
    assert sorted(p.duration for p in pits) == ["1:02.5", "21.5"]
    laps = I.loaded_table(spark, lake, "lap_times").collect()
    assert len(laps) == 3 and sorted(l.position is None for l in laps) == [False, False, True]
    q = I.loaded_table(spark, lake, "qualifying").collect()
    assert len(q) == 2 and q[0].q1 == "" and q[0].q2 == "\\N" and q[0].q3 is None


def test_ingest_needs_a_file_date(spark, lake, tmp_path):
    with pytest.raises(ValueError):
        I.ingest_batch(spark, lake, str(tmp_path), "")
    with pytest.raises(ValueError):
        I.process_delivery(spark, lake, str(tmp_path), None)


def test_raw_layer_tables_query_files_in_place(spark, tmp_path):
    from paddock.sources.raw_tables import raw_layer_row_counts
    raw = str(tmp_path)
    write(f"{raw}/2021-01-01/circuits.csv",
          "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n1,a,A,A,A,1,2,3,u\n")
    write(f"{raw}/2021-01-01/results.json", _results_line(1, 1) + "\n" + _results_line(2, 1))
    for name in DATASETS:
        path = DATASETS[name].delivery_path(raw, "2021-01-01")
        if not os.path.exists(path):
            os.makedirs(path if "." not in os.path.basename(path) else os.path.dirname(path),
                        exist_ok=True)
            if "." in os.path.basename(path):
                write(path, "" if DATASETS[name].fmt == "csv" else "[]")
    counts = {r.table_name: r.rows for r in
              raw_layer_row_counts(spark, "edge_raw", raw, "2021-01-01").collect()}
    assert counts["circuits"] == 1 and counts["results"] == 2 and counts["lap_times"] == 0
