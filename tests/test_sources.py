"""Scans and tables over small hand-written files (made-up values)."""

import json
import os

from pyspark.sql import types as T

from paddock.datasets import CIRCUITS_SCHEMA, PIT_STOPS_SCHEMA
from paddock.lake import Lake
from paddock.sources import files as S
from paddock.sources import raw_tables as RT
from paddock.sources.deliveries import loaded_state, snapshot


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


CSV = ("circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
       '1,a,"Quote ""A""",L,C,1.0,2.0,3.0,u\n2,b,\\N,L,C,x,2.0,3.0,u\n')


def test_missing_delivery_file_reads_as_no_rows(spark, tmp_path):
    missing = f"{tmp_path}/nowhere.csv"
    df = S.read_or_empty(spark, lambda: spark.read.schema(CIRCUITS_SCHEMA).csv(missing),
                         CIRCUITS_SCHEMA)
    assert df.count() == 0 and df.schema == CIRCUITS_SCHEMA


def test_tables_over_raw_files_read_in_place(spark, tmp_path):
    db = Lake.fresh(spark, "raw_tests").processed
    write(f"{tmp_path}/c.csv", CSV)
    table = RT.table_over_files(spark, f"{db}.circuits", "csv", CIRCUITS_SCHEMA, f"{tmp_path}/c.csv",
                                {"header": "true", "escape": '"'})
    assert table.count() == 2
    write(f"{tmp_path}/c.csv", CSV + "3,c,C,L,C,1,2,3,u\n")
    spark.catalog.refreshTable(f"{db}.circuits")
    assert spark.table(f"{db}.circuits").count() == 3
    assert [f.name for f in spark.table(f"{db}.circuits").schema] == CIRCUITS_SCHEMA.names
    stops = [{"raceId": 1, "driverId": 1, "stop": "1", "lap": 3}]
    write(f"{tmp_path}/p.json", json.dumps(stops, indent=2))
    pits = RT.table_over_files(spark, f"{db}.pit_stops", "json", PIT_STOPS_SCHEMA,
                               f"{tmp_path}/p.json", {"multiLine": "true"})
    assert pits.first().lap == 3
    assert RT.schema_ddl(T.StructType([T.StructField("a", T.LongType())])) == "`a` BIGINT"


def test_snapshot_and_loaded_state(spark):
    log = spark.createDataFrame(
        [(1, "x", "d1"), (1, "x", "d1"), (2, "y", "d1"), (2, "z", "d2"), (None, "n", "d1"),
         (None, "m", "d3"), (3, "w", "d3")],
        "raceId long, v string, file_date string")
    from collections import Counter
    latest = Counter((r.raceId, r.v) for r in loaded_state(log).collect())
    assert latest == Counter([(None, "m"), (1, "x"), (1, "x"), (2, "z"), (3, "w")])
    as_of_d2 = sorted((r.raceId or 0, r.v) for r in loaded_state(log, "d2").collect())
    assert as_of_d2 == [(0, "n"), (1, "x"), (1, "x"), (2, "z")]
    assert snapshot(log).count() == 2 and snapshot(log, "d1").count() == 4
