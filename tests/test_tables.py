"""Writers of tables, on made-up rows."""

import os
import threading
import uuid

import pytest

from paddock.lake import LISTING_TASKS, Lake, session_settings
from paddock.plans import ingest
from paddock.sinks import tables
from paddock.sinks.tables import create_table_as_select, drop_partitions_and_append, overwrite_partitions


def test_failed_query_leaves_the_earlier_table(spark):
    name = f"scores_{uuid.uuid4().hex[:8]}"
    create_table_as_select(spark, name, spark.range(3))
    with pytest.raises(Exception, match="broken row"):
        create_table_as_select(spark, name, spark.range(5).selectExpr("if(id = 4, raise_error('broken row'), id) AS id"))
    assert spark.table(name).count() == 3
    create_table_as_select(spark, name, spark.table(name).where("id > 0"))
    assert {row.id for row in spark.table(name).collect()} == {1, 2}


@pytest.mark.parametrize("chosen", ["10000", "77"])
def test_race_folders_are_listed_by_few_tasks(spark, chosen):
    with session_settings(spark, {LISTING_TASKS: chosen}):
        Lake.fresh(spark, "listed")
        tasks = 4 * spark.sparkContext.defaultParallelism if chosen == "10000" else 77
        assert spark.conf.get(LISTING_TASKS) == str(tasks)


def test_settings_return_after_overlapping_blocks(spark):
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(key, None)
    first, second = session_settings(spark, {key: "1k"}), session_settings(spark, {key: "2k"})
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(key) == "2k"
    second.__exit__(None, None, None)
    assert spark.conf.get(key, None) == before


def test_datasets_of_a_delivery_are_loaded_at_the_same_time(spark, monkeypatch):
    together = threading.Barrier(8, timeout=60)
    monkeypatch.setattr(ingest, "read_delivery", lambda *_: spark.range(1))
    monkeypatch.setattr(ingest, "load_rows", lambda *_: together.wait())
    assert len(ingest.load_delivery(spark, Lake.fresh(spark, "loaded_at_once"), "unused", "2021-03-21")) == 8


@pytest.mark.parametrize("replacing", [True, False])
def test_race_folders_hold_data_files_alone(spark, replacing):
    lake = Lake.fresh(spark, "race_folders")
    name, first = lake.table("results"), [(1, 1), (2, 1), (3, 2)]
    for rows in (first, [(4, 1)]):
        entries = spark.createDataFrame(rows, "result_id long, race_id long")
        if replacing:
            overwrite_partitions(spark, entries, name, ["race_id"])
        else:
            drop_partitions_and_append(spark, entries, name, "race_id")
    for race in (1, 2):
        file, = os.listdir(f"{lake.location(lake.processed)}/results/race_id={race}")
        assert file.endswith(".parquet")
    assert sorted(map(tuple, spark.table(name).collect())) == [(3, 2), (4, 1)]


def stored(spark, name):
    return sorted(map(tuple, spark.table(name).select("result_id", "race_id").collect()), key=str)


def test_race_folders_are_written_without_a_process_for_each(spark):
    lake, schema = Lake.fresh(spark, "quick_folders"), "result_id long, race_id long"
    # Hadoop's writer would start a process to give every folder this mask.
    with session_settings(spark, {"fs.permissions.umask-mode": "077"}):
        overwrite_partitions(spark, spark.createDataFrame([(1, 1), (2, None)], schema), lake.table("results"), ["race_id"])
    folder = f"{lake.location(lake.processed)}/results"
    os.mkdir(f"{folder}/expected")
    for race in ("1", "__HIVE_DEFAULT_PARTITION__"):
        assert os.stat(f"{folder}/race_id={race}").st_mode == os.stat(f"{folder}/expected").st_mode
    assert stored(spark, lake.table("results")) == [(1, 1), (2, None)]


def test_a_load_replaces_what_an_interrupted_one_left(spark, monkeypatch):
    lake, schema = Lake.fresh(spark, "interrupted"), "result_id long, race_id long"
    name, load = lake.table("results"), lambda rows: overwrite_partitions(spark, spark.createDataFrame(rows, schema), name, ["race_id"])
    load([(1, 1)])
    with monkeypatch.context() as patched:
        register = tables.register_partitions
        patched.setattr(tables, "register_partitions", lambda *a: register(*a) if not a[2] else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load([(2, 2), (3, None)])
    for _ in range(2):
        load([(4, 2), (5, None)])
        assert stored(spark, name) == [(1, 1), (4, 2), (5, None)]
    assert not [entry for entry in os.listdir(f"{lake.location(lake.processed)}/results") if entry.startswith("_load")]


def test_many_races_and_races_of_many_rows_are_written_whole(spark):
    lake = Lake.fresh(spark, "many_races")
    rows = spark.range(30_000).selectExpr("id AS result_id", "if(id % 2 = 0, 0, id % 3001) AS race_id")
    overwrite_partitions(spark, rows, lake.table("results"), ["race_id"])
    table = spark.table(lake.table("results"))
    assert table.count() == 30_000 and table.exceptAll(rows.select(*table.columns)).isEmpty()
